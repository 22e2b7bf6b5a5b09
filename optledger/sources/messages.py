"""Shared definitions for the SMS feed: phone normalization, STOP detection and message ordering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from optledger.functions.text import digits, upper_trim, has_digit
from optledger.model import MARKETING, TRANSACTIONAL

# Short codes for the marketing and loan service programmes.
MARKETING_SHORTCODE = "59595"
LOAN_SHORTCODE = "59637"

STOP, START = "STOP", "START"

# Messages have no id, so content columns break timestamp ties.
MESSAGE_ORDER = (
    "modifieddatetime",
    "actiondatetime",
    "subscriberid",
    "sharedkeyword",
    "shortcode",
)


def phone_messages(
    messages_df: DataFrame, time_column: str = "modifieddatetime"
) -> DataFrame:
    """Filter to messages with a timestamp and a phone number, adding the digits of `mobile` as `phone`."""
    return messages_df.filter(isnotnull(time_column) & has_digit("mobile")).withColumn(
        "phone", digits("mobile")
    )


def is_stop() -> Column:
    """Return whether a message is an outbound STOP. The result is never null."""
    return coalesce(col("outbound") & (upper_trim("sharedkeyword") == STOP), lit(False))


def communication_type() -> Column:
    """Classify loan service messages as transactional and all others as marketing."""
    return when(col("shortcode") == LOAN_SHORTCODE, TRANSACTIONAL).otherwise(MARKETING)
