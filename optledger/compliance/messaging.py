"""Compliance audits of sent SMS messages.

Both as-of lookups order messages and consent events on a single timeline per phone number and
forward-fill the latest event. This avoids a many-to-many join between messages and events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    struct,
    when,
)

from optledger.functions.text import upper_trim
from optledger.model import OPT_IN, OPT_OUT, SMS
from optledger.operators.as_of import as_of_join
from optledger.operators.sliced_window import SlicedWindow
from optledger.sources.messages import (
    MARKETING_SHORTCODE,
    MESSAGE_ORDER,
    START,
    STOP,
    is_stop,
    phone_messages,
)


def get_consent_at_send_time(
    messages_df: DataFrame, consents_df: DataFrame
) -> DataFrame:
    """Return each outbound message with its SMS consent status at send time: the decision, `EXPIRED` or `NONE`.

    The consent with the latest start at or before the send time applies. Ties are broken by
    preferring opt-outs, then the latest end date.
    """
    outbound_df = _get_outbound_messages(messages_df).select(
        "phone", "subscriberid", "shortcode", "sent_at"
    )
    start = col("consent_start_date")
    end = col("consent_end_date")
    precedence = struct(
        start.alias("since"),
        (col("decision") == OPT_OUT).alias("refused"),
        end.isNull().alias("endless"),
        end.alias("until"),
    )
    sms_consents_df = consents_df.filter(
        (col("channel") == SMS) & col("decision").isin(OPT_IN, OPT_OUT)
    ).select(
        col("object_key").alias("phone"),
        start.alias("sent_at"),
        precedence.alias("consent"),
    )
    status = (
        when(isnull("consent"), "NONE")
        .when(col("consent.until") <= col("sent_at"), "EXPIRED")
        .when(col("consent.refused"), OPT_OUT)
        .otherwise(OPT_IN)
    )
    row_count = messages_df.select().union(consents_df.select()).count()
    return as_of_join(
        outbound_df, sms_consents_df, ["phone"], "sent_at", "consent", size=row_count
    ).select(
        *outbound_df.columns,
        status.alias("consent_status"),
        col("consent.since").alias("consent_since")
    )


def unwanted_texts(messages_df: DataFrame) -> DataFrame:
    """Summarize messages whose latest preceding command was STOP, per phone and short code. STOP wins ties."""
    partition_cols = ["phone", "shortcode"]
    keyword = upper_trim("sharedkeyword")
    # On equal timestamps, regular messages sort first because only earlier commands apply, and STOP sorts last.
    tiebreaker = when(keyword == STOP, 2).when(keyword == START, 1).otherwise(0)
    timeline_df = _get_outbound_messages(messages_df).select(
        *partition_cols, "sent_at", tiebreaker.alias("turn")
    )
    window = SlicedWindow.fit(
        timeline_df, partition_cols, ["sent_at", "turn"], messages_df.count()
    )
    return (
        window.last_known(
            timeline_df, "stopped", when(col("turn") > 0, col("turn") == 2)
        )
        .filter("turn = 0 AND stopped")
        .groupBy(*partition_cols)
        .agg(
            count("*").alias("unwanted_texts"),
            F.min("sent_at").alias("first_unwanted_at"),
            F.max("sent_at").alias("last_unwanted_at"),
        )
    )


def count_stops_by_keyword(messages_df: DataFrame) -> DataFrame:
    """Count, per keyword, how often the phone's next message was a STOP on the marketing short code."""
    valid_df = phone_messages(messages_df)
    window = SlicedWindow.fit(
        valid_df, ["phone"], [*MESSAGE_ORDER, "outbound"], messages_df.count()
    )
    return (
        window.following(
            valid_df,
            "stop_follows",
            is_stop() & (col("shortcode") == MARKETING_SHORTCODE),
        )
        .groupBy("sharedkeyword")
        .agg(
            count("*").alias("messages"),
            count_distinct("phone").alias("phones"),
            count_if("stop_follows").alias("stops_after"),
        )
        .withColumn("stop_rate", col("stops_after") / col("messages"))
    )


def _get_outbound_messages(df: DataFrame) -> DataFrame:
    return phone_messages(df.filter("outbound"), "actiondatetime").withColumnRenamed(
        "actiondatetime", "sent_at"
    )
