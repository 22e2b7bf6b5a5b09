"""Source 1: requests made under privacy law."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper

from optledger.functions.text import digits
from optledger.functions.times import parse_timestamp
from optledger.model import MEDIA, OPT_OUT, PHONE
from optledger.normalize import groups
from optledger.normalize.fan_out import ChannelConsent, explode_consents
from optledger.sources.feeds import PRIVACY_REQUESTS

DELETE = "DELETE"


def request_type() -> Column:
    """Return the uppercased request type. It is not trimmed, so whitespace-padded values are not recognized."""
    return upper("misc2")


def filter_withdrawals(requests: DataFrame) -> DataFrame:
    """Return the requests that withdraw consent: opt-outs and deletions."""
    return requests.filter(request_type().isin(OPT_OUT, DELETE))


def requested_phone() -> Column:
    """Return the digits of the concatenated area code and phone number."""
    (phone,) = PRIVACY_REQUESTS.phone_texts()
    return digits(phone)


def normalize(requests: DataFrame) -> DataFrame:
    """Emit an advertising media opt-out for each withdrawal's email and a call opt-out for its phone."""
    return explode_consents(
        filter_withdrawals(requests),
        PRIVACY_REQUESTS,
        ChannelConsent(MEDIA, col("email_address"), OPT_OUT),
        ChannelConsent(PHONE, requested_phone(), OPT_OUT),
        identifier="misc1",
        group=lit(groups.PRIVACY_REQUEST),
        start=coalesce(
            parse_timestamp("misc3"), parse_timestamp("load_date"), "etl_timestamp"
        ),
    )
