"""Source 2: do-not-call lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from optledger.functions.text import digits
from optledger.functions.times import parse_timestamp
from optledger.model import OPT_OUT, PHONE
from optledger.normalize import groups
from optledger.normalize.fan_out import ChannelConsent, explode_consents
from optledger.sources.feeds import DNC_PHONES


def normalize(entries: DataFrame) -> DataFrame:
    """Emit a marketing call opt-out for each entry's validity period, with its list as the consumer group."""
    return explode_consents(
        entries,
        DNC_PHONES,
        ChannelConsent(PHONE, digits("phone_number"), OPT_OUT),
        identifier="dnc_phone_id",
        group=concat(lit(groups.DO_NOT_CALL_PREFIX), "dnc_list"),
        start=parse_timestamp("start_date"),
        end=parse_timestamp("expired_date"),
    )
