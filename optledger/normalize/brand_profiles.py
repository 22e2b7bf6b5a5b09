"""Source 5: marketing profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from optledger.functions.text import digits
from optledger.model import EMAIL, OPT_IN, OPT_OUT, PHONE, SMS
from optledger.normalize import groups
from optledger.normalize.fan_out import ChannelConsent, explode_consents
from optledger.sources.feeds import BRAND_PROFILES


def add_segment_key(segments: DataFrame) -> DataFrame:
    """Return segment descriptions with the profile join key `ssk`. Keys can collide, e.g. (1, 11) and (11, 1)."""
    return segments.select(
        concat("source_id", "segment_id").alias("ssk"), "segment_description"
    )


def normalize(profiles: DataFrame, segments: DataFrame) -> DataFrame:
    """Emit one consent per channel and matching segment. Blank flags mean opt-in for email and opt-out otherwise."""
    decision = BRAND_PROFILES.decision
    delivered = BRAND_PROFILES.delivered
    phone = digits(coalesce("h_phone", "a_phone"))
    return explode_consents(
        profiles.join(add_segment_key(segments), "ssk", "left"),
        BRAND_PROFILES,
        ChannelConsent(
            EMAIL, col("e_mail"), decision(delivered("email_opt_in"), if_blank=OPT_IN)
        ),
        ChannelConsent(PHONE, phone, decision("phone_opt_in", if_blank=OPT_OUT)),
        ChannelConsent(
            SMS, phone, decision(delivered("marketing_opt_in"), if_blank=OPT_OUT)
        ),
        identifier="profile_id",
        group=coalesce("segment_description", lit(groups.PROFILE_DEFAULT)),
        start=col("etl_timestamp"),
    )
