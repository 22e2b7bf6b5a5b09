"""Source 3: leads purchased from third parties."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from optledger.functions.text import digits, is_blank
from optledger.functions.times import parse_timestamp
from optledger.model import EMAIL, OPT_IN, OPT_OUT, PHONE, SMS
from optledger.normalize.fan_out import ChannelConsent, explode_consents
from optledger.sources.feeds import EXTERNAL_LEADS


def normalize(leads: DataFrame) -> DataFrame:
    """Emit one consent per channel from its flag. Blank flags mean opt-in for email and opt-out otherwise.

    SMS uses the cell phone. Calls use the home phone, falling back to the work phone. No call consent
    is emitted if the first non-null of the cell, work and home numbers is blank.
    """
    decision = EXTERNAL_LEADS.decision
    has_phone = ~is_blank(coalesce("cell_phone", "work_phone", "home_phone"))
    landline = when(has_phone, digits(coalesce("home_phone", "work_phone")))
    return explode_consents(
        leads,
        EXTERNAL_LEADS,
        ChannelConsent(EMAIL, col("email"), decision("email_opt_in", if_blank=OPT_IN)),
        ChannelConsent(
            SMS, digits("cell_phone"), decision("sms_opt_in", if_blank=OPT_OUT)
        ),
        ChannelConsent(PHONE, landline, decision("phone_opt_in", if_blank=OPT_OUT)),
        identifier="external_lead_id",
        group=col("source"),
        start=coalesce(parse_timestamp("source_timestamp"), "etl_timestamp"),
    )
