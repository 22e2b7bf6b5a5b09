"""Source 6: borrowers' phone numbers, which the loan system stores as a numeric type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from optledger.functions.text import digits
from optledger.model import OPT_OUT, PHONE, SMS, TRANSACTIONAL
from optledger.normalize import groups
from optledger.normalize.fan_out import ChannelConsent, explode_consents
from optledger.sources.feeds import LOAN_CONTACTS


def normalize(contacts: DataFrame) -> DataFrame:
    """Emit transactional call and SMS consents for each contact. Blank flags mean opt-out."""
    decision = LOAN_CONTACTS.decision
    (phone,) = map(digits, LOAN_CONTACTS.phone_texts())
    return explode_consents(
        contacts,
        LOAN_CONTACTS,
        ChannelConsent(
            PHONE,
            phone,
            decision("permission_to_call_ind", if_blank=OPT_OUT),
            TRANSACTIONAL,
        ),
        ChannelConsent(
            SMS,
            phone,
            decision("permission_to_text_ind", if_blank=OPT_OUT),
            TRANSACTIONAL,
        ),
        identifier="record_id",
        group=concat(lit(f"{groups.LOAN_SERVICE} "), "feed"),
        start=col("etl_timestamp"),
    )
