"""Jobs that normalize each feed in a landing area to staging rows without persisting them."""

from pyspark.sql import DataFrame, SparkSession

from optledger.normalize import catalog, texting_permissions
from optledger.normalize.catalog import conform_to_staging
from optledger.sources.feeds import TEXTING_PERMISSIONS
from optledger.sources.landing import Location, get_landing, read_table
from optledger.sources.tables import OFFER_DATES

__all__ = [
    "normalize_brand_profiles",
    "normalize_dnc_phones",
    "normalize_external_leads",
    "normalize_loan_contacts",
    "normalize_offer_permissions",
    "normalize_privacy_requests",
    "normalize_sms_stops",
    "normalize_texting_permissions",
]


def normalize_privacy_requests(spark: SparkSession, location: Location) -> DataFrame:
    """Split each privacy opt-out or deletion into a media row and a phone row."""
    return conform_to_staging(catalog.PRIVACY.pull(get_landing(spark, location)))


def normalize_dnc_phones(spark: SparkSession, location: Location) -> DataFrame:
    """Convert do-not-call entries to phone opt-outs."""
    return conform_to_staging(catalog.DO_NOT_CALL.pull(get_landing(spark, location)))


def normalize_external_leads(spark: SparkSession, location: Location) -> DataFrame:
    """Explode each lead into email, SMS and call consents based on its opt-in flags."""
    return conform_to_staging(catalog.LEADS.pull(get_landing(spark, location)))


def normalize_texting_permissions(spark: SparkSession, location: Location) -> DataFrame:
    """Convert texting permissions that are not tied to an offer to SMS and call consents."""
    return conform_to_staging(
        texting_permissions.normalize_standing(
            read_table(spark, location, TEXTING_PERMISSIONS)
        )
    )


def normalize_offer_permissions(spark: SparkSession, location: Location) -> DataFrame:
    """Convert offer-bound texting permissions to opt-ins dated by the tour's end or the quote's expiry."""
    landing = get_landing(spark, location)
    permissions = landing.read(TEXTING_PERMISSIONS)
    offer_dates = landing.read(OFFER_DATES)
    return conform_to_staging(
        texting_permissions.normalize_offer_bound(permissions, offer_dates)
    )


def normalize_brand_profiles(spark: SparkSession, location: Location) -> DataFrame:
    """Explode both profile deliveries into email, call and SMS consents, with the segment as the consumer group."""
    return conform_to_staging(catalog.PROFILES.pull(get_landing(spark, location)))


def normalize_loan_contacts(spark: SparkSession, location: Location) -> DataFrame:
    """Convert borrowers' call and SMS permissions to transactional consents."""
    return conform_to_staging(catalog.LOANS.pull(get_landing(spark, location)))


def normalize_sms_stops(spark: SparkSession, location: Location) -> DataFrame:
    """Convert all messages of every phone that sent STOP to opt-outs tagged with the preceding keyword."""
    return conform_to_staging(catalog.STOPS.pull(get_landing(spark, location)))
