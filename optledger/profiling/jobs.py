"""Profiling jobs that run against a landing area."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from optledger.monitoring.freshness import get_feed_loads
from optledger.period import QUARTER_START, YEAR_START
from optledger.profiling import sketches
from optledger.profiling.stop_risk import predict_stop_risks
from optledger.sources.feeds import FEEDS, SMS_MESSAGES
from optledger.sources.landing import Location, get_landing, read_table
from optledger.sources.tables import LEGACY_CONSENTS

__all__ = [
    "approx_distinct_contacts",
    "approx_heavy_phones",
    "approx_landing_lag",
    "approx_source_overlap",
    "stop_risk_model",
]


def approx_distinct_contacts(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate distinct contacts in the legacy table per source and channel, and per channel across all sources."""
    return sketches.estimate_distinct_contacts(
        read_table(spark, location, LEGACY_CONSENTS)
    )


def approx_source_overlap(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate how many phone numbers each pair of sources has in common."""
    return sketches.estimate_phone_overlaps(
        {feed: read_table(spark, location, feed) for feed in FEEDS}
    )


def approx_landing_lag(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate each feed's landing lag, to help choose reload windows and freshness thresholds."""
    return sketches.estimate_landing_lags(get_feed_loads(get_landing(spark, location)))


def approx_heavy_phones(spark: SparkSession, location: Location) -> DataFrame:
    """Find heavy-hitter phone numbers, such as test handsets and placeholders, whose STOP would flood staging."""
    return sketches.find_heavy_hitter_phones(read_table(spark, location, SMS_MESSAGES))


def stop_risk_model(
    spark: SparkSession,
    location: Location,
    active_since: datetime = YEAR_START,
    cutoff: datetime = QUARTER_START,
) -> DataFrame:
    """Predict each recently texted phone's risk of sending STOP after the cutoff, alongside the actual outcome."""
    return predict_stop_risks(
        read_table(spark, location, SMS_MESSAGES), active_since, cutoff
    )
