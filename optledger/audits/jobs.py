"""Predefined audit jobs for a landing area."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from optledger.audits import comparison, loading, raw_values
from optledger.audits.lineage import trace_lineage
from optledger.audits.quarantine import quarantine_invalid_rows
from optledger.normalize.brand_profiles import add_segment_key
from optledger.normalize.catalog import ROW_BY_ROW_SOURCES, build_staging_rows
from optledger.normalize.texting_permissions import is_offer_bound
from optledger.operators.frames import union_all
from optledger.period import QUARTER_START
from optledger.plans.build_jobs import full_build, run_staging_loads
from optledger.plans.history import get_current_rows
from optledger.plans.warehouse import Warehouse
from optledger.sources.feeds import BRAND_PROFILES, FEEDS, TEXTING_PERMISSIONS
from optledger.sources.landing import Location, get_landing, read_table
from optledger.sources.tables import (
    LEGACY_CONSENTS,
    OFFER_DATES,
    PROFILE_SEGMENTS,
    QUOTE,
    TOUR,
)
from optledger.storage.scratch import resolve_output_dir
from optledger.storage.table import Table

__all__ = [
    "consent_lineage",
    "feed_row_quarantine",
    "flag_value_profile",
    "late_rows_missed",
    "lookup_match_audit",
    "misplaced_active_marks",
    "reconcile_with_legacy",
    "stale_active_keys",
    "two_tier_counts",
    "unreadable_time_formats",
    "upsert_key_collisions",
]


def reconcile_with_legacy(spark: SparkSession, location: Location) -> DataFrame:
    """Reconcile the rows that a new build would produce with the legacy table, by business key."""
    landing = get_landing(spark, location)
    return comparison.reconcile(
        build_staging_rows(landing), landing.read(LEGACY_CONSENTS)
    )


def misplaced_active_marks(spark: SparkSession, location: Location) -> DataFrame:
    """Find keys in the legacy table with no active row, several active rows or an outdated one."""
    return comparison.find_active_flag_errors(
        read_table(spark, location, LEGACY_CONSENTS)
    )


def two_tier_counts(spark: SparkSession, location: Location) -> DataFrame:
    """Count the legacy rows that are active and those that would be served, per source."""
    return comparison.count_rows_by_tier(read_table(spark, location, LEGACY_CONSENTS))


def feed_row_quarantine(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Quarantine invalid raw rows under `output`, with reasons, and count rows per validation status."""
    return quarantine_invalid_rows(
        get_landing(spark, location),
        Table(spark, f"{resolve_output_dir(spark, output)}/quarantine"),
    )


def flag_value_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Count the consents per permission flag that are explicit, defaulted, or dropped for an invalid value."""
    feeds_with_flags = (feed for feed in FEEDS if feed.flag_columns)
    return union_all(
        raw_values.profile_flag_values(read_table(spark, location, feed), feed)
        for feed in feeds_with_flags
    )


def unreadable_time_formats(spark: SparkSession, location: Location) -> DataFrame:
    """Find the timestamp and load tag formats in the feeds that staging can't parse."""
    feeds_with_timestamps = (feed for feed in FEEDS if feed.time_text_columns)
    return union_all(
        raw_values.find_unparseable_timestamps(read_table(spark, location, feed), feed)
        for feed in feeds_with_timestamps
    )


def upsert_key_collisions(spark: SparkSession, location: Location) -> DataFrame:
    """Find upsert keys shared by multiple normalized rows."""
    return loading.find_key_collisions(build_staging_rows(get_landing(spark, location)))


def late_rows_missed(
    spark: SparkSession, location: Location, run_time: datetime = QUARTER_START
) -> DataFrame:
    """Count late-arriving consents skipped by a run's watermarks. Excludes SMS stops, which reload full histories."""
    landing = get_landing(spark, location)
    return loading.find_missed_late_rows(
        union_all(source.pull(landing) for source in ROW_BY_ROW_SOURCES), run_time
    )


def consent_lineage(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count the raw rows supporting and opposing each consent served by a warehouse or, by default, an initial build."""
    served_df = (
        warehouse.serving.read() if warehouse else full_build(spark, location, output)
    )
    return trace_lineage(served_df, get_landing(spark, location))


def stale_active_keys(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Find active consents with no source record, in a warehouse or after builds at the quarter's start and end.

    The second build doesn't update keys missing from staging, so the first build's current rows are used as the target.
    """
    if warehouse is not None:
        return loading.find_stale_consents(
            warehouse.target.read().filter("active"), warehouse.staging.read()
        )
    landing = get_landing(spark, location)
    staging_table = run_staging_loads(output, landing.as_of(QUARTER_START), landing)
    return loading.find_stale_consents(
        get_current_rows(staging_table.read(number=1)), staging_table.read()
    )


def lookup_match_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Count unmatched rows and join fan-out for the quote, tour and segment lookups."""
    landing = get_landing(spark, location)
    offers_df = (
        landing.read(TEXTING_PERMISSIONS)
        .filter(is_offer_bound())
        .select("tmsource_id__c")
    )
    offer_dates_df = landing.read(OFFER_DATES)
    profiles_df = landing.read(BRAND_PROFILES)
    segments_df = add_segment_key(landing.read(PROFILE_SEGMENTS))
    lookups = {
        "quote": (
            offers_df,
            offer_dates_df.filter(col("feed") == QUOTE).select("offer_number"),
        ),
        "tour": (
            offers_df,
            offer_dates_df.filter(col("feed") == TOUR).select("offer_number"),
        ),
        "segment": (profiles_df.select("ssk"), segments_df.select("ssk")),
    }
    return union_all(
        loading.profile_lookup_join(name, *join_inputs)
        for name, join_inputs in lookups.items()
    )
