"""Compliance report jobs that run against a landing area.

Consents are read from the legacy loader's table, or from the published data when given `Warehouse.as_inputs`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from optledger.compliance import messaging, standing, suppression
from optledger.compliance.identity import ContactGraph, extract_contacts
from optledger.compliance.trend import compute_audience_trend
from optledger.normalize.privacy_requests import filter_withdrawals
from optledger.period import PERIOD_END
from optledger.plans.table_jobs import history_daily_backfill, build_legacy_serving_view
from optledger.plans.warehouse import Warehouse
from optledger.sources.feeds import (
    BRAND_PROFILES,
    DNC_PHONES,
    EXTERNAL_LEADS,
    PRIVACY_REQUESTS,
    SMS_MESSAGES,
)
from optledger.sources.landing import Location, read_table
from optledger.sources.tables import LEGACY_CONSENTS
from optledger.storage.scratch import resolve_output_dir

__all__ = [
    "audience_daily_trend",
    "consent_at_send_time",
    "consent_conflicts",
    "contact_identity_clusters",
    "contact_key_variants",
    "decision_changes_monthly",
    "expiring_consents",
    "leads_dnc_scrub",
    "marketing_audience",
    "messages_after_stop",
    "privacy_opt_out_reach",
    "privacy_request_footprint",
    "stop_keyword_attribution",
]

# Feeds with multiple contacts per row.
LINKING_FEEDS = (EXTERNAL_LEADS, BRAND_PROFILES, PRIVACY_REQUESTS)


def marketing_audience(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    now: datetime = PERIOD_END,
) -> DataFrame:
    """Write the send list to a new `send_list` directory under `output`, partitioned by channel, and return it."""
    path = f"{resolve_output_dir(spark, output)}/send_list"
    audience_df = standing.build_audience(
        build_legacy_serving_view(spark, location, now), now
    )
    # Partition paths don't distinguish an empty channel from null, so keep the column in the data files too.
    audience_df.selectExpr("*", "channel AS send_by").write.partitionBy(
        "send_by"
    ).parquet(path)
    return (
        spark.read.schema(audience_df.schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def audience_daily_trend(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    now: datetime = PERIOD_END,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the marketing audience size and the number of contacts gained and lost per day and channel."""
    history_df = (
        warehouse.history.read()
        if warehouse
        else history_daily_backfill(spark, location, output)
    )
    return compute_audience_trend(history_df, now)


def consent_conflicts(spark: SparkSession, location: Location) -> DataFrame:
    """Find contacts that are opted in according to one source and opted out according to another."""
    return standing.find_consent_conflicts(read_table(spark, location, LEGACY_CONSENTS))


def expiring_consents(
    spark: SparkSession, location: Location, now: datetime = PERIOD_END
) -> DataFrame:
    """Find contacts whose last opt-in expires within 90 days, so renewal can be requested in time."""
    return standing.find_expiring_consents(
        read_table(spark, location, LEGACY_CONSENTS), now
    )


def contact_key_variants(spark: SparkSession, location: Location) -> DataFrame:
    """Find phone numbers and email addresses stored under multiple spellings."""
    return standing.find_spelling_variants(read_table(spark, location, LEGACY_CONSENTS))


def decision_changes_monthly(spark: SparkSession, location: Location) -> DataFrame:
    """Count new consents, withdrawals and re-opt-ins per month, source and channel."""
    return standing.count_monthly_changes(read_table(spark, location, LEGACY_CONSENTS))


def consent_at_send_time(spark: SparkSession, location: Location) -> DataFrame:
    """Return each outbound message with the SMS consent that applied at send time."""
    messages_df = read_table(spark, location, SMS_MESSAGES)
    consents_df = read_table(spark, location, LEGACY_CONSENTS)
    return messaging.get_consent_at_send_time(messages_df, consents_df)


def messages_after_stop(spark: SparkSession, location: Location) -> DataFrame:
    """Find phone numbers that still received messages from a short code after opting out with STOP."""
    return messaging.unwanted_texts(read_table(spark, location, SMS_MESSAGES))


def stop_keyword_attribution(spark: SparkSession, location: Location) -> DataFrame:
    """Count how often each campaign keyword immediately precedes a marketing STOP."""
    return messaging.count_stops_by_keyword(read_table(spark, location, SMS_MESSAGES))


def leads_dnc_scrub(
    spark: SparkSession, location: Location, now: datetime = PERIOD_END
) -> DataFrame:
    """Check every lead's phone numbers against the do-not-call entries in effect."""
    leads_df = read_table(spark, location, EXTERNAL_LEADS)
    dnc_df = read_table(spark, location, DNC_PHONES)
    return suppression.scrub_leads(leads_df, dnc_df, now)


def privacy_request_footprint(spark: SparkSession, location: Location) -> DataFrame:
    """Summarize the records that other sources still store for each contact in a privacy request."""
    requests_df = read_table(spark, location, PRIVACY_REQUESTS)
    consents_df = read_table(spark, location, LEGACY_CONSENTS)
    return suppression.get_privacy_request_footprints(requests_df, consents_df)


def contact_identity_clusters(spark: SparkSession, location: Location) -> DataFrame:
    """Cluster phone numbers and email addresses by person or household, so their consents can be reviewed together."""
    return _build_contact_graph(spark, location).clusters()


def privacy_opt_out_reach(spark: SparkSession, location: Location) -> DataFrame:
    """Find suppression candidates: contacts connected to a privacy opt-out, with their distance in hops."""
    withdrawals_df = filter_withdrawals(read_table(spark, location, PRIVACY_REQUESTS))
    return _build_contact_graph(spark, location).reach(
        extract_contacts(withdrawals_df, PRIVACY_REQUESTS)
    )


def _build_contact_graph(spark: SparkSession, location: Location) -> ContactGraph:
    return ContactGraph.of(
        {feed: read_table(spark, location, feed) for feed in LINKING_FEEDS}
    )
