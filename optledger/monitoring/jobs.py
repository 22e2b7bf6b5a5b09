"""Monitoring reports on a landing area's feeds and run log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from optledger.monitoring import durations, health, summary, volume
from optledger.monitoring.freshness import (
    ThresholdsByDelivery,
    get_feed_loads,
    check_freshness,
    find_load_gaps,
)
from optledger.normalize.catalog import DO_NOT_CALL
from optledger.period import PERIOD_END
from optledger.plans.build import build_tables
from optledger.plans.settings import BuildSettings
from optledger.plans.warehouse import HEALTH_VIEW_NAME, Warehouse
from optledger.sources.feeds import FEEDS
from optledger.sources.landing import Location, get_landing, read_table
from optledger.sources.tables import RUN_LOG
from optledger.storage.scratch import resolve_output_dir

__all__ = [
    "failure_streaks",
    "feed_volume_anomalies",
    "feed_volume_forecast",
    "freshness_gaps",
    "recent_run_audit",
    "run_duration_model",
    "run_duration_regressions",
    "run_health_report",
    "run_log_append",
    "run_summary_report",
    "source_freshness",
]

WEEK = timedelta(days=7)
FORECAST_DAYS = 30


def source_freshness(
    spark: SparkSession,
    location: Location,
    now: datetime = PERIOD_END,
    limits: ThresholdsByDelivery | None = None,
) -> DataFrame:
    """Return each delivery's freshness status, based on the age of its latest load."""
    return check_freshness(get_landing(spark, location), now, limits)


def freshness_gaps(
    spark: SparkSession,
    location: Location,
    now: datetime = PERIOD_END,
    limits: ThresholdsByDelivery | None = None,
) -> DataFrame:
    """Return past and ongoing load gaps that breached a delivery's freshness thresholds."""
    return find_load_gaps(get_feed_loads(get_landing(spark, location)), now, limits)


def feed_volume_anomalies(spark: SparkSession, location: Location) -> DataFrame:
    """Compare each feed's daily row count with its trailing four-week baseline."""
    return volume.detect_anomalies(
        volume.count_daily_rows(get_feed_loads(get_landing(spark, location)))
    )


def feed_volume_forecast(
    spark: SparkSession, location: Location, now: datetime = PERIOD_END
) -> DataFrame:
    """Return each feed's last 30 daily row counts with an out-of-sample forecast, as a baseline for alerts."""
    daily_counts = volume.count_daily_rows(get_feed_loads(get_landing(spark, location)))
    start = now.date() - timedelta(days=FORECAST_DAYS)
    return volume.forecast_volumes(
        daily_counts, [feed.name for feed in FEEDS], start, FORECAST_DAYS
    )


def run_log_append(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    invocation_id: str = "manual-1",
) -> DataFrame:
    """Seed the run log from the landing area, run a manual do-not-call build, and return the updated log."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    warehouse.run_log.create_if_absent(read_table(spark, location, RUN_LOG))
    settings = BuildSettings(PERIOD_END, DO_NOT_CALL.id, invocation_id=invocation_id)
    build_tables(get_landing(spark, location), warehouse, settings)
    return warehouse.run_log.read()


def run_health_report(
    spark: SparkSession, location: Location, now: datetime = PERIOD_END
) -> DataFrame:
    """Publish each step's last status, time since success and weekly metrics as a temp view, failures first."""
    report = health.health(read_table(spark, location, RUN_LOG), now)
    report.createOrReplaceTempView(HEALTH_VIEW_NAME)
    return report


def run_summary_report(spark: SparkSession, location: Location) -> DataFrame:
    """Return each build's HTML summary and issue count for the notification email."""
    return summary.summarize_runs(read_table(spark, location, RUN_LOG))


def recent_run_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Return all logged steps, numbered from newest to oldest."""
    return health.build_audit_trail(read_table(spark, location, RUN_LOG))


def failure_streaks(spark: SparkSession, location: Location) -> DataFrame:
    """Return each step's streaks of failed or skipped runs, with their recovery times."""
    return health.failure_streaks(read_table(spark, location, RUN_LOG))


def run_duration_regressions(
    spark: SparkSession, location: Location, now: datetime = PERIOD_END
) -> DataFrame:
    """Compare each step's median duration over the last week with its earlier median."""
    return durations.detect_slowdowns(read_table(spark, location, RUN_LOG), now - WEEK)


def run_duration_model(
    spark: SparkSession, location: Location, now: datetime = PERIOD_END
) -> DataFrame:
    """Regress each step's duration on rows written and evaluate the fit on the last week."""
    return durations.fit_duration_regressions(
        read_table(spark, location, RUN_LOG), now - WEEK
    )
