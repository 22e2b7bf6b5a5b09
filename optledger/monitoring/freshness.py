"""Check each delivery's current freshness and historical load gaps, based on its own load timestamps."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, isnull, lead, lit, when

from optledger.functions.times import hours_between, timestamp_literal
from optledger.model import TEXT, TIME, shape
from optledger.monitoring.run_log import ERROR, PASS, SOURCE, WARN, StepResult
from optledger.operators.frames import create_small_df, union_all
from optledger.sources.feeds import FEEDS, Feed
from optledger.sources.landing import Landing

# Delivery name used for a table that is not split into multiple deliveries.
WHOLE_TABLE = "ALL"

_DELIVERY_KEY = ["table_name", "feed"]


@dataclass(frozen=True)
class Limits:
    """Hours without a load at which a delivery triggers a warning or an error. The defaults suit daily deliveries."""

    warn: float = 24
    error: float = 48

    def __post_init__(self) -> None:
        if not 0 < self.warn <= self.error:
            raise ValueError(
                "freshness limits must be positive, and the warning must not come after the error"
            )


# Overrides of the default thresholds, keyed by table name and delivery.
ThresholdsByDelivery = Mapping[tuple[str, str], Limits]


def get_feed_loads(landing: Landing, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return `table_name`, `feed`, `loaded_at` and `landed_at` for every raw row. Unused columns are never read."""
    return union_all(
        landing.read(feed).select(
            lit(feed.name).alias("table_name"),
            (col("feed") if feed.deliveries else lit(WHOLE_TABLE)).alias("feed"),
            feed.load_time().alias("loaded_at"),
            "landed_at",
        )
        for feed in feeds
    )


def check_freshness(
    landing: Landing,
    now: datetime,
    thresholds: ThresholdsByDelivery | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Check the age of each declared delivery's latest load. Missing or never-loaded deliveries get an error status."""
    deliveries = [
        (feed.name, delivery)
        for feed in feeds
        for delivery in feed.deliveries or [WHOLE_TABLE]
    ]
    latest_df = create_small_df(
        landing.spark, deliveries, shape(table_name=TEXT, feed=TEXT)
    )
    if available_feeds := [feed for feed in feeds if landing.has(feed)]:
        loads_df = (
            get_feed_loads(landing, available_feeds)
            .groupBy(_DELIVERY_KEY)
            .agg(F.max("loaded_at").alias("max_loaded_at"))
        )
        latest_df = latest_df.join(loads_df, _DELIVERY_KEY, "left")
    else:
        latest_df = latest_df.withColumn("max_loaded_at", lit(None).cast(TIME))
    age = hours_between(col("max_loaded_at"), timestamp_literal(now))
    return latest_df.withColumns(
        {"age_hours": age, "status": _freshness_status(age, thresholds or {})}
    )


def to_freshness_steps(freshness_df: DataFrame) -> list[StepResult]:
    """Convert the output of `check_freshness` to run log steps, one per declared delivery."""
    return [
        StepResult(
            SOURCE,
            f"{table}_{feed.lower()}",
            status,
            message="no load" if age is None else f"{age:.1f} hours old",
        )
        for table, feed, _, age, status in sorted(freshness_df.collect())
    ]


def find_load_gaps(
    loads_df: DataFrame, now: datetime, thresholds: ThresholdsByDelivery | None = None
) -> DataFrame:
    """Find gaps between a delivery's consecutive loads, or since its last load, that reached its warning threshold.

    Loads are bucketed into periods shorter than the lowest threshold. No such gap fits inside a period,
    so only each period's first and last load matter. The window function then runs over periods, whose
    number doesn't grow with the row count.
    """
    thresholds = thresholds or {}
    period_hours = (
        min(threshold.warn for threshold in (Limits(), *thresholds.values())) / 2
    )
    age_hours = hours_between(col("loaded_at"), timestamp_literal(now))
    periods_df = (
        loads_df.filter(col("loaded_at") < timestamp_literal(now))
        .groupBy(*_DELIVERY_KEY, floor(age_hours / period_hours))
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("gap_start"),
        )
        .withColumn(
            "resumed",
            lead("first_load").over(
                Window.partitionBy(_DELIVERY_KEY).orderBy("first_load")
            ),
        )
    )
    gap_end = coalesce("resumed", timestamp_literal(now))
    gap_hours = hours_between(col("gap_start"), gap_end)
    return periods_df.select(
        *_DELIVERY_KEY,
        "gap_start",
        gap_end.alias("gap_end"),
        gap_hours.alias("gap_hours"),
        isnull("resumed").alias("ongoing"),
        _freshness_status(gap_hours, thresholds).alias("status"),
    ).filter(col("status") != PASS)


def _freshness_status(hours: Column, thresholds: ThresholdsByDelivery) -> Column:
    def get_status(threshold: Limits) -> Column:
        return (
            when(hours < threshold.warn, PASS)
            .when(hours < threshold.error, WARN)
            .otherwise(ERROR)
        )

    status = get_status(Limits())
    for (table, delivery), threshold in thresholds.items():
        status = when(
            (col("table_name") == table) & (col("feed") == delivery),
            get_status(threshold),
        ).otherwise(status)
    return status
