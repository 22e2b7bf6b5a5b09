"""Daily changes in the size of the marketing audience.

Daily snapshots are never materialized. Each version covers a date range, and only the deltas at the
range boundaries are summed, so the cost doesn't grow with the length of the period.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from optledger.model import ALL, DECISIONS, MARKETING, OPT_IN, REGISTRY_SCHEMA
from optledger.operators.frames import create_empty_df
from optledger.plans.serving import served


def compute_audience_trend(history_df: DataFrame, now: datetime) -> DataFrame:
    """Return `gained`, `lost` and size per channel for each day up to `now` whose audience changed as of midnight."""
    ranges_df = _get_effective_date_ranges(history_df, now)
    deltas_df = ranges_df.selectExpr(
        "*", "stack(2, first_day, 1, end_day, -1) AS (audience_day, step)"
    )
    is_opt_in = col("decision") == OPT_IN
    daily_df = (
        deltas_df.filter(col("audience_day") <= now.date())
        .groupBy("object_key", "channel", "audience_day")
        .agg(
            F.sum(when(is_opt_in, col("step"))).alias("ins"),
            F.sum(when(~is_opt_in, col("step"))).alias("outs"),
        )
        .fillna(0)
    )
    # Both windows have at most one row per day in each partition, even for hot keys.
    contact_window = Window.partitionBy("object_key", "channel").orderBy("audience_day")
    opt_ins = F.sum("ins").over(contact_window)
    opt_outs = F.sum("outs").over(contact_window)
    membership = {
        "listed": (opt_ins > 0) & (opt_outs == 0),
        "was_listed": (opt_ins > col("ins")) & (opt_outs == col("outs")),
    }
    audience_size = F.sum(col("gained") - col("lost")).over(
        Window.partitionBy("channel").orderBy("audience_day")
    )
    return (
        daily_df.withColumns(membership)
        .filter("listed <> was_listed")
        .groupBy("channel", "audience_day")
        .agg(count_if("listed").alias("gained"), count_if("was_listed").alias("lost"))
        .withColumn("audience_size", audience_size)
    )


def _get_effective_date_ranges(history_df: DataFrame, now: datetime) -> DataFrame:
    """Return the serving view's marketing decisions with their effective date range `[first_day, end_day)`."""
    validity_overrides = {
        "consent_start_date": greatest("consent_start_date", "valid_from"),
        "consent_end_date": least("consent_end_date", "valid_to"),
        "active": lit(True),
    }
    is_marketing_decision = col("communication_type").isin(MARKETING, ALL) & col(
        "decision"
    ).isin(*DECISIONS)
    return (
        served(
            history_df.withColumns(validity_overrides),
            create_empty_df(history_df.sparkSession, REGISTRY_SCHEMA),
            now,
        )
        .filter(isnotnull("object_key") & is_marketing_decision)
        .withColumns(
            {
                "first_day": _ceil_to_day("consent_start_date"),
                "end_day": _ceil_to_day("consent_end_date"),
            }
        )
        .filter("first_day < end_day")
    )


def _ceil_to_day(timestamp_col: str) -> Column:
    """Return the first date whose midnight is at or after the timestamp."""
    return date_add((col(timestamp_col) - timedelta(microseconds=1)).cast("date"), 1)
