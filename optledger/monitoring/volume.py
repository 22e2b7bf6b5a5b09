"""Anomaly detection and forecasting for each feed's daily row count.

The feeds are aggregated once. All downstream steps work on one row per feed and day.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    median,
    posexplode,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
)

from optledger.model import TEXT, shape
from optledger.operators.frames import create_small_df

BASELINE_DAYS = 28
ALERT_DEVIATIONS = 3
TRAINING_WEEKS = 26

_FEED_DAY_KEY = ["table_name", "landed_day"]


def count_daily_rows(loads: DataFrame) -> DataFrame:
    """Return the `row_count` per feed and `landed_day`. Days with no rows are omitted."""
    landed_day = col("landed_at").cast("date").alias("landed_day")
    return loads.groupBy("table_name", landed_day).agg(F.count("*").alias("row_count"))


def detect_anomalies(
    daily_counts: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    z_threshold: int = ALERT_DEVIATIONS,
) -> DataFrame:
    """Classify each day as `high`, `low`, `silent` or `normal` against its trailing baseline.

    A `silent` day has no rows although every day in its baseline had some. The comparison uses
    integer arithmetic, so rounding cannot misclassify a day that lies exactly on the threshold.
    """
    day_window = Window.partitionBy("table_name").orderBy("landed_day")
    fill_end = coalesce(date_sub(lead("landed_day").over(day_window), 1), "landed_day")
    zero_filled_counts = (
        daily_counts.withColumn("until", fill_end)
        .select(
            "table_name",
            "row_count",
            posexplode(sequence("landed_day", "until")).alias("after", "landed_day"),
        )
        .withColumn("row_count", when(col("after") == 0, col("row_count")).otherwise(0))
    )

    baseline_window = day_window.rowsBetween(-baseline_days, -1)
    count = col("row_count").cast("decimal(15, 0)")
    baseline_sum = F.sum(count).over(baseline_window)
    # The deviation from the mean is scaled by `baseline_days`, and the variance by its square.
    deviation = count * baseline_days - baseline_sum
    variance = (
        F.sum(count * count).over(baseline_window) * baseline_days
        - baseline_sum * baseline_sum
    )
    label = (
        when(
            deviation * deviation > variance * z_threshold**2,
            when(deviation > 0, "high").otherwise("low"),
        )
        .when((count == 0) & (F.min(count).over(baseline_window) > 0), "silent")
        .otherwise("normal")
    )
    labeled_counts = zero_filled_counts.select(
        *_FEED_DAY_KEY,
        "row_count",
        (baseline_sum.cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(variance) / baseline_days).alias("baseline_stddev"),
        label.alias("verdict"),
        F.count("*").over(baseline_window).alias("days_before"),
    )
    return labeled_counts.filter(col("days_before") == baseline_days).drop(
        "days_before"
    )


def forecast_volumes(
    daily_counts: DataFrame, tables: Sequence[str], start: date, horizon_days: int
) -> DataFrame:
    """Forecast each table's daily `expected_rows` from `start` onward, alongside its `actual_rows`.

    The model is a least-squares trend times a weekday factor, trained on days before `start`. The factor is
    the median ratio of that weekday's counts to the trend, which is robust to isolated spikes and outages.
    """
    dates = sequence(
        lit(start - timedelta(weeks=TRAINING_WEEKS)),
        lit(start + timedelta(days=horizon_days - 1)),
    )
    series = (
        create_small_df(
            daily_counts.sparkSession,
            [(table,) for table in tables],
            shape(table_name=TEXT),
        )
        .withColumn("landed_day", explode(dates))
        .join(daily_counts, _FEED_DAY_KEY, "left")
        .select(
            *_FEED_DAY_KEY,
            coalesce("row_count", lit(0)).alias("actual_rows"),
            datediff("landed_day", lit(start)).alias("day"),
            weekday("landed_day").alias("weekday"),
        )
    )
    table_window = Window.partitionBy("table_name")
    weekday_window = Window.partitionBy("table_name", "weekday")
    day = col("day")
    y_train = when(day < 0, col("actual_rows"))
    trend = (
        regr_intercept(y_train, day).over(table_window)
        + regr_slope(y_train, day).over(table_window) * day
    )
    weekday_factor = coalesce(
        median(try_divide(y_train, "trend")).over(weekday_window), lit(1.0)
    )
    return (
        series.withColumn("trend", greatest(trend, lit(0.0)))
        .withColumn("expected_rows", col("trend") * weekday_factor)
        .filter(day >= 0)
        .select(*_FEED_DAY_KEY, "actual_rows", "expected_rows")
    )
