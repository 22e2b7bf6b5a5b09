"""Detect slowdowns in build steps and check whether data volume explains them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    regr_slope,
    try_divide,
    when,
)

from optledger.functions.times import timestamp_literal
from optledger.monitoring.run_log import COMPLETED_STATUSES, SUCCESS
from optledger.operators.keyed import join_lookup
from optledger.operators.statistics import compute_exact_medians

REGRESSION_FACTOR = 1.5


def detect_slowdowns(
    run_log: DataFrame, since: datetime, factor: float = REGRESSION_FACTOR
) -> DataFrame:
    """Compare each step's median duration from `since` onward with its earlier median, using completed runs only."""
    runs_df = run_log.filter(col("status").isin(*COMPLETED_STATUSES)).withColumn(
        "recent", col("logged_at") >= timestamp_literal(since)
    )

    def get_period_value(column: str, is_recent: bool) -> Column:
        return F.max(when(col("recent") == is_recent, col(column)))

    slowdown = try_divide("recent_median", "earlier_median")
    return (
        compute_exact_medians(runs_df, ["node_name", "recent"], "execution_seconds")
        .groupBy("node_name")
        .agg(
            coalesce(get_period_value("count", True), lit(0)).alias("recent_runs"),
            coalesce(get_period_value("count", False), lit(0)).alias("earlier_runs"),
            get_period_value("median", True).alias("recent_median"),
            get_period_value("median", False).alias("earlier_median"),
        )
        .withColumns(
            {"slowdown": slowdown, "regressed": coalesce(slowdown > factor, lit(False))}
        )
    )


def fit_duration_regressions(run_log: DataFrame, test_from: datetime) -> DataFrame:
    """Fit a least-squares regression of duration on rows written for each step, and report its test errors.

    Runs before `test_from` form the training set, and the rest form the test set. A positive
    `test_bias` indicates a slowdown that larger loads don't explain.
    """
    runs_df = run_log.filter((col("status") == SUCCESS) & isnotnull("rows_affected"))
    is_test = col("logged_at") >= timestamp_literal(test_from)
    seconds = col("execution_seconds")
    row_count = col("rows_affected")

    slope = coalesce(
        when(F.min(row_count) < F.max(row_count), regr_slope(seconds, row_count)),
        lit(0.0),
    )
    coefficients_df = (
        runs_df.filter(~is_test)
        .groupBy("node_name")
        .agg(
            count("*").alias("train_rows"),
            (avg(seconds) - slope * avg(row_count)).alias("intercept"),
            slope.alias("seconds_per_row"),
        )
    )
    residual = seconds - (col("intercept") + col("seconds_per_row") * row_count)
    test_metrics_df = (
        join_lookup(runs_df.filter(is_test), coefficients_df, ["node_name"])
        .groupBy("node_name")
        .agg(
            count("*").alias("test_rows"),
            avg(F.abs(residual)).alias("test_mae"),
            avg(residual).alias("test_bias"),
        )
    )
    return (
        coefficients_df.join(test_metrics_df, "node_name", "left")
        .fillna({"test_rows": 0})
        .select(
            "node_name",
            "train_rows",
            "test_rows",
            "intercept",
            "seconds_per_row",
            "test_mae",
            "test_bias",
        )
    )
