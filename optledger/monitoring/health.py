"""Report the health of each build step from the run log.

There are few steps but the number of runs keeps growing, so no query here shuffles all of a step's
rows into a single task.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from optledger.functions.times import timestamp_literal
from optledger.monitoring.run_log import COMPLETED_STATUSES, HEALTHY_STATUSES, SKIPPED
from optledger.operators.sliced_window import SlicedWindow

LOG_ORDER = ("logged_at", "invocation_id", "node_id")

# Written in SQL so a catalog can store it as a view. Durations are summed as decimals so that
# row order cannot affect rounding.
_HEALTH_VIEW = f"""
SELECT
    node_name,
    latest.resource_type,
    latest.status AS last_status,
    last_success_at,
    ({{now}} - last_success_at::DATE::TIMESTAMP_NTZ) div INTERVAL '1' HOUR - hour(last_success_at)
        AS hours_since_success,
    latest.execution_seconds AS last_seconds,
    round(week_seconds, 1)::DOUBLE AS avg_seconds_7d,
    latest.rows_affected AS last_rows,
    runs_7d,
    total_runs,
    latest.logged_at AS last_run_at,
    latest.message AS last_message
FROM (
    SELECT
        node_name,
        max(struct({", ".join(LOG_ORDER)}, resource_type, status, execution_seconds, rows_affected, message)) AS latest,
        max(logged_at) FILTER (WHERE status IN {HEALTHY_STATUSES}) AS last_success_at,
        avg(try_cast(execution_seconds AS DECIMAL(28, 12))) FILTER (WHERE this_week) AS week_seconds,
        count_if(this_week) AS runs_7d,
        count(*) AS total_runs
    FROM (SELECT *, logged_at >= {{now}} - INTERVAL '7' DAY AS this_week FROM {{run_log}})
    GROUP BY node_name
)
ORDER BY last_status IN {HEALTHY_STATUSES}, node_name
"""


def health(run_log: DataFrame, now: datetime) -> DataFrame:
    """Summarize each step's last run, last success and past seven days, listing unhealthy steps first."""
    query = _HEALTH_VIEW.format(run_log="{run_log}", now=f"TIMESTAMP_NTZ '{now}'")
    return run_log.sparkSession.sql(query, run_log=run_log)


def health_view_sql(run_log_table: str) -> str:
    """Return SQL for a `health` view over `run_log_table`. It uses the current time, so it shows when builds stop."""
    return _HEALTH_VIEW.format(
        run_log=run_log_table, now="convert_timezone('UTC', localtimestamp())"
    )


def build_audit_trail(run_log: DataFrame) -> DataFrame:
    """Return every logged step with a `line_number`, counting from the most recent run."""
    runs_df = run_log.select(
        "invocation_id",
        "node_id",
        "node_name",
        "status",
        "execution_seconds",
        "rows_affected",
        "logged_at",
    ).withColumn("age", timestamp_literal(datetime.max) - col("logged_at"))
    global_window = SlicedWindow.fit(runs_df, [], ["age", "invocation_id", "node_id"])
    return global_window.running_sum(runs_df, "line_number", lit(1)).select(
        "line_number",
        "invocation_id",
        "node_name",
        "status",
        "execution_seconds",
        "rows_affected",
        "logged_at",
    )


def failure_streaks(run_log: DataFrame) -> DataFrame:
    """Return each step's streaks of consecutive failed or skipped runs, with their recovery times."""
    runs_df = run_log.select("node_name", *LOG_ORDER, "status")
    step_window = SlicedWindow.fit(runs_df, ["node_name"], LOG_ORDER)
    is_completed = col("status").isin(*COMPLETED_STATUSES)

    # Gaps and islands: a streak's runs and the run that ends it share the same count of earlier completed runs.
    streaks_df = (
        step_window.running_sum(runs_df, "good_runs", is_completed.cast("int"))
        .groupBy("node_name", col("good_runs") - is_completed.cast("int"))
        .agg(
            F.min(struct(*LOG_ORDER, "status")).alias("first"),
            count_if(~is_completed).alias("down_runs"),
            count_if(col("status") == SKIPPED).alias("skipped_runs"),
            F.max(when(is_completed, col("logged_at"))).alias("recovered_at"),
        )
        .filter("down_runs > 0")
        .select("node_name", "first.*", "down_runs", "skipped_runs", "recovered_at")
    )
    return step_window.running_sum(streaks_df, "streak_number", lit(1)).select(
        "node_name",
        "streak_number",
        col("logged_at").alias("started_at"),
        col("status").alias("first_status"),
        "down_runs",
        "skipped_runs",
        "recovered_at",
    )
