"""Streaming aggregations for SMS and build metrics, backed by Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from optledger.functions.times import truncate_to_hour
from optledger.model import DOUBLE, TEXT, TIME, LONG, shape
from optledger.monitoring.health import LOG_ORDER
from optledger.monitoring.run_log import HEALTHY_STATUSES
from optledger.sources.messages import communication_type, is_stop, phone_messages
from optledger.storage.table import Table
from optledger.streaming.sinks import keep_totals

SUPPRESSION_SCHEMA = shape(
    phone=TEXT,
    communication_type=TEXT,
    stop_count=LONG,
    message_count=LONG,
    first_stop_at=TIME,
    last_stop_at=TIME,
    last_message_at=TIME,
)
HOURLY_STOPS_SCHEMA = shape(
    hour_start=TIME, shortcode=TEXT, messages=LONG, stops=LONG, stop_rate=DOUBLE
)
STEP_HEALTH_SCHEMA = shape(
    node_name=TEXT,
    last_status=TEXT,
    last_run_at=TIME,
    last_success_at=TIME,
    total_runs=LONG,
    issue_runs=LONG,
    avg_seconds=DOUBLE,
)


def maintain_suppression_list(messages_df: DataFrame, table: Table) -> DataStreamWriter:
    """Track each phone and communication type with at least one STOP. Totals include messages before the STOP."""
    stop_time = when(is_stop(), col("modifieddatetime"))
    totals_df = (
        phone_messages(messages_df)
        .groupBy("phone", communication_type().alias("communication_type"))
        .agg(
            count(stop_time).alias("stop_count"),
            count("*").alias("message_count"),
            F.min(stop_time).alias("first_stop_at"),
            F.max(stop_time).alias("last_stop_at"),
            F.max("modifieddatetime").alias("last_message_at"),
        )
    )
    return keep_totals(
        totals_df.filter("stop_count > 0"), table, ["phone", "communication_type"]
    )


def maintain_hourly_stop_counts(
    messages_df: DataFrame, table: Table
) -> DataStreamWriter:
    """Count messages and STOPs per hour and short code. Late messages count toward their event-time hour."""
    totals_df = (
        messages_df.filter("modifieddatetime IS NOT NULL")
        .groupBy(
            truncate_to_hour(col("modifieddatetime")).alias("hour_start"), "shortcode"
        )
        .agg(count("*").alias("messages"), count_if(is_stop()).alias("stops"))
        .withColumn("stop_rate", col("stops") / col("messages"))
    )
    return keep_totals(totals_df, table, ["hour_start", "shortcode"])


def maintain_step_health(run_log_df: DataFrame, table: Table) -> DataStreamWriter:
    """Track each build step's run counts and latest status, ordered by log time rather than arrival time."""
    is_healthy = col("status").isin(*HEALTHY_STATUSES)
    totals_df = run_log_df.groupBy("node_name").agg(
        max_by("status", struct(*LOG_ORDER)).alias("last_status"),
        F.max("logged_at").alias("last_run_at"),
        F.max(when(is_healthy, col("logged_at"))).alias("last_success_at"),
        count("*").alias("total_runs"),
        count_if(~is_healthy).alias("issue_runs"),
        avg("execution_seconds").alias("avg_seconds"),
    )
    return keep_totals(totals_df, table, ["node_name"])
