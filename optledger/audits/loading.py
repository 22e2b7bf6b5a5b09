"""Audits for failure modes of incremental loading by watermark and upsert key."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from optledger.functions.times import timestamp_literal
from optledger.model import BUSINESS_KEY, OPT_OUT, STAGING_SCHEMA, UPSERT_KEY


def find_key_collisions(staging_df: DataFrame) -> DataFrame:
    """Return upsert keys shared by multiple rows, of which a merge can keep only one.

    `contact_count` > 1 means that a merge overwrites one contact with another. `tied_rows` counts the
    distinct rows at the latest load time; if it is > 1, load time alone can't determine which to keep.

    Exact duplicates are counted first, then contacts and load times as grouping sets. To limit skew, each
    step groups by extra columns that distribute a hot key, and only partial counts are aggregated per key.
    """
    distinct_df = (
        staging_df.filter("source_identifier IS NOT NULL")
        .groupBy(*STAGING_SCHEMA.names)
        .count()
    )
    grouping_sets = [[*UPSERT_KEY, "object_key"], [*UPSERT_KEY, "etl_timestamp"]]
    partial_counts_df = distinct_df.groupingSets(
        grouping_sets, *UPSERT_KEY, "object_key", "etl_timestamp"
    ).agg(
        (grouping("object_key") == 0).alias("is_contact"),
        F.sum("count").alias("copies"),
        count("*").alias("distinct_rows"),
        count_if(col("decision") == OPT_OUT).alias("opt_outs"),
    )
    has_mixed_decisions = F.sum("opt_outs").between(1, F.sum("distinct_rows") - 1)
    key_counts_df = partial_counts_df.groupBy(
        "source_system_id", "source_identifier", "channel", "communication_type"
    ).agg(
        F.sum(when(col("is_contact"), col("copies"))).alias("row_count"),
        count_if("is_contact").alias("contact_count"),
        (has_mixed_decisions.cast("bigint") + 1).alias("decision_count"),
        max_by("distinct_rows", "etl_timestamp").alias("tied_rows"),
    )
    return key_counts_df.filter("row_count > 1")


def find_missed_late_rows(normalized_df: DataFrame, run_time: datetime) -> DataFrame:
    """Count rows that landed after a run with a load time at or below its watermark, per source and channel.

    `earliest_missed` shows how far back to reload. Rows from before and after the run are separate scans
    filtered on `landed_at`, so each row is normalized once. Only one row per source is broadcast.
    """
    landed_before_run = col("landed_at") < timestamp_literal(run_time)
    loaded_at = col("etl_timestamp")
    group_keys = ["source_system_id", "channel"]
    max_load_times_df = (
        normalized_df.filter(landed_before_run)
        .groupBy(*group_keys)
        .agg(F.max(loaded_at).alias("newest"))
    )
    watermarks_df = max_load_times_df.groupBy("source_system_id").agg(
        F.max("newest").alias("watermark")
    )

    is_missed = coalesce(loaded_at <= col("watermark"), lit(True))
    post_run_counts_df = (
        normalized_df.filter(~landed_before_run)
        .join(broadcast(watermarks_df), "source_system_id", "left")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("later_rows"),
            count_if(is_missed).alias("missed_rows"),
            count_if(is_missed & (col("decision") == OPT_OUT)).alias("missed_opt_outs"),
            F.min(when(is_missed, loaded_at)).alias("earliest_missed"),
        )
    )
    watermark = F.max("newest").over(Window.partitionBy("source_system_id"))
    return (
        max_load_times_df.join(post_run_counts_df, group_keys, "full")
        .select(
            *group_keys,
            watermark.alias("watermark"),
            "later_rows",
            "missed_rows",
            "missed_opt_outs",
            "earliest_missed"
        )
        .fillna(0)
    )


def find_stale_consents(active_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Return active target rows whose key is no longer in staging because the source record's contact changed.

    Each key has one active row, so neither side of the join is skewed.
    """
    return active_df.join(
        staging_df.select(*BUSINESS_KEY).distinct(), list(BUSINESS_KEY), "left_anti"
    ).select(*STAGING_SCHEMA.names)


def profile_lookup_join(
    name: str, input_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Return one row of match statistics for a lookup join. Each side must contain only its join key column.

    Uses per-key counts instead of joining, so the audit stays cheap even when the join has high fan-out.
    """
    keys_df = (
        input_df.selectExpr("*", "true")
        .union(lookup_df.selectExpr("*", "false"))
        .toDF("key", "asks")
    )
    key_counts_df = keys_df.groupBy("key").agg(
        count_if("asks").alias("rows"), count_if(~col("asks")).alias("matches")
    )
    match_count = when(isnotnull("key"), col("matches"))

    def count_rows_where(condition: Column, weight: Column | int = 1) -> Column:
        return coalesce(F.sum(when(condition, col("rows") * weight)), lit(0))

    return key_counts_df.agg(
        lit(name).alias("lookup_name"),
        count_rows_where(lit(True)).alias("input_rows"),
        count_rows_where(isnull("key")).alias("null_key_rows"),
        count_rows_where(match_count == 0).alias("unmatched_rows"),
        count_rows_where(match_count == 1).alias("single_rows"),
        count_rows_where(match_count > 1).alias("multiplied_rows"),
        count_rows_where(match_count > 1, weight=match_count - 1).alias("extra_rows"),
    )
