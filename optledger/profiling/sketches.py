"""Single-pass estimates. Tasks shuffle fixed-size sketches instead of contacts, which avoids hot keys."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from optledger.functions.text import digits, has_digit
from optledger.functions.times import seconds_between
from optledger.operators.frames import union_all
from optledger.operators.statistics import merge_salt
from optledger.sources.feeds import Feed
from optledger.storage.scratch import keep

# Sketch sizes and their error bounds.
_DISTINCT_SKETCH_LG_K = 15  # Standard error: 0.6% of the count
_THETA_LG_NOM_ENTRIES = 16  # Standard error: 0.4% of the union
_QUANTILE_SKETCH_SIZE = 4096  # Rank error: 0.07% at 99% confidence
_MAX_TRACKED_PHONES = 10_000  # Count error: under 0.05% of all messages

LAG_PERCENTILES = (50, 90, 99)
# Midway between 0.1%, below which a phone is irrelevant, and 0.2%, at or above which it must be reported.
HEAVY_HITTER_SHARE = 0.0015


def estimate_distinct_contacts(target_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct contacts per channel and source. Channel totals have a null source.

    Channel totals merge the per-source sketches, so the table is scanned only once.
    """
    # Hash the key first because HyperLogLog ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("object_key"), _DISTINCT_SKETCH_LG_K)
    return (
        target_df.dropna(subset=["object_key", "channel", "source_system_id"])
        .groupBy("channel", "source_system_id", merge_salt())
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupingSets(
            [["channel", "source_system_id"], ["channel"]],
            "channel",
            "source_system_id",
        )
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("contacts"),
        )
    )


def estimate_phone_overlaps(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Estimate the phone union and intersection sizes for each pair of feeds, using one theta sketch per feed."""
    phones_df = union_all(
        feed.dialable_phones(df).select(
            lit(feed.source_id).alias("source"), xxhash64("phone").alias("phone")
        )
        for feed, df in feeds.items()
    )
    source_ids = sorted(feed.source_id for feed in feeds)
    partial_sketches_df = phones_df.groupBy("source", merge_salt()).agg(
        theta_sketch_agg("phone", _THETA_LG_NOM_ENTRIES).alias("sketch")
    )
    pivoted_df = partial_sketches_df.agg(
        *(
            theta_union_agg(
                when(col("source") == source_id, col("sketch")), _THETA_LG_NOM_ENTRIES
            ).alias(f"s{source_id}")
            for source_id in source_ids
        )
    )
    pairs = (
        struct(
            lit(a).cast("bigint").alias("source_a"),
            lit(b).cast("bigint").alias("source_b"),
            col(f"s{a}").alias("a"),
            col(f"s{b}").alias("b"),
        )
        for a, b in combinations(source_ids, 2)
    )
    return pivoted_df.select(inline(array(*pairs))).select(
        "source_a",
        "source_b",
        theta_sketch_estimate(theta_union("a", "b", _THETA_LG_NOM_ENTRIES)).alias(
            "union_phones"
        ),
        theta_sketch_estimate(theta_intersection("a", "b")).alias("shared_phones"),
    )


def estimate_landing_lags(loads_df: DataFrame) -> DataFrame:
    """Return approximate percentiles and the exact maximum of each feed's load-to-landing lag, in seconds."""
    lags_df = loads_df.select(
        "table_name", seconds_between(col("loaded_at"), col("landed_at")).alias("lag")
    )
    grouped_by_feed = (
        lags_df.groupBy("table_name", merge_salt())
        .agg(
            count("lag").alias("rows"),
            F.max("lag").alias("longest"),
            kll_sketch_agg_double("lag", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .filter("rows > 0")
        .groupBy("table_name")
    )
    merged_sketch = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    percentiles = (
        kll_sketch_get_quantile_double(merged_sketch, lit(percent / 100)).alias(
            f"p{percent}_seconds"
        )
        for percent in LAG_PERCENTILES
    )
    return grouped_by_feed.agg(
        F.sum("rows").alias("row_count"),
        *percentiles,
        F.max("longest").alias("max_seconds"),
    )


def find_heavy_hitter_phones(
    messages_df: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find phones whose estimated share of all messages is at least `min_share`, using frequent-items sketches.

    Each salt bucket's error is proportional to its own message count, so the bucket estimates can be summed.
    Spark's `approx_top_k_combine` is not used because it fails on empty partitions.
    """
    phones_df = messages_df.filter(has_digit("mobile")).select(
        digits("mobile").alias("phone")
    )
    top_k = expr(f"approx_top_k(phone, {_MAX_TRACKED_PHONES}, {_MAX_TRACKED_PHONES})")
    partial_counts = keep(
        phones_df.groupBy(merge_salt()).agg(
            count("*").alias("rows"), top_k.alias("top")
        ),
        n=F.sum("rows"),
    )
    return (
        partial_counts.rows.select(inline("top").alias("phone", "messages"))
        .groupBy("phone")
        .agg(F.sum("messages").alias("messages"))
        .withColumn("share", col("messages") / (partial_counts.measures["n"] or 1))
        .filter(col("share") >= min_share)
    )
