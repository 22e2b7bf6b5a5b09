"""Aggregate statistics for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, spark_partition_id

from optledger.operators.keyed import join_lookup
from optledger.operators.sliced_window import SlicedWindow

_MERGE_SALT_BUCKETS = 512


def compute_exact_medians(
    df: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `count` and exact `median` of the non-null values for each key.

    Spark's built-in `median` holds all of a group's distinct values in one task's memory. This
    ranks them with a sliced window instead and averages the middle one or two.
    """
    non_null_df = df.filter(isnotnull(value_col))
    window = SlicedWindow.fit(non_null_df, key, [value_col])
    value_counts = non_null_df.groupBy(*key, value_col).agg(count("*").alias("_copies"))
    sizes = non_null_df.groupBy(*key).count()
    ranked = join_lookup(
        window.running_sum(value_counts, "_through", col("_copies")),
        sizes,
        key,
        nulls_equal=True,
    )
    middle = ranked.filter("count BETWEEN 2 * (_through - _copies) AND 2 * _through")
    return middle.groupBy(*key).agg(
        F.max("count").alias("count"), avg(value_col).alias("median")
    )


def merge_salt() -> Column:
    """Return a salt column to group by in the first stage of a two-stage sketch merge.

    Each scan task produces one sketch per group. With salting, a group's final task merges a few
    hundred sketches rather than one for each of potentially a million scan tasks.
    """
    return (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("_lane")
