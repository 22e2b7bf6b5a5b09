"""An as-of join, which Spark's DataFrame API does not provide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from optledger.operators.sliced_window import SlicedWindow


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    size: int | None = None,
) -> DataFrame:
    """Add `value_col` from the latest matching event at or before each row's time, or null if there is none.

    Both DataFrames must use the same key and time column names. Key matching is null-safe, and
    ties on time resolve to the greatest value. Events with a null time or value are ignored, and
    a row with a null time matches its key's latest event.

    Rows and events are unioned and sorted together, so the cost is one shuffle regardless of how
    many of each a key has. Pass their approximate combined row count as `size` to skip a count.
    """
    valid_events = events.select(*key, time_col, value_col).dropna(
        subset=[time_col, value_col]
    )
    # Sort events before rows with the same timestamp so that the match is inclusive.
    left = df.withColumn("_turn", lit(1))
    right = valid_events.withColumn("_turn", lit(0))
    timeline = left.unionByName(right, allowMissingColumns=True)
    window = SlicedWindow.fit(timeline, key, [time_col, "_turn", value_col], size)
    filled = window.last_known(timeline, "_latest", col(value_col))
    return filled.filter("_turn = 1").select(
        *df.columns, col("_latest").alias(value_col)
    )
