"""SCD Type 2 history: one row per version of a key, valid from `valid_from` until `valid_to`."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from optledger.functions.times import timestamp_literal
from optledger.operators.contract import extend


def open_versions(current: DataFrame, snapshot_time: datetime) -> DataFrame:
    """Return each row as an open version, valid from `snapshot_time`."""
    return current.withColumns(
        {
            "valid_from": timestamp_literal(snapshot_time),
            "valid_to": lit(None).cast("timestamp_ntz"),
        }
    )


def compute_version_changes(
    history: DataFrame,
    current: DataFrame,
    key: Sequence[str],
    checked_columns: Sequence[str],
    snapshot_time: datetime,
) -> DataFrame:
    """Return the versions closed or opened by a snapshot of `current` at `snapshot_time`.

    `current` must have one row per key and no null keys. A new key opens a version. A key whose
    `checked_columns` differ from its open version closes that version and opens another. Unchanged
    and absent keys produce no changes. Columns missing from `current` are null in new versions.

    Both sides of the join have one row per key, so there is no key skew.
    """
    value_columns = [name for name in history.columns if name not in key]
    old_df = history.filter("valid_to IS NULL").select(
        *key, struct(*value_columns).alias("old")
    )
    new_df = extend(open_versions(current, snapshot_time), history.schema).select(
        *key, struct(*value_columns).alias("new")
    )
    is_unchanged = " AND ".join(
        f"old.`{name}` <=> new.`{name}`" for name in checked_columns
    )
    return (
        new_df.join(old_df, list(key), "left")
        .filter(f"old IS NULL OR NOT ({is_unchanged})")
        .select(
            *key,
            inline(
                array(
                    col("old").withField("valid_to", timestamp_literal(snapshot_time)),
                    "new",
                )
            ),
        )
        .filter("valid_from IS NOT NULL")
    )


def drop_zero_length_versions(versions: DataFrame) -> DataFrame:
    """Drop zero-length versions, so that a rerun with the same snapshot time corrects the earlier run."""
    return versions.filter("NOT valid_from <=> valid_to")


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the history as of a past time, dropping later versions and reopening those they closed."""
    valid_to = when(col("valid_to") <= timestamp_literal(as_of), col("valid_to"))
    return history.filter(col("valid_from") <= timestamp_literal(as_of)).withColumn(
        "valid_to", valid_to
    )
