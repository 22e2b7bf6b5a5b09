"""Copy-on-write updates to a `Table`: append new rows and rewrite only the partitions with deleted rows."""

from collections.abc import Callable, Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    shiftright,
    xxhash64,
)

from optledger.operators.bitmap import MAX_BROADCAST_ROWS, BitmapPosition, bit_mask
from optledger.operators.keyed import split_by_keys
from optledger.operators.merge import MergeFn
from optledger.storage.scratch import Materialized, keep
from optledger.storage.table import (
    FINAL_PARTITION,
    PartitionId,
    Table,
    Version,
    bucket_of,
)

# A stored row's location: its partition directory, file path hash and row index within the file.
ROW_LOCATION_COLUMNS = (_FOLDER, _FILE, _ROW) = ("_folder", "_file", "_row")

# Filters rows while preserving all columns.
RowFilter = Callable[[DataFrame], DataFrame]


class MergeResult(NamedTuple):
    """The number of upserted rows (`rows`) and the existing rows they replaced (`displaced`)."""

    rows: int
    displaced: Materialized


def read_mutable_rows(
    table: Table,
    base: Version,
    sources: Collection[PartitionId] | None = None,
    row_filter: RowFilter | None = None,
) -> DataFrame:
    """Read the rows outside the final bucket that pass `row_filter`, adding `ROW_LOCATION_COLUMNS`.

    Parsing file paths is expensive, so it is done after filtering.
    """
    folders = [
        name
        for name in table.folders(base, sources)
        if bucket_of(name) != FINAL_PARTITION
    ]
    return _read_rows_with_location(table, base, folders, row_filter)


def materialize_located_rows(df: DataFrame) -> Materialized:
    """Materialize rows that have `ROW_LOCATION_COLUMNS` and collect their partition directories."""
    return keep(df, folders=collect_set(_FOLDER))


def replace_rows(
    table: Table,
    base: Version,
    to_delete: Materialized,
    new_df: DataFrame,
    **notes: Any,
) -> int:
    """Delete the rows in `to_delete`, insert `new_df` and return the number of rows inserted.

    Files are immutable, so a bitmap of row positions identifies the deletes without shuffling the retained rows.
    """
    folders = to_delete.measures["folders"]
    if not folders:
        return table.append(new_df, base=base, **notes)
    positions = BitmapPosition(col(_FILE), shiftright(_ROW, 6), bit_mask(col(_ROW)))
    bitmap_df = positions.bitmap(to_delete.rows.filter(isnotnull(_FILE)))
    row_count = to_delete.size
    if row_count > MAX_BROADCAST_ROWS:
        bitmap_df, row_count, _ = keep(bitmap_df)
    if row_count <= MAX_BROADCAST_ROWS:
        bitmap_df = broadcast(bitmap_df)
    retained_df = (
        _read_rows_with_location(table, base, folders)
        .join(bitmap_df, positions.are_set(), "left_anti")
        .drop(*ROW_LOCATION_COLUMNS)
    )
    return table.exchange(base, folders, new_df, retained_df, **notes)


def merge_rows(
    table: Table,
    batch: Materialized,
    key: Sequence[str],
    merge_fn: MergeFn,
    sources: Collection[PartitionId] | None = None,
    *,
    nulls_equal: bool = False,
    **notes: Any,
) -> MergeResult:
    """Merge a batch with the existing rows that match on `key`. `merge_fn` must handle each key independently."""

    def filter_to_batch_keys(existing_df: DataFrame) -> DataFrame:
        return split_by_keys(
            existing_df, batch.rows, key, batch.size, nulls_equal=nulls_equal
        ).having

    base = table.version()
    if base.folders:
        matched = materialize_located_rows(
            read_mutable_rows(table, base, sources, filter_to_batch_keys)
        )
    else:
        matched = Materialized(
            read_mutable_rows(table, base, sources), 0, {"folders": []}
        )
    merged_df = merge_fn(matched.rows.drop(*ROW_LOCATION_COLUMNS), batch.rows)
    return MergeResult(replace_rows(table, base, matched, merged_df, **notes), matched)


def _read_rows_with_location(
    table: Table,
    base: Version,
    folders: Collection[str],
    row_filter: RowFilter | None = None,
) -> DataFrame:
    df = table.read_folders(base, folders)
    if not folders:
        return df.withColumns(
            {_FOLDER: lit(""), _FILE: lit(0).cast("long"), _ROW: lit(0).cast("long")}
        )
    df = df.selectExpr(
        "*",
        "_metadata.file_path AS _path",
        "_metadata.file_name AS _name",
        f"_metadata.row_index AS {_ROW}",
    )
    folder = expr(
        "'data/' || substring_index(substring_index(_path, '/data/', -1), '/' || _name, 1)"
    )
    filtered_df = row_filter(df) if row_filter else df
    return filtered_df.withColumns({_FOLDER: folder, _FILE: xxhash64("_path")}).drop(
        "_path", "_name"
    )
