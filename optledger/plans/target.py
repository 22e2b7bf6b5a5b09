"""The target layer: the history in the schema that legacy consumers expect, with an `active` flag."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull
from pyspark.sql.types import StructType

from optledger.functions.times import timestamp_literal
from optledger.model import BUSINESS_KEY, TARGET_SCHEMA
from optledger.operators.keyed import narrowed_to
from optledger.plans.history import get_last_snapshot_time
from optledger.storage.changes import (
    ROW_LOCATION_COLUMNS,
    read_mutable_rows,
    materialize_located_rows,
    replace_rows,
)
from optledger.storage.table import TASK_PARTITION_EXPR, FINAL_PARTITION, Table, Version


def get_target_table(
    spark: SparkSession,
    path: str,
    schema: StructType = TARGET_SCHEMA,
    *,
    by_source: bool = True,
) -> Table:
    """Return a target table that stores inactive rows in a separate, append-only partition."""
    return Table(
        spark,
        path,
        schema,
        by_source=by_source,
        bucket=f"if(active, {TASK_PARTITION_EXPR}, {FINAL_PARTITION})",
    )


def build_target_rows(history_df: DataFrame) -> DataFrame:
    """Return one target row per row version, flagging open versions as active."""
    return history_df.withColumn("active", isnull("valid_to")).drop(
        "valid_from", "valid_to", "business_key"
    )


def sync_target(target: Table, history: Table, *, rebuild: bool = False) -> int:
    """Sync the target with the history and return the number of row versions opened or closed.

    The target records the last history version it synced, so it also picks up changes from
    runs that stopped before the target step. A target with no synced version is rebuilt.
    """
    history_version = history.version()
    target_version = target.version()
    synced_version = history.version(target_version.notes.get("history_version", 0))
    if rebuild or synced_version.number == 0:
        target_df = build_target_rows(history.read(number=history_version.number))
        return target.overwrite(
            target_df, base=target_version, history_version=history_version.number
        )
    if purged_sources := target_version.sources - history_version.sources:
        target.drop_sources(purged_sources)
        target_version = target.version(target_version.number + 1)
    if (
        history_version.folders == synced_version.folders
        and history_version.sources == target_version.sources
    ):
        return 0

    changed_df = build_target_rows(
        _get_unsynced_versions(history, history_version, synced_version, target_version)
    )
    # Each key has one active row on either side, so this join has no hot key.
    join_key = [*BUSINESS_KEY, "active"]
    opened_df = changed_df.filter("active")
    filter_to_keys = partial(
        narrowed_to, keys=opened_df, key=BUSINESS_KEY, count=opened_df.count()
    )
    candidate_df = read_mutable_rows(
        target,
        target_version,
        history_version.sources_changed_since(synced_version),
        filter_to_keys,
    )
    superseded = materialize_located_rows(
        candidate_df.join(opened_df, join_key, "left_semi").select(
            *ROW_LOCATION_COLUMNS
        )
    )
    return replace_rows(
        target,
        target_version,
        superseded,
        changed_df,
        history_version=history_version.number,
    )


def store_candidate(target: Table, df: DataFrame) -> int:
    """Overwrite the target with rows not derived from the history. The next build restores it from the history."""
    return target.overwrite(df, history_version=0)


def _get_unsynced_versions(
    history: Table,
    history_version: Version,
    synced_version: Version,
    target_version: Version,
) -> DataFrame:
    """Return rows opened or closed since `synced_version` (in newer folders), plus all rows of sources not in the target."""
    missing_sources_df = history.read_folders(
        history_version,
        history.folders(
            history_version, history_version.sources - target_version.sources
        ),
    )
    new_folders = [
        name
        for name in history.folders(history_version, target_version.sources)
        if name not in synced_version.folders
    ]
    if not new_folders:
        return missing_sources_df
    later_versions = map(
        history.version, range(synced_version.number + 1, history_version.number + 1)
    )
    first_unsynced_write = next(
        version
        for version in later_versions
        if version.folders.keys() - synced_version.folders.keys()
    )
    lower_bound = timestamp_literal(
        get_last_snapshot_time(history, first_unsynced_write.number)
    )
    changed_df = history.read_folders(history_version, new_folders).filter(
        coalesce("valid_to", "valid_from") >= lower_bound
    )
    return changed_df.unionByName(missing_sources_df)
