"""The history layer: SCD Type 2 versions of each business key's consent."""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, struct, when
from pyspark.sql.types import StructType

from optledger.functions.consent import business_key_hash
from optledger.functions.times import next_midnight
from optledger.model import (
    BUSINESS_KEY,
    CHECKED_COLUMNS,
    HISTORY_SCHEMA,
    STAGING_SCHEMA,
    latest_consent_first,
)
from optledger.operators.keyed import KeyFilter, first_per_key
from optledger.operators.sliced_window import SlicedWindow
from optledger.operators.versions import (
    drop_zero_length_versions,
    open_versions,
    compute_version_changes,
)
from optledger.storage.changes import (
    ROW_LOCATION_COLUMNS,
    read_mutable_rows,
    materialize_located_rows,
    replace_rows,
)
from optledger.storage.scratch import keep, scratch_scope
from optledger.storage.table import (
    TASK_PARTITION_EXPR,
    FINAL_PARTITION,
    PartitionId,
    Table,
)


def get_history_table(
    spark: SparkSession,
    path: str,
    schema: StructType = HISTORY_SCHEMA,
    *,
    by_source: bool = True,
) -> Table:
    """Return a history table that stores closed versions in a separate, append-only partition."""
    return Table(
        spark,
        path,
        schema,
        by_source=by_source,
        bucket=f"if(valid_to IS NULL, {TASK_PARTITION_EXPR}, {FINAL_PARTITION})",
    )


def filter_complete_keys(
    staging: DataFrame, columns: Sequence[str] = STAGING_SCHEMA.names
) -> DataFrame:
    """Select `columns` and drop rows with a null in the business key, which can't be versioned."""
    return staging.selectExpr(*columns).dropna(subset=BUSINESS_KEY)


def get_current_rows(
    staging: DataFrame, columns: Sequence[str] = STAGING_SCHEMA.names
) -> DataFrame:
    """Return the latest consent row for each business key."""
    return first_per_key(
        filter_complete_keys(staging, columns), BUSINESS_KEY, latest_consent_first()
    )


def with_key_hash(rows: DataFrame) -> DataFrame:
    """Add the `business_key` hash after the staging columns, for readers that need a single-column key.

    The hash is never stored: it doesn't compress, and would take more space than all other columns combined.
    """
    extra_columns = [name for name in rows.columns if name not in STAGING_SCHEMA.names]
    return rows.select(
        *STAGING_SCHEMA.names, business_key_hash().alias("business_key"), *extra_columns
    )


def get_last_snapshot_time(
    history: Table, version_number: int | None = None
) -> datetime | None:
    """Return the latest snapshot time in the current or given version of the history table."""
    timestamp = history.version(version_number).notes.get("stamp")
    return timestamp and datetime.fromisoformat(timestamp)


def take_snapshot(
    history: Table,
    staging: DataFrame,
    snapshot_time: datetime,
    sources: Collection[PartitionId] | None = None,
    key_filter: KeyFilter | None = None,
    **metadata: Any,
) -> int:
    """Snapshot the staging rows of all or selected sources and return the number of versions opened or closed.

    With `key_filter`, only matching keys are ranked and compared. Closed versions are neither read nor rewritten.
    """
    base = history.version()
    metadata = {**metadata, "stamp": snapshot_time.isoformat()}
    if (
        last_snapshot_time := get_last_snapshot_time(history, base.number)
    ) and snapshot_time < last_snapshot_time:
        raise ValueError(
            f"the history has a run at {last_snapshot_time}, which is later than {snapshot_time}"
        )
    columns = [name for name in base.schema.names if name in staging.columns]
    if not base.folders:
        return history.append(
            open_versions(get_current_rows(staging, columns), snapshot_time),
            base=base,
            **metadata,
        )

    existing = read_mutable_rows(
        history, base, sources, key_filter and key_filter.touched
    )
    if key_filter is not None:
        staging = key_filter.touched(staging)
    with scratch_scope():
        current = get_current_rows(staging, columns)
        changes = materialize_located_rows(
            compute_version_changes(
                existing, current, BUSINESS_KEY, CHECKED_COLUMNS, snapshot_time
            )
        )
        versions = drop_zero_length_versions(changes.rows).drop(*ROW_LOCATION_COLUMNS)
        return replace_rows(history, base, changes, versions, **metadata)


def get_pending_sources(history: Table, staging: Table) -> set[PartitionId]:
    """Return the sources with staging rows not yet applied to the history, regardless of which run staged them."""
    history_version = history.version()
    staging_version = staging.version()
    processed_version = staging.version(history_version.notes.get("staging_version", 0))
    return (
        staging_version.sources_changed_since(processed_version)
        & staging_version.sources
    ) | (staging_version.sources - history_version.sources)


def advance_history(
    history: Table,
    staging: Table,
    snapshot_time: datetime,
    key_filter: KeyFilter | None = None,
    enrich_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Snapshot the staging table's pending sources, first applying `enrich_fn` to their rows if given."""
    pending_sources = get_pending_sources(history, staging)
    if history.exists() and not pending_sources:
        return 0
    version_number = staging.version().number
    rows = staging.read(pending_sources, number=version_number)
    return take_snapshot(
        history,
        enrich_fn(rows) if enrich_fn else rows,
        snapshot_time,
        pending_sources,
        key_filter,
        staging_version=version_number,
    )


def get_latest_changes(history: DataFrame) -> DataFrame:
    """Return the latest run's change feed: each key that opened a version, labeled `new` or `changed`."""
    latest_run_time = history.select(F.max("valid_from")).scalar()
    was_opened = col("valid_from") == latest_run_time
    was_closed = col("valid_to") == latest_run_time
    return (
        history.filter(was_opened | was_closed)
        .withColumn("opened", was_opened)
        .groupBy(*BUSINESS_KEY)
        .agg(
            F.max("valid_from").alias("changed_at"),
            when(bool_and("opened"), "new").otherwise("changed").alias("change_type"),
            F.max(when(~col("opened"), col("decision"))).alias("old_decision"),
            F.max(when(col("opened"), col("decision"))).alias("new_decision"),
        )
    )


def replay_snapshots(staging: DataFrame, seen_at: Column) -> DataFrame:
    """Replay a snapshot at each `seen_at` time in one pass, and return every row that was ever current.

    Rows that open a version get `valid_from` and `valid_to`; rows that became current without
    changing a checked column get neither. No other row can become current, whatever arrives
    later, so this result is enough to correct the history for late-arriving rows.

    `seen_at` must be non-decreasing in `etl_timestamp`. Load time is the ranking's second sort key,
    so a run's top-ranked new row becomes current if and only if no earlier row has a later start date.
    """
    rows = (
        filter_complete_keys(staging)
        .filter("etl_timestamp IS NOT NULL")
        .withColumn("seen_at", seen_at)
    )
    unskewed_df, skewed_df = SlicedWindow.fit(
        rows, BUSINESS_KEY, ["seen_at"], staging.count()
    ).split(rows)
    # Unskewed keys need one shuffle for all steps. Skewed keys have fewer rows after each step and are re-sliced.
    intervals = _compute_validity_intervals(
        unskewed_df.repartition(*BUSINESS_KEY), _build_unsliced_window
    )
    return (
        intervals
        if skewed_df is None
        else intervals.unionByName(
            _compute_validity_intervals(skewed_df, _build_sliced_window)
        )
    )


def extract_versions(replayed_df: DataFrame) -> DataFrame:
    """Return the history versions from the output of `replay_snapshots`."""
    return replayed_df.filter("valid_from IS NOT NULL")


def backfill_daily(history: Table, staging: DataFrame) -> int:
    """Initialize the history by replaying a snapshot at every midnight; later runs update it incrementally."""
    if history.exists():
        raise ValueError(f"{history.path} already holds a history")
    snapshot_time = next_midnight(col("etl_timestamp"))
    (last_snapshot_time,) = (
        filter_complete_keys(staging).agg(F.max(snapshot_time)).first()
    )
    versions = extract_versions(replay_snapshots(staging, snapshot_time))
    return history.overwrite(
        versions,
        stamp=last_snapshot_time and last_snapshot_time.isoformat(),
        backfilled=True,
    )


def get_backfilled_versions(history: Table) -> DataFrame:
    """Return the history as initialized by `backfill_daily`; empty if it was initialized by a build."""
    return history.read(number=1 if history.version().notes.get("backfilled") else 0)


def _compute_validity_intervals(
    rows: DataFrame, build_window: Callable[[DataFrame], tuple[DataFrame, SlicedWindow]]
) -> DataFrame:
    candidates, window = build_window(
        first_per_key(rows, [*BUSINESS_KEY, "seen_at"], latest_consent_first())
    )
    with_latest_start = window.running_max(
        candidates, "latest_start", col("consent_start_date")
    )
    effective_rows, window = build_window(
        with_latest_start.filter("consent_start_date <=> latest_start").drop(
            "latest_start"
        )
    )

    checked_values = struct(*CHECKED_COLUMNS)
    with_previous = window.previous(effective_rows, "before", checked_values)
    with_valid_from = with_previous.withColumn(
        "valid_from", when(~checked_values.eqNullSafe(col("before")), col("seen_at"))
    )
    with_next_valid_from = window.next_known(
        with_valid_from, "next_opening", col("valid_from")
    )
    valid_to = when(isnotnull("valid_from"), col("next_opening"))
    return with_next_valid_from.withColumn("valid_to", valid_to).select(
        *HISTORY_SCHEMA.names
    )


def _build_unsliced_window(rows: DataFrame) -> tuple[DataFrame, SlicedWindow]:
    return rows, SlicedWindow(BUSINESS_KEY, ["seen_at"])


def _build_sliced_window(rows: DataFrame) -> tuple[DataFrame, SlicedWindow]:
    rows, row_count, _ = keep(rows)
    return rows, SlicedWindow.fit(rows, BUSINESS_KEY, ["seen_at"], row_count)
