"""Jobs that run individual build layers on the legacy table to migrate its historical data.

Jobs that write a table do so under `output`, or in a new scratch directory.
"""

from collections.abc import Iterator, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from optledger.functions.times import timestamp_literal
from optledger.model import STAGING_SCHEMA
from optledger.period import PERIOD_END, QUARTER_START, YEAR_START
from optledger.plans.history import (
    backfill_daily,
    get_current_rows,
    get_history_table,
    get_latest_changes,
    take_snapshot,
    with_key_hash,
)
from optledger.plans.serving import served
from optledger.plans.settings import Reload
from optledger.plans.staging import merge_into, preview_reloads
from optledger.plans.target import sync_target, get_target_table
from optledger.plans.warehouse import SERVING_VIEW_NAME, Warehouse
from optledger.sources.landing import Location, read_table
from optledger.sources.tables import LEGACY_CONSENTS, SOURCE_REGISTRY
from optledger.storage.scratch import resolve_output_dir, scratch_scope
from optledger.storage.table import Table

__all__ = [
    "changed_business_keys",
    "history_daily_backfill",
    "history_snapshot",
    "latest_per_business_key",
    "served_as_of",
    "serving_view",
    "source_watermarks",
    "staging_upsert",
    "target_replace_changed_keys",
]

# One example of each supported reload configuration.
RELOAD_SCENARIOS = {
    "normal": Reload(),
    "one": Reload(YEAR_START, 1),
    "list": Reload(YEAR_START, [1, 4]),
    "all": Reload(YEAR_START),
    "map": Reload({1: YEAR_START, 5: date(2025, 6, 1)}),
}


def source_watermarks(
    spark: SparkSession,
    location: Location,
    reloads: Mapping[str, Reload] = RELOAD_SCENARIOS,
) -> DataFrame:
    """Return each source's watermark and its effective lower bound under each reload scenario."""
    return preview_reloads(
        _read_legacy_staging(spark, location),
        read_table(spark, location, SOURCE_REGISTRY),
        reloads,
    )


def staging_upsert(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Build a staging table as of the start of the quarter, then upsert a reload of the whole year."""
    legacy_df = _read_legacy_staging(spark, location)
    loaded_at = col("etl_timestamp")
    staging = Table(
        spark, f"{resolve_output_dir(spark, output)}/staging", STAGING_SCHEMA
    )
    staging.overwrite(
        legacy_df.filter(
            loaded_at.isNull() | (loaded_at < timestamp_literal(QUARTER_START))
        )
    )
    with scratch_scope():
        merge_into(staging, legacy_df.filter(loaded_at > timestamp_literal(YEAR_START)))
    return staging.read()


def latest_per_business_key(spark: SparkSession, location: Location) -> DataFrame:
    """Return the current row for each business key, with its hash key."""
    return with_key_hash(get_current_rows(_read_legacy_staging(spark, location)))


def history_snapshot(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Build the history table from a snapshot at the start of each quarter."""
    history = get_history_table(
        spark, f"{resolve_output_dir(spark, output)}/history", by_source=False
    )
    for snapshot_time, staging_df in _iter_quarterly_snapshots(spark, location):
        take_snapshot(history, staging_df, snapshot_time)
    return with_key_hash(history.read())


def changed_business_keys(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the keys added or changed by the last quarterly snapshot, or by `warehouse`'s latest run with changes."""
    return get_latest_changes(
        warehouse.history.read()
        if warehouse
        else history_snapshot(spark, location, output)
    )


def target_replace_changed_keys(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Build the target incrementally, replacing only the changed keys after each quarterly snapshot."""
    output_dir = resolve_output_dir(spark, output)
    history = get_history_table(spark, f"{output_dir}/history", by_source=False)
    target = get_target_table(spark, f"{output_dir}/target", by_source=False)
    for snapshot_time, staging_df in _iter_quarterly_snapshots(spark, location):
        take_snapshot(history, staging_df, snapshot_time)
        with scratch_scope():
            sync_target(target, history)
    return target.read()


def history_daily_backfill(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Backfill the warehouse history as if a build had run every midnight, so later builds can continue from it."""
    history = Warehouse(spark, resolve_output_dir(spark, output)).history
    with scratch_scope():
        backfill_daily(history, _read_legacy_staging(spark, location))
    return with_key_hash(history.read())


def served_as_of(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    now: datetime = QUARTER_START,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the published or reconstructed serving view as of `now`, as audit evidence for a contact made then."""
    if warehouse is None:
        warehouse = Warehouse(spark, resolve_output_dir(spark, output))
        history_daily_backfill(spark, location, warehouse.path)
        warehouse.registry.overwrite(read_table(spark, location, SOURCE_REGISTRY))
    return warehouse.served_at(now)


def build_legacy_serving_view(
    spark: SparkSession, location: Location, now: datetime = PERIOD_END
) -> DataFrame:
    """Run the serving view query against the legacy table."""
    return served(
        read_table(spark, location, LEGACY_CONSENTS),
        read_table(spark, location, SOURCE_REGISTRY),
        now,
    )


def serving_view(
    spark: SparkSession, location: Location, now: datetime = PERIOD_END
) -> DataFrame:
    """Register the serving view over the legacy table as a temporary view and return its rows."""
    view_df = build_legacy_serving_view(spark, location, now)
    view_df.createOrReplaceTempView(SERVING_VIEW_NAME)
    return view_df


def _read_legacy_staging(spark: SparkSession, location: Location) -> DataFrame:
    return read_table(spark, location, LEGACY_CONSENTS).drop("active")


def _iter_quarterly_snapshots(
    spark: SparkSession, location: Location
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield each quarter start with the rows loaded by then. The last also includes rows with a null load time."""
    legacy_df = _read_legacy_staging(spark, location)
    for snapshot_time in (YEAR_START, QUARTER_START):
        yield snapshot_time, legacy_df.filter(
            col("etl_timestamp") < timestamp_literal(snapshot_time)
        )
    yield PERIOD_END, legacy_df
