"""Jobs that simulate the build's operational procedures against a landing area.

Every feed row has a landing timestamp, so any schedule can be replayed. Each job starts from empty
storage at `output`, or in a new scratch directory, loads the data landed by the start of the quarter,
runs one procedure at the end of the period and returns the stored table that shows its effect.
"""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit

from optledger.model import TEXT, LONG, shape
from optledger.monitoring.run_log import TEST
from optledger.normalize.catalog import (
    DO_NOT_CALL,
    LEADS,
    PRIVACY,
    PROFILES,
    SOURCES,
    TEXTING,
)
from optledger.operators.frames import create_small_df, union_all
from optledger.period import PERIOD_END, QUARTER_START, YEAR_START
from optledger.plans.build import build, build_staging
from optledger.plans.cutover import migrate_legacy
from optledger.plans.history import with_key_hash
from optledger.plans.settings import (
    DAILY_SOURCES,
    HOURLY_SOURCES,
    BuildSettings,
    Reload,
    SourceSelection,
)
from optledger.plans.staging import update_staging, get_watermarks
from optledger.plans.warehouse import Warehouse
from optledger.quality.suite import logged_failing_rows
from optledger.session import partitions_for, table_settings
from optledger.sources.landing import Landing, Location, get_landing
from optledger.sources.tables import LEGACY_CONSENTS, SOURCE_REGISTRY
from optledger.storage.scratch import resolve_output_dir, scratch_scope
from optledger.storage.table import Table

__all__ = [
    "add_column_build",
    "backfill_one_source",
    "daily_heavy_build",
    "full_build",
    "full_refresh_build",
    "hourly_light_build",
    "incremental_build",
    "incremental_staging",
    "legacy_cutover",
    "logged_build_figures",
    "onboard_new_source",
    "purge_and_rebuild_source",
    "reload_from_date",
    "reload_per_source_dates",
    "serving_view_changes",
    "stage_all_sources",
]

HOUR = timedelta(hours=1)


def create_scratch_warehouse(
    spark: SparkSession, output: str | None = None
) -> Warehouse:
    """Create a warehouse for a simulation. Raises if one already exists, so real data is never modified."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    if warehouse.staging.exists():
        raise ValueError(
            f"a rehearsal needs empty storage, but {warehouse.path} holds an installation"
        )
    return warehouse


def run_initial_build(
    landing: Landing, output: str | None = None, sources: SourceSelection = None
) -> Warehouse:
    """Create a warehouse and run its initial build as of the start of the quarter."""
    warehouse = create_scratch_warehouse(landing.spark, output)
    build(
        landing.as_of(QUARTER_START), warehouse, BuildSettings(QUARTER_START, sources)
    )
    return warehouse


def run_staging_loads(output: str | None, *landings: Landing) -> Table:
    """Create a staging table and load it from each landing area snapshot in order."""
    staging = create_scratch_warehouse(landings[0].spark, output).staging
    with table_settings(staging.spark), scratch_scope():
        for landing in landings:
            update_staging(landing, staging, BuildSettings(PERIOD_END))
    return staging


def stage_all_sources(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Return the staging table after an initial load of all sources."""
    return run_staging_loads(output, get_landing(spark, location)).read()


def incremental_staging(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Return the staging table after an initial load and one incremental load from each source's watermark."""
    landing = get_landing(spark, location)
    return run_staging_loads(output, landing.as_of(QUARTER_START), landing).read()


def full_build(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    run_time: datetime = PERIOD_END,
    environment: str | None = None,
) -> DataFrame:
    """Return the serving view after one full build; empty if a failed check blocked publishing."""
    landing = get_landing(spark, location)
    warehouse = create_scratch_warehouse(spark, output)
    build(
        replace(landing, environment=environment or landing.environment),
        warehouse,
        BuildSettings(run_time),
    )
    return warehouse.serving.read()


def incremental_build(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Return the target after a regular scheduled build."""
    return _run_two_builds(
        spark, location, output, BuildSettings(PERIOD_END)
    ).target.read()


def daily_heavy_build(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Return the target after the daily build, which loads only the heavy sources."""
    return _run_two_builds(
        spark, location, output, BuildSettings(PERIOD_END, DAILY_SOURCES)
    ).target.read()


def hourly_light_build(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Return the history after the period's last two hourly builds, which load only the light sources."""
    return with_key_hash(
        _run_hourly_builds(get_landing(spark, location), output).history.read()
    )


def logged_build_figures(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return affected rows per layer and failing rows per check, from the log of `warehouse` or the hourly builds."""
    log = (
        warehouse or _run_hourly_builds(get_landing(spark, location), output)
    ).run_log.read()
    metrics = log.filter(
        col("node_name").isin("staging", "history", "target")
        | (col("resource_type") == TEST)
    )
    failing_rows = logged_failing_rows().alias("failing_rows")
    return metrics.select(
        "logged_at",
        "node_name",
        "status",
        "rows_affected",
        failing_rows,
        "execution_seconds",
    )


def add_column_build(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Return the target after a build that adds the source's `data_origin` to the schema of every layer."""
    landing = get_landing(spark, location)
    warehouse = Warehouse(
        spark,
        run_initial_build(landing, output).path,
        more_columns={"data_origin": TEXT},
    )
    origins = broadcast(
        landing.read(SOURCE_REGISTRY).select("source_system_id", "data_origin")
    )

    def with_origin(df: DataFrame) -> DataFrame:
        return df.drop("data_origin").join(origins, "source_system_id", "left")

    sources = [source.then(with_origin) for source in SOURCES]
    build(landing, warehouse, BuildSettings(PERIOD_END, fill_in=with_origin), sources)
    return warehouse.target.read()


def serving_view_changes(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the rows added, changed or removed by the latest publish of the serving view.

    If no warehouse is given, simulates a build that retires the profiles source.
    """
    output_dir = resolve_output_dir(spark, output)
    previous_version = None
    if warehouse is None:
        landing = get_landing(spark, location)
        warehouse = run_initial_build(landing, output_dir)
        previous_version = warehouse.serving.last_number()
        warehouse.purge_source(PROFILES.id, PERIOD_END)
        build(
            landing,
            warehouse,
            BuildSettings(PERIOD_END),
            [source for source in SOURCES if source is not PROFILES],
        )
    change_set = Table(spark, f"{output_dir}/view_changes")
    with table_settings(spark), partitions_for(spark, 2 * warehouse.target.size()):
        change_set.overwrite(warehouse.serving.changes(previous_version))
    return change_set.read()


def legacy_cutover(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Return the history after migrating the legacy loader's data and running the first build on top of it."""
    landing = get_landing(spark, location)
    warehouse = create_scratch_warehouse(spark, output)
    migrate_legacy(
        landing.read(LEGACY_CONSENTS),
        landing.read(SOURCE_REGISTRY),
        warehouse,
        PERIOD_END,
    )
    build(landing, warehouse, BuildSettings(PERIOD_END + HOUR))
    return with_key_hash(warehouse.history.read())


def reload_from_date(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Return the staging table after reloading the year's privacy requests and texting permissions."""
    settings = BuildSettings(
        PERIOD_END, reload=Reload(YEAR_START, [PRIVACY.id, TEXTING.id])
    )
    return _run_two_builds(spark, location, output, settings).staging.read()


def reload_per_source_dates(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Return the target after reloading privacy requests and profiles in one run, each from its own date."""
    settings = BuildSettings(
        PERIOD_END,
        reload=Reload({PRIVACY.id: YEAR_START, PROFILES.id: date(2025, 6, 1)}),
    )
    return _run_two_builds(spark, location, output, settings).target.read()


def backfill_one_source(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Return the history after backfilling the year's late do-not-call entries that fell below the watermark."""
    landing = get_landing(spark, location)
    source_id = DO_NOT_CALL.id
    warehouse = run_initial_build(landing, output, source_id)
    build(landing, warehouse, BuildSettings(PERIOD_END, source_id))
    build(
        landing,
        warehouse,
        BuildSettings(PERIOD_END + HOUR, source_id, Reload(YEAR_START)),
    )
    return with_key_hash(warehouse.history.read())


def full_refresh_build(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Return the target after a full refresh, which restages all rows, including late ones, and keeps the history."""
    return _run_two_builds(
        spark, location, output, BuildSettings(PERIOD_END, full_refresh=True)
    ).target.read()


def purge_and_rebuild_source(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Return the history of two sources after purging and reloading the privacy requests."""
    landing = get_landing(spark, location)
    sources = [PRIVACY.id, DO_NOT_CALL.id]
    warehouse = run_initial_build(landing, output, sources)
    build(landing, warehouse, BuildSettings(PERIOD_END, sources))
    warehouse.purge_source(PRIVACY.id, PERIOD_END + HOUR)
    build(
        landing,
        warehouse,
        BuildSettings(PERIOD_END + HOUR, PRIVACY.id, load_new_sources=True),
    )
    return with_key_hash(warehouse.history.read())


def onboard_new_source(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Return the staged row count and watermark per run and source while adding leads to a do-not-call warehouse.

    The second run loads nothing from the new source, which has no watermark yet; the third reloads it.
    """
    landing = get_landing(spark, location)
    warehouse = create_scratch_warehouse(spark, output)
    initial_sources = [DO_NOT_CALL]
    all_sources = [DO_NOT_CALL, LEADS]
    runs = [
        (initial_sources, Reload()),
        (all_sources, Reload()),
        (all_sources, Reload(date(1970, 1, 1), LEADS.id)),
    ]
    source_ids_df = create_small_df(
        spark, [(source.id,) for source in all_sources], shape(source_system_id=LONG)
    )
    reports = []
    for run_number, (sources, reload) in enumerate(runs, start=1):
        build_staging(
            landing, warehouse, BuildSettings(PERIOD_END, reload=reload), sources
        )
        stats_df = get_watermarks(
            warehouse.staging.read(), count("*").alias("staged_rows")
        )
        reports.append(
            source_ids_df.join(stats_df, "source_system_id", "left").withColumn(
                "run_number", lit(run_number)
            )
        )
    return (
        union_all(reports)
        .select("run_number", "source_system_id", "staged_rows", "watermark")
        .fillna(0)
    )


def _run_two_builds(
    spark: SparkSession, location: Location, output: str | None, settings: BuildSettings
) -> Warehouse:
    landing = get_landing(spark, location)
    warehouse = run_initial_build(landing, output)
    build(landing, warehouse, settings)
    return warehouse


def _run_hourly_builds(landing: Landing, output: str | None) -> Warehouse:
    warehouse = run_initial_build(landing, output)
    build(
        landing.as_of(PERIOD_END - HOUR),
        warehouse,
        BuildSettings(PERIOD_END - HOUR, HOURLY_SOURCES),
    )
    build(landing, warehouse, BuildSettings(PERIOD_END, HOURLY_SOURCES))
    return warehouse
