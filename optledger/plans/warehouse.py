"""All persisted state of a deployment, stored under one root directory."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import DataType

from optledger.model import (
    BUSINESS_KEY,
    HISTORY_SCHEMA,
    REGISTRY_SCHEMA,
    STAGING_SCHEMA,
    TARGET_SCHEMA,
    shape,
)
from optledger.monitoring.health import health, health_view_sql
from optledger.monitoring.run_log import MODEL, Run, RunLog
from optledger.operators.frames import union_all
from optledger.operators.versions import get_versions_as_of
from optledger.plans.history import get_backfilled_versions, get_history_table
from optledger.plans.serving import ServingView, create_view, served
from optledger.plans.target import build_target_rows, get_target_table
from optledger.session import table_settings
from optledger.sources.landing import Landing
from optledger.sources.tables import LEGACY_CONSENTS, RUN_LOG, SOURCE_REGISTRY
from optledger.storage.lock import DEFAULT_LOCK_TIMEOUT, exclusive
from optledger.storage.scratch import scratch_scope
from optledger.storage.table import Table

SERVING_VIEW_NAME = "served_consents"
HEALTH_VIEW_NAME = "build_health"


class Warehouse:
    """The tables, run log and views at `path`, which together hold all build state.

    With `view_schema`, the views are persisted in that catalog schema. Otherwise they are temporary views
    in the session that built them and in any session that calls `register_views`.

    `more_columns` extends the staging, history and target schemas with additional columns that
    every source must provide. They can be added at any time: existing rows read as null, and
    adding them does not open new history versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        view_schema: str | None = None,
        lock_timeout: timedelta = DEFAULT_LOCK_TIMEOUT,
        more_columns: Mapping[str, DataType] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._lock_timeout = lock_timeout
        prefix = f"{view_schema}." if view_schema else ""
        staging_schema, history_schema, target_schema = (
            shape(schema, **(more_columns or {}))
            for schema in (STAGING_SCHEMA, HISTORY_SCHEMA, TARGET_SCHEMA)
        )

        self.registry = Table(spark, f"{path}/registry", REGISTRY_SCHEMA)
        self.staging = Table(spark, f"{path}/staging", staging_schema, by_source=True)
        self.history = get_history_table(spark, f"{path}/history", history_schema)
        self.target = get_target_table(spark, f"{path}/target", target_schema)
        self.check_failures = Table(spark, f"{path}/check_failures")
        self.not_adopted = Table(spark, f"{path}/not_adopted")
        self.run_log = RunLog(spark, f"{path}/run_log")
        self.serving = ServingView(
            f"{path}/serving", prefix + SERVING_VIEW_NAME, self.target, self.registry
        )
        self.health_view_name = prefix + HEALTH_VIEW_NAME

    def locked(self) -> AbstractContextManager[None]:
        """Return the exclusive lock that writers must hold while modifying the tables."""
        return exclusive(self.spark, f"{self.path}/lock", self._lock_timeout)

    @contextmanager
    def run(
        self, run_time: datetime, invocation_id: str | None = None
    ) -> Iterator[Run]:
        """Start a run that holds the lock, is logged on success or failure, and cleans up its scratch files."""
        with (
            self.locked(),
            table_settings(self.spark),
            scratch_scope(),
            self.run_log.recording(run_time, invocation_id) as run,
        ):
            yield run

    def as_inputs(self, landing: Landing) -> Landing:
        """Return a landing area with the published tables and run log substituted for the legacy ones."""
        target_df, registry_df = self.serving.tables()
        overrides = {
            LEGACY_CONSENTS.name: target_df,
            SOURCE_REGISTRY.name: registry_df,
            RUN_LOG.name: self.run_log.read(),
        }
        return replace(landing, stand_ins={**landing.stand_ins, **overrides})

    def served_at(self, as_of: datetime) -> DataFrame:
        """Return the rows of the release that was live at `as_of`. Held-back builds are never included.

        Before the first release, reconstruct the view from the backfilled legacy history, if any.
        """
        if release_number := self.serving.number_at(as_of):
            return self.serving.read(number=release_number)
        return served(
            build_target_rows(
                get_versions_as_of(get_backfilled_versions(self.history), as_of)
            ),
            self.registry.read(),
            as_of,
        )

    def health(self, now: datetime) -> DataFrame:
        """Return the health view's rows without creating the view."""
        return health(self.run_log.read(), now)

    def publish_health(self) -> None:
        """Create the health view. It reads the run log at query time, so it also reflects later runs."""
        create_view(
            self.spark, self.health_view_name, health_view_sql(self.run_log.as_sql())
        )

    def register_views(self) -> None:
        """Register the serving and health views in a session that did not run the build."""
        self.serving.register()
        self.publish_health()

    def layer_sizes(self) -> DataFrame:
        """Return the row count, business key count and latest load time per layer and source."""
        staging_df = self.staging.read()
        history_df = self.history.read()
        target_df = self.target.read()
        # The history has exactly one open version per key, so counting those avoids the shuffle of a distinct.
        layers = [
            ("staging", staging_df, _distinct_keys(staging_df)),
            ("history", history_df, history_df.filter("valid_to IS NULL")),
            ("target", target_df, _distinct_keys(target_df)),
        ]
        return union_all(_compute_layer_counts(*layer) for layer in layers)

    def purge_source(self, source_id: int, run_time: datetime) -> None:
        """Drop a source from every layer and log the purge, so a reload also picks up changes in untracked columns.

        Layers are purged in reverse order, so after an interrupted purge the next build serves the source again.
        The source's published rows remain visible until the next release.
        """

        def purge() -> None:
            for table in (self.target, self.history, self.staging):
                table.drop_sources([source_id])
            run.note(f"source {source_id} was purged")

        with self.run(run_time) as run:
            run.step(MODEL, "purge", purge)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the data folders not referenced by the latest `keep_versions` versions or the published view.

        Builds never delete stored data; this list is intended for external storage cleanup.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        with self.locked():
            release = self.serving.release()
            published_versions = {
                self.target: [release["target"]],
                self.registry: [release["registry"]],
            }
            unused = []
            for table in (
                self.registry,
                self.staging,
                self.history,
                self.target,
                self.check_failures,
            ):
                retained_versions = range(table.version().number + 1)[-keep_versions:]
                unused += table.unused_folders(
                    [*retained_versions, *published_versions.get(table, [])]
                )
            return unused


def _distinct_keys(df: DataFrame) -> DataFrame:
    return df.select(*BUSINESS_KEY).dropna().distinct()


def _compute_layer_counts(layer_name: str, df: DataFrame, keys: DataFrame) -> DataFrame:
    """Count rows and keys per source. Keys are passed in because a distinct count would shuffle the other aggregates per key."""
    tagged_df = df.selectExpr(
        "source_system_id", "etl_timestamp", "true AS is_row"
    ).unionByName(
        keys.selectExpr("source_system_id", "true AS is_key"), allowMissingColumns=True
    )
    return (
        tagged_df.groupBy(lit(layer_name).alias("layer"), "source_system_id")
        .agg(count("is_row"), count("is_key"), F.max("etl_timestamp"))
        .toDF(
            "layer", "source_system_id", "row_count", "key_count", "max_etl_timestamp"
        )
    )
