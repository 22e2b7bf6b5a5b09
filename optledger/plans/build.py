"""Orchestration of a build run, from the source registry to the published views.

Each layer is written atomically and then validated in full. Warnings don't affect the run. A failed
error-level check or an exception blocks all downstream layers, so readers keep the last good view.
Each layer derives its pending work from the stored tables, so recovering from a failure only
requires a rerun.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from optledger.monitoring.run_log import MODEL, SEED, SNAPSHOT, Run
from optledger.normalize.catalog import SOURCES, Source
from optledger.operators.keyed import KeyFilter
from optledger.plans.history import advance_history, get_pending_sources
from optledger.plans.serving import served
from optledger.plans.settings import BuildSettings
from optledger.plans.staging import StagingResult, update_staging
from optledger.plans.target import sync_target
from optledger.plans.warehouse import Warehouse
from optledger.quality.catalog import (
    STAGING_CHECKS,
    STAGING_LAYER,
    TARGET_CHECKS,
    TARGET_LAYER,
    VIEW_CHECKS,
    VIEW_LAYER,
    Check,
)
from optledger.quality.suite import find_target_violations, run_checks
from optledger.session import partitions_for
from optledger.sources.landing import Landing
from optledger.sources.tables import SOURCE_REGISTRY

# A callable that updates the staging table, from a watermark-based extract or a streaming micro-batch.
StagingFn = Callable[[], StagingResult]


def build(
    landing: Landing,
    warehouse: Warehouse,
    settings: BuildSettings,
    sources: Sequence[Source] = SOURCES,
    registry: DataFrame | None = None,
) -> Run:
    """Run the full build. `registry` defaults to the landing area's source registry.

    The returned run reports whether the checks passed. Exceptions are logged and re-raised.
    """
    registry = landing.read(SOURCE_REGISTRY) if registry is None else registry
    return run_build_with_staging(
        _make_staging_fn(landing, warehouse, settings, sources),
        warehouse,
        settings,
        registry,
    )


def run_build_with_staging(
    staging_fn: StagingFn,
    warehouse: Warehouse,
    settings: BuildSettings,
    registry: DataFrame,
) -> Run:
    """Run the full build, using `staging_fn` to load the staging table."""
    with warehouse.run(settings.run_time, settings.invocation_id) as run:
        steps = BuildSteps(warehouse, settings, run)
        steps.registry(registry)
        steps.health_view()
        steps.staging(staging_fn)
        with partitions_for(warehouse.spark, warehouse.staging.size()):
            steps.check_staging()
            steps.history()
            steps.target()
            steps.check_target()
            steps.check_view()
        steps.serving_view()
    return run


def build_tables(
    landing: Landing,
    warehouse: Warehouse,
    settings: BuildSettings,
    sources: Sequence[Source] = SOURCES,
) -> Run:
    """Update only staging, history and target, and log the run. No checks run, so nothing is published."""
    with warehouse.run(settings.run_time, settings.invocation_id) as run:
        steps = BuildSteps(warehouse, settings, run)
        steps.staging(_make_staging_fn(landing, warehouse, settings, sources))
        with partitions_for(warehouse.spark, warehouse.staging.size()):
            steps.history()
            steps.target()
    return run


def build_staging(
    landing: Landing,
    warehouse: Warehouse,
    settings: BuildSettings,
    sources: Sequence[Source] = SOURCES,
) -> Run:
    """Update and validate only the staging table and log the run, e.g. to test a new source."""
    with warehouse.run(settings.run_time, settings.invocation_id) as run:
        steps = BuildSteps(warehouse, settings, run)
        steps.staging(_make_staging_fn(landing, warehouse, settings, sources))
        steps.check_staging()
    return run


def check_tables(warehouse: Warehouse, settings: BuildSettings) -> Run:
    """Validate the stored layers without updating them and log the results, e.g. after a rule change."""
    with warehouse.run(settings.run_time, settings.invocation_id) as run:
        steps = BuildSteps(warehouse, settings, run)
        steps.check_staging()
        steps.check_target()
        steps.check_view()
    return run


class BuildSteps:
    """The steps available to a build run. Each is logged, and is skipped if an earlier step has failed."""

    def __init__(self, warehouse: Warehouse, settings: BuildSettings, run: Run):
        self._warehouse = warehouse
        self._settings = settings
        self._run = run
        self._staging = warehouse.staging
        self._history = warehouse.history
        self._target = warehouse.target
        self._touched: KeyFilter | None = None

    def registry(self, rows: DataFrame) -> None:
        self._run.step(
            SEED, "registry", lambda: self._warehouse.registry.overwrite(rows)
        )

    def health_view(self) -> None:
        """Publish the health view. This runs early so the view is available to diagnose a failed run."""
        self._run.step(MODEL, "health_view", self._warehouse.publish_health)

    def staging(self, staging_fn: StagingFn) -> None:
        def load_staging() -> int:
            # After an interrupted run, the history has a backlog beyond this run's keys.
            pending_sources = get_pending_sources(self._history, self._staging)
            result = staging_fn()
            self._touched = None if pending_sources else result.touched
            self._run.note(*result.warnings)
            return result.rows

        self._run.step(MODEL, "staging", load_staging)

    def check_staging(self) -> None:
        self._check(STAGING_CHECKS, {STAGING_LAYER: self._staging.read()})

    def history(self) -> None:
        def update_history() -> int:
            snapshot_time = self._settings.run_time
            enrich_fn = self._settings.fill_in
            return advance_history(
                self._history, self._staging, snapshot_time, self._touched, enrich_fn
            )

        self._run.step(SNAPSHOT, "history", update_history)

    def target(self) -> None:
        rebuild = self._settings.full_refresh
        self._run.step(
            MODEL,
            "target",
            lambda: sync_target(self._target, self._history, rebuild=rebuild),
        )

    def check_target(self) -> None:
        if self._settings.store_failures:
            self._run.step(MODEL, "check_failures", self._store_failures)
        self._check(TARGET_CHECKS, {TARGET_LAYER: self._target.read()})

    def check_view(self) -> None:
        """Validate the serving view derived from the stored target before it is published."""
        view = served(
            self._target.read(), self._warehouse.registry.read(), self._run.time
        )
        self._check(VIEW_CHECKS, {VIEW_LAYER: view})

    def serving_view(self) -> None:
        self._run.step(
            MODEL,
            "serving_view",
            lambda: self._warehouse.serving.publish(self._run.time),
        )

    def _check(self, checks: Sequence[Check], layer: Mapping[str, DataFrame]) -> None:
        run_checks(self._run, checks, layer, self._warehouse.registry.read())

    def _store_failures(self) -> int:
        return self._warehouse.check_failures.overwrite(
            find_target_violations(self._target.read(), self._warehouse.registry.read())
        )


def _make_staging_fn(
    landing: Landing,
    warehouse: Warehouse,
    settings: BuildSettings,
    sources: Sequence[Source],
) -> StagingFn:
    return lambda: update_staging(landing, warehouse.staging, settings, sources)
