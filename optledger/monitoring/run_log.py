"""The append-only run log: one row for each table and check of each run."""

import logging
import posixpath
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from optledger.model import LOG_ENTRY_SCHEMA
from optledger.operators.contract import enforce_contract
from optledger.operators.frames import create_empty_df, create_small_df
from optledger.storage.files import Folder

log = logging.getLogger(__name__)

SEED = "seed"
MODEL = "model"
SNAPSHOT = "snapshot"
TEST = "test"
SOURCE = "source"

SUCCESS = "success"
PASS = "pass"
WARN = "warn"
FAIL = "fail"
ERROR = "error"
SKIPPED = "skipped"
HEALTHY_STATUSES = (SUCCESS, PASS)
COMPLETED_STATUSES = (SUCCESS, PASS, WARN)

_PROJECT = "consent"


class StepResult(NamedTuple):
    """The result of building one table or running one check."""

    resource_type: str
    name: str
    status: str
    seconds: float = 0.0
    rows: int | None = None
    message: str = ""


@dataclass
class Run:
    """The step results of one run. After a step fails, the remaining steps are recorded as skipped."""

    invocation_id: str
    time: datetime
    steps: list[StepResult] = field(default_factory=list)
    error: Exception | None = None
    _notes: list[str] = field(default_factory=list, repr=False)

    @property
    def succeeded(self) -> bool:
        """Whether the run has no errors or failed checks. Warnings don't fail a run."""
        return not any(step.status in (FAIL, ERROR) for step in self.steps)

    def step(
        self, resource_type: str, name: str, action: Callable[[], int | None]
    ) -> None:
        """Run, time and record an action that returns its affected row count or None."""

        def run_action() -> list[StepResult]:
            start_time = time.perf_counter()
            rows_affected = action()
            messages = (
                [] if rows_affected is None else [f"{rows_affected} rows affected"]
            )
            seconds = time.perf_counter() - start_time
            return [
                StepResult(
                    resource_type,
                    name,
                    SUCCESS,
                    seconds,
                    rows_affected,
                    "; ".join(messages + self._notes),
                )
            ]

        self.steps_together(resource_type, [name], run_action)

    def steps_together(
        self,
        resource_type: str,
        names: list[str],
        run_steps: Callable[[], list[StepResult]],
    ) -> None:
        """Record steps run and timed by one call. If it raises, mark all as errors and split its duration evenly."""
        if not self.succeeded:
            self.steps += [StepResult(resource_type, name, SKIPPED) for name in names]
            return
        self._notes.clear()
        start_time = time.perf_counter()
        try:
            results = run_steps()
        except Exception as error:
            self.error = error
            seconds = (time.perf_counter() - start_time) / len(names)
            message = f"{type(error).__name__}: {error}"
            results = [
                StepResult(resource_type, name, ERROR, seconds, message=message)
                for name in names
            ]
        for step in results:
            log.info("%s: %s %s", step.name, step.status, step.message)
        self.steps += results

    def note(self, *notes: str) -> None:
        """Append notes to the current step's message."""
        self._notes += notes


class RunLog:
    """The run log, stored as a plain Parquet directory so that it can also be read as a stream."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def create_if_absent(self, initial_entries: DataFrame | None = None) -> None:
        """Create the log if missing, either empty or atomically seeded with a previous installation's entries."""
        if self._folder.last_name("*.parquet") is not None:
            return
        if initial_entries is None:
            self._add(create_empty_df(self.spark, LOG_ENTRY_SCHEMA))
            return
        parent_path, name = posixpath.split(self._folder.path)
        parent_dir = Folder(self.spark, parent_path or ".")
        temp_dir = parent_dir.reserve("_draft")
        try:
            enforce_contract(initial_entries, LOG_ENTRY_SCHEMA).write.parquet(
                temp_dir.path
            )
            parent_dir.rename(temp_dir.name, name)
        finally:
            temp_dir.remove()

    def read(self) -> DataFrame:
        """Read all log entries."""
        return self.spark.read.schema(LOG_ENTRY_SCHEMA).parquet(self.path)

    def as_sql(self) -> str:
        """Return a Spark SQL table reference for the log."""
        return f"parquet.`{self.path}`"

    def holds(self, invocation_id: str) -> bool:
        """Return whether the log contains a run with this invocation ID."""
        return not self.read().filter(col("invocation_id") == invocation_id).isEmpty()

    def append(self, run: Run) -> None:
        """Append a run's steps as one file, so that they become visible atomically."""
        entries = [
            (
                run.invocation_id,
                f"{step.resource_type}.{_PROJECT}.{step.name}",
                *step,
                run.time,
            )
            for step in run.steps
        ]
        self._add(create_small_df(self.spark, entries, LOG_ENTRY_SCHEMA))

    @contextmanager
    def recording(
        self, run_time: datetime, invocation_id: str | None = None
    ) -> Iterator[Run]:
        """Yield a run and log it on exit, even on failure, unless its ID is already logged.

        A step's exception is re-raised after the remaining steps are logged as skipped. Generated IDs start
        with the wall-clock time, so that attempts with the same `run_time` sort in the order they started.
        """
        self.create_if_absent()
        run = Run(
            invocation_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}-{uuid4().hex[:8]}",
            run_time,
        )
        try:
            yield run
        finally:
            if invocation_id is None or not self.holds(invocation_id):
                self.append(run)
        if run.error is not None:
            raise run.error

    def _add(self, entries: DataFrame) -> None:
        """Append via a temp directory, as concurrent Spark appends to one path delete each other's pending files."""
        temp_dir = self._folder.reserve("_draft")
        entries.coalesce(1).write.parquet(temp_dir.path)
        for name in self._folder.names(f"{temp_dir.name}/*.parquet"):
            self._folder.rename(f"{temp_dir.name}/{name}", name)
        temp_dir.remove()
