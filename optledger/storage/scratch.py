"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from optledger.storage.files import Folder, OwnEntry

_materialized_in_scope: ContextVar[list[OwnEntry] | None] = ContextVar(
    "kept_in_scope", default=None
)


class Materialized(NamedTuple):
    """A materialized DataFrame with its row count and the metrics observed during the write."""

    rows: DataFrame
    size: int
    measures: dict[str, Any]


def keep(rows: DataFrame, **metrics: Column) -> Materialized:
    """Materialize a DataFrame, computing its row count and aggregate `metrics` in the same pass.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing broadcast
    joins. The files are deleted when the enclosing `scratch_scope` exits; without one, they are retained.
    """
    return _write(rows, metrics, _materialized_in_scope.get())


def keep_result(compute: Callable[[], DataFrame]) -> Materialized:
    """Materialize the result of `compute` and delete any intermediate results it materialized."""
    outer_scope = _materialized_in_scope.get()
    with scratch_scope():
        return _write(compute(), {}, outer_scope)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the files that `keep` wrote in the block. The block must persist its results elsewhere."""
    scratch_dirs: list[OwnEntry] = []
    token = _materialized_in_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _materialized_in_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def resolve_output_dir(spark: SparkSession, output: str | None = None) -> str:
    """Return `output` if given, otherwise a new path in the checkpoint directory that is not cleaned up."""
    return output or _reserve_scratch_dir(spark).path


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Open a `scratch_scope` and yield a temporary path in the checkpoint directory, deleted on exit."""
    scratch_dir = _reserve_scratch_dir(spark)
    try:
        with scratch_scope():
            yield scratch_dir.path
    finally:
        scratch_dir.remove()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="optledger-"))
    return sc.getCheckpointDir()


def _write(
    rows: DataFrame, metrics: Mapping[str, Column], scope: list[OwnEntry] | None
) -> Materialized:
    spark = rows.sparkSession
    scratch_dir = _reserve_scratch_dir(spark)
    if scope is not None:
        scope.append(scratch_dir)
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    rows.observe(observation, count("*").alias("_size"), *metric_exprs).write.parquet(
        scratch_dir.path
    )
    observed = observation.get
    return Materialized(
        spark.read.schema(rows.schema).parquet(scratch_dir.path),
        observed.pop("_size"),
        observed,
    )


def _reserve_scratch_dir(spark: SparkSession) -> OwnEntry:
    return Folder(spark, get_checkpoint_dir(spark)).reserve("optledger")
