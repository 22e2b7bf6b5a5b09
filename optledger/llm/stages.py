"""Materialize intermediate tables of corpus-scale jobs so they use little disk space and survive executor loss."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession

from optledger.session import overriding
from optledger.storage.scratch import Materialized, keep, keep_result

_LOW_DISK_SETTINGS = {
    # Shuffle files are no longer needed once a table is written; by default Spark keeps them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def low_disk_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables zstd compression and shuffle file cleanup after each write."""
    return overriding(spark, _LOW_DISK_SETTINGS)


def materialize(df: DataFrame, **metrics: Column) -> Materialized:
    """Write `df` to shared scratch storage and read it back, using `keep` with the low-disk settings."""
    with low_disk_writes(df.sparkSession):
        return keep(df, **metrics)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate tables it wrote."""
    with low_disk_writes(spark):
        return keep_result(compute).rows
