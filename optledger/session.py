"""Spark session setup and tuning for the consent jobs. These settings do not affect results."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build generates more classes than the default cache size of 100, and the next build reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_FILE_IO_DEFAULTS = {
    # Tables are partitioned by a small number of sources; one open writer for each avoids a per-task sort.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Tables have a directory per write, source and bucket; listing a few hundred on the driver is faster than a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **_FILE_IO_DEFAULTS,
}

_MB = 2**20

# Values in these columns repeat only across the few rows of one record. That is enough to trigger Parquet
# dictionary encoding, which is slower and compresses worse here than plain encoding.
_HIGH_CARDINALITY_COLUMNS = (
    "object_key",
    "source_identifier",
    "consent_start_date",
    "etl_timestamp",
)

_TABLE_DEFAULTS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Tasks read whole row groups, so row groups must be smaller than an input split.
    "parquet.block.size": str(8 * _MB),
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
    **_FILE_IO_DEFAULTS,
}

# Spark sizes tasks and broadcasts by compressed bytes, but consent rows are over 10x larger in memory.
_TABLE_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * _MB,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 24 * _MB,
    "spark.sql.autoBroadcastJoinThreshold": 5 * _MB,
}
_STORED_BYTES_PER_PARTITION = 12 * _MB


def create_session(
    app_name: str = "optledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `settings` and the cluster's SQL settings take precedence over the defaults."""
    startup_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings)
        .getOrCreate()
    )
    for key, value in _SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def table_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune any session for consent tables: compact files and tasks small enough to sort in memory."""
    defaults = {
        key: spark.conf.get(key, value) for key, value in _TABLE_DEFAULTS.items()
    }
    capped_sizes = {
        key: min(_parse_bytes(spark.conf.get(key)), max_bytes)
        for key, max_bytes in _TABLE_SIZE_LIMITS.items()
    }
    with overriding(spark, defaults | capped_sizes):
        yield


@contextmanager
def partitions_for(spark: SparkSession, stored_bytes: int) -> Iterator[None]:
    """Temporarily increase the shuffle partition count if it is too low for a table of this size."""
    min_partitions = stored_bytes // _STORED_BYTES_PER_PARTITION
    keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    with overriding(
        spark,
        {
            key: min_partitions
            for key in keys
            if int(spark.conf.get(key) or min_partitions) < min_partitions
        },
    ):
        yield


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `func` to each item in a thread pool so that small, independent Spark jobs run concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
