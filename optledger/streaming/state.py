"""State store settings, which Spark locks in when a stream first starts."""

from pyspark.sql import DataFrame

STATE_PARTITIONS_SETTING = "spark.optledger.stream.statePartitions"

_ROWS_PER_PARTITION = 1_000_000
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def get_state_settings(
    backlog_df: DataFrame, *, on_disk: bool = False
) -> dict[str, str]:
    """Return settings for a stateful stream that processes `backlog_df`. Session settings take precedence.

    Adaptive execution can't coalesce state partitions, and each writes several files per batch, so the
    partition count is based on the core count and backlog size. Set it manually if the input will grow a lot.
    `on_disk` uses RocksDB, which is slower than on-heap state, but per-phone or per-message state outgrows the heap.
    """
    spark = backlog_df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, backlog_df.count() // _ROWS_PER_PARTITION
    )
    num_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # State stores left open after a short run delay the session's next stream while Spark unloads them.
    defaults = {
        f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
        **(_ROCKSDB_SETTINGS if on_disk else {}),
    }
    return {
        "spark.sql.shuffle.partitions": spark.conf.get(
            STATE_PARTITIONS_SETTING, str(num_partitions)
        ),
        **{key: spark.conf.get(key, value) for key, value in defaults.items()},
    }
