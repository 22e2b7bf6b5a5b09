"""Tests for atomic table writes, locking and scratch storage."""

import os
import time
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from optledger.model import TEXT, LONG, shape
from optledger.operators.contract import ContractError
from optledger.operators.frames import create_small_df
from optledger.storage.changes import merge_rows
from optledger.storage.files import ConcurrentWriteError, Journal
from optledger.storage.lock import DEFAULT_LOCK_TIMEOUT, exclusive
from optledger.storage.scratch import keep, scratch_scope, get_checkpoint_dir
from optledger.storage.table import Table
from tests.compare import get_shuffled_columns
from tests.samples import values

ROW_SCHEMA = shape(name=TEXT, source_system_id=LONG)


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path), ROW_SCHEMA, by_source=True)
    table.overwrite(
        create_small_df(spark, [("a", 1), ("b", 2), ("c", None)], ROW_SCHEMA),
        progress=1,
    )
    return table


def test_unwritten_table_reads_as_empty_with_contract_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path), ROW_SCHEMA)
    assert not table.exists()
    for df in (table.read(), spark.sql(f"SELECT * FROM {table.as_sql()}")):
        assert (df.columns, df.count()) == (ROW_SCHEMA.names, 0)


def test_overwriting_one_source_leaves_other_partitions_untouched(spark, table):
    untouched_files = table.read([2, None]).inputFiles()
    assert (
        table.overwrite(create_small_df(spark, [("d", 1), ("e", 1)], ROW_SCHEMA), [1])
        == 2
    )
    assert values(table.read(), "name") == ["b", "c", "d", "e"]
    assert values(spark.sql(f"SELECT * FROM {table.as_sql()}"), "name") == [
        "b",
        "c",
        "d",
        "e",
    ]
    assert sorted(table.read([2, None]).inputFiles()) == sorted(untouched_files)
    assert table.version().sources_changed_since(table.version(1)) == {1}


def test_reader_keeps_snapshot_after_overwrite(spark, table):
    snapshot_df = table.read()
    table.overwrite(create_small_df(spark, [], ROW_SCHEMA))
    assert values(snapshot_df, "name") == ["a", "b", "c"]
    assert table.count() == 0


def test_failed_write_leaves_rows_and_metadata_unchanged(spark, table):
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('stopped'), 'x') AS name", "1L AS source_system_id"
    )
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(failing_df, progress=2)
    assert values(table.read(), "name") == ["a", "b", "c"]
    assert table.version().notes == {"progress": 1}


def test_contract_violation_writes_nothing(spark, table):
    with pytest.raises(ContractError):
        table.append(spark.range(1))
    assert table.unused_folders(keep=[1]) == []


def test_schema_evolution_never_drops_or_retypes_added_column(spark, table):
    evolved_schema = shape(ROW_SCHEMA, note=TEXT)
    retyped_schema = shape(ROW_SCHEMA, note=LONG)
    Table(spark, table.path, evolved_schema, by_source=True).append(
        create_small_df(spark, [("d", 1, "new")], evolved_schema)
    )
    table.append(create_small_df(spark, [("e", 1)], ROW_SCHEMA))
    assert values(table.read([1]), "name", "note") == [
        ("a", None),
        ("d", "new"),
        ("e", None),
    ]
    with pytest.raises(ContractError, match="mistyped columns: note"):
        Table(spark, table.path, retyped_schema, by_source=True).append(
            create_small_df(spark, [("f", 1, 0)], retyped_schema)
        )


def test_partition_overwrite_rejects_rows_from_other_sources(spark, table):
    with pytest.raises(ValueError, match="in place of sources"):
        table.overwrite(create_small_df(spark, [("d", 2)], ROW_SCHEMA), [1])
    assert values(table.read(), "name") == ["a", "b", "c"]


def test_dropped_source_is_listed_as_unused_but_not_deleted(table):
    table.drop_sources([2])
    assert values(table.read(), "name") == ["a", "c"]
    (unused_dir,) = table.unused_folders(keep=[2])
    assert "/source=2/" in unused_dir and Path(unused_dir).exists()


def test_second_commit_of_same_version_fails(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.add(1, {"writer": "first"})
    with pytest.raises(ConcurrentWriteError):
        journal.add(1, {"writer": "second"})
    assert journal.read(journal.last_number()) == {"writer": "first"}


def test_lock_allows_one_run_at_a_time(spark, tmp_path):
    with exclusive(spark, str(tmp_path)):
        with pytest.raises(ConcurrentWriteError), exclusive(spark, str(tmp_path)):
            pass
    with exclusive(spark, str(tmp_path)):
        pass


def test_lock_does_not_expire_while_holder_is_active(spark, tmp_path):
    timeout = timedelta(seconds=2)
    with exclusive(spark, str(tmp_path), timeout):
        time.sleep(3)
        with pytest.raises(ConcurrentWriteError), exclusive(
            spark, str(tmp_path), timeout
        ):
            pass


def test_write_based_on_stale_read_is_rejected(spark, table):
    def merge_with_concurrent_append(existing_df, batch_df):
        table.append(create_small_df(spark, [("rival", 1)], ROW_SCHEMA))
        return batch_df

    with pytest.raises(ConcurrentWriteError):
        merge_rows(
            table,
            keep(create_small_df(spark, [("a", 2)], ROW_SCHEMA)),
            ["name"],
            merge_with_concurrent_append,
        )
    assert values(table.read([1]), "name") == ["a", "rival"]


def test_stale_lock_is_ignored_but_not_deleted(spark, tmp_path):
    (tmp_path / "claim-of-a-killed-run").touch()
    os.utime(
        tmp_path / "claim-of-a-killed-run",
        (0, time.time() - DEFAULT_LOCK_TIMEOUT.total_seconds() - 1),
    )
    with exclusive(spark, str(tmp_path)):
        pass
    assert [entry.name for entry in tmp_path.iterdir()] == ["claim-of-a-killed-run"]


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    (tmp_path / "someone-elses").touch()
    with scratch_scope():
        df, row_count, metrics = keep(spark.range(5), greatest=F.max("id"))
        assert (values(df, "id"), row_count, metrics) == (
            [0, 1, 2, 3, 4],
            5,
            {"greatest": 4},
        )
        assert all(str(tmp_path) in file for file in df.inputFiles())
    assert [entry.name for entry in tmp_path.iterdir()] == ["someone-elses"]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_merge_replaces_only_matched_rows_without_shuffling_others(
    spark, tmp_path, configure, many_keys, written
):
    configure({"parquet.block.size": 8192, "spark.sql.files.maxPartitionBytes": 32768})
    table = Table(spark, f"{tmp_path}/data/a table")
    table.overwrite(spark.range(0, 20_000, 1, 2).selectExpr("id", "id AS detail"))
    batch = keep(spark.range(0, 21_000, 7).selectExpr("id", "-id AS detail"))
    merge_result = merge_rows(table, batch, ["id"], lambda _, batch_df: batch_df)
    assert (merge_result.rows, merge_result.displaced.size) == (3000, 2858)
    expected = [
        (key, key if key % 7 else -key)
        for key in range(21_000)
        if key < 20_000 or key % 7 == 0
    ]
    assert values(table.read(), "id", "detail") == expected
    assert not any("detail" in get_shuffled_columns(df) for df in written)
