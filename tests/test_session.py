"""Tests for the Spark session settings used to process tables. All phone numbers are synthetic."""

import pyarrow.parquet as pq
import pytest

from optledger.model import STAGING_SCHEMA, TARGET_SCHEMA
from optledger.plans import build, build_jobs
from optledger.plans.settings import BuildSettings
from optledger.plans.warehouse import Warehouse
from optledger.sources.landing import Landing
from optledger.storage.table import Table
from tests.samples import parse_datetime, make_consent_row, make_df

NOW = parse_datetime("2026-07-01")
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.mark.parametrize(("given", "used"), [("1GB", 16 * 2**20), ("64k", 65536)])
def test_run_caps_partition_bytes_and_writes_zstd_files(
    spark, warehouse, configure, given, used
):
    configure({MAX_PARTITION_BYTES_SETTING: given})
    with warehouse.run(NOW):
        assert spark.conf.get(MAX_PARTITION_BYTES_SETTING) == str(used)
        warehouse.staging.overwrite(make_df(spark, STAGING_SCHEMA, make_consent_row()))
    (file,) = warehouse.staging.read().inputFiles()
    assert (
        file.endswith(".zstd.parquet")
        and spark.conf.get(MAX_PARTITION_BYTES_SETTING) == given
    )


def test_large_serving_view_diff_uses_more_shuffle_partitions(
    spark, warehouse, monkeypatch, tmp_path
):
    warehouse.target.overwrite(make_df(spark, TARGET_SCHEMA, make_consent_row()))
    assert 0 < warehouse.target.size() < 2**20
    partition_counts = []
    monkeypatch.setattr(Table, "size", lambda _: 1200 * 2**20)
    monkeypatch.setattr(
        Table,
        "overwrite",
        lambda *_: partition_counts.append(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
    )
    build_jobs.serving_view_changes(spark, "unused", f"{tmp_path}/changes", warehouse)
    assert partition_counts == ["200"]


def test_history_update_uses_more_shuffle_partitions_for_large_staging_table(
    spark, warehouse, monkeypatch, empty
):
    partition_counts = []
    monkeypatch.setattr(Table, "size", lambda _: 1200 * 2**20)
    monkeypatch.setattr(
        build,
        "advance_history",
        lambda *_: partition_counts.append(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
    )
    build.build(Landing(spark, empty), warehouse, BuildSettings(NOW), sources=[])
    assert (
        partition_counts == ["100"]
        and spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "8"
    )


def test_run_disables_dictionary_encoding_for_high_cardinality_columns(
    spark, warehouse, tmp_path
):
    records = [
        make_consent_row(object_key=f"2905550{i:03d}", source_identifier=f"R{i}")
        for i in range(100)
    ]
    rows = [
        {**record, "channel": channel}
        for record in records
        for channel in ("PHONE", "SMS", "MEDIA")
    ]
    with warehouse.run(NOW):
        warehouse.staging.overwrite(make_df(spark, STAGING_SCHEMA, *rows).coalesce(1))
    (file,) = tmp_path.glob("staging/**/*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    dictionary_encoded = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert "channel" in dictionary_encoded
    assert not dictionary_encoded & {
        "object_key",
        "source_identifier",
        "consent_start_date",
        "etl_timestamp",
    }
