"""Tests for locating and reading source data. All rows, including the deliberately invalid ones, are synthetic."""

import pytest
from pyspark.sql.functions import count_if

from optledger.functions.times import timestamp_literal
from optledger.model import REGISTRY_SCHEMA
from optledger.normalize.catalog import DO_NOT_CALL, LOANS
from optledger.operators.contract import ContractError
from optledger.sources.feeds import (
    BRAND_PROFILES,
    DNC_PHONES,
    EXTERNAL_LEADS,
    FEEDS,
    LOAN_CONTACTS,
)
from optledger.sources.landing import CatalogLanding, Landing
from optledger.sources.registry import load_registry_csv
from optledger.storage.table import Table
from tests.compare import get_physical_plan
from tests.samples import parse_datetime, make_dnc_entry, land, values

HEADER = ",".join(REGISTRY_SCHEMA.names)


def test_environment_prefix_selects_landing_directory(spark, tmp_path):
    land(
        tmp_path / "PRD_landing",
        DNC_PHONES,
        make_dnc_entry("D1", "2905550100", "2026-01-01"),
    )
    location = f"{tmp_path}/{{env}}_landing"
    assert not Landing(spark, location).has(DNC_PHONES)
    assert Landing(spark, location, "PRD").read(DNC_PHONES).count() == 1


def test_as_of_reads_only_rows_landed_before_cutoff(spark, tmp_path):
    land(
        tmp_path,
        DNC_PHONES,
        make_dnc_entry("D1", "1", "2026-03-31 23:59:59"),
        make_dnc_entry("D2", "1", "2026-04-01"),
    )
    landing = Landing(spark, str(tmp_path)).as_of(parse_datetime("2026-04-01"))
    assert values(landing.read(DNC_PHONES), "dnc_phone_id") == ["D1"]


def test_inspect_reports_missing_tables_and_deliveries(spark, tmp_path):
    land(tmp_path, BRAND_PROFILES, {"feed": "MAIN"})
    landing = Landing(spark, str(tmp_path))
    assert landing.inspect(BRAND_PROFILES) == ["brand_profiles TAP"]
    assert landing.inspect(DNC_PHONES) == ["dnc_phones"]


def test_renamed_flag_in_latest_partition_is_rejected_instead_of_read_as_opt_in(
    spark, sample, tmp_path
):
    leads_df = Landing(spark, sample).read(EXTERNAL_LEADS)
    table_dir = tmp_path / "in box" / "external_leads.parquet"
    landing = Landing(spark, str(table_dir.parent))
    table_dir.mkdir(parents=True)
    assert landing.inspect(EXTERNAL_LEADS) == []

    leads_df.write.parquet(f"{table_dir}/day=1")
    assert landing.inspect(EXTERNAL_LEADS) == []
    assert landing.read(EXTERNAL_LEADS).schema == EXTERNAL_LEADS.schema

    leads_df.withColumnRenamed("email_opt_in", "may_mail").write.parquet(
        f"{table_dir}/day=2"
    )
    with pytest.raises(ContractError, match="external_leads.email_opt_in"):
        landing.inspect(EXTERNAL_LEADS)


def test_catalog_view_can_union_deliveries_from_separate_tables(spark):
    spark.sql("CREATE SCHEMA dev_loans")
    for delivery, phone in [("address", 2905550100), ("telecoms", 2905550101)]:
        spark.sql(
            f"CREATE TABLE dev_loans.{delivery} USING parquet AS SELECT 7 AS record_id, {phone} AS phone"
        )
    spark.sql("""CREATE VIEW dev_loans.loan_contacts AS
        SELECT *, 'Y' AS PERMISSION_TO_CALL_IND, 'U' AS PERMISSION_TO_TEXT_IND,
            TIMESTAMP_NTZ '2026-01-01' AS last_update_date, TIMESTAMP_NTZ '2026-01-01' AS landed_at
        FROM (SELECT *, 'ADDRESS' AS feed FROM dev_loans.address
            UNION ALL SELECT *, 'TELECOMS' FROM dev_loans.telecoms)""")
    landing = CatalogLanding(spark, "{env}_loans").as_of(parse_datetime("2026-02-01"))
    assert (landing.inspect(LOAN_CONTACTS), landing.inspect(DNC_PHONES)) == (
        [],
        ["dnc_phones"],
    )
    assert values(
        LOANS.pull(landing), "object_key", "consumer_group", "source_identifier"
    ) == [
        ("2905550100", "OFSLL ADDRESS", "7"),
        ("2905550101", "OFSLL TELECOMS", "7"),
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_load_time_prefilter_keeps_all_rows_after_watermark(spark, awkward, feed):
    watermarks = map(
        parse_datetime,
        [
            "0001-01-01",
            "1970-01-01",
            "2025-12-31 23:59:59.5",
            "2026-01-01",
            "2026-05-15 12:00",
        ],
    )
    dropped_counts = [
        count_if(
            (feed.load_time() > timestamp_literal(ts)) & ~feed.may_be_loaded_after(ts)
        )
        for ts in watermarks
    ]
    assert set(Landing(spark, awkward).read(feed).agg(*dropped_counts).first()) == {0}


def test_watermark_filter_is_pushed_down_to_parquet_scan(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    pushed_filters = get_physical_plan(
        DO_NOT_CALL.pull(Landing(spark, sample), parse_datetime("2026-06-01"))
    ).split("PushedFilters")[1]
    assert "GreaterThanOrEqual(dnc_etl_tag_upd,202606010000000000)" in pushed_filters


@pytest.fixture
def registry(spark, tmp_path):
    (tmp_path / "good.csv").write_text(
        f'{HEADER}\n1," CAFÉ, ""PILOT""\ntwo",,s,t,o,true,\n', encoding="utf-8"
    )
    table = Table(spark, f"{tmp_path}/registry", REGISTRY_SCHEMA)
    load_registry_csv(table, f"{tmp_path}/good.csv")
    return table


def test_registry_csv_loads_with_declared_schema(registry):
    assert registry.read().schema == REGISTRY_SCHEMA
    assert values(registry.read(), *REGISTRY_SCHEMA.names) == [
        (1, ' CAFÉ, "PILOT"\ntwo', None, "s", "t", "o", True, None)
    ]


@pytest.mark.parametrize(
    "text",
    [
        pytest.param(f"{HEADER}\n2,,,,,,maybe,", id="a flag that is none"),
        pytest.param(f"{HEADER}\n2,,,,,,true,soon", id="a time that is none"),
        pytest.param(f"{HEADER}\n2,,,,,,true,\n2,,,,,,false,", id="a repeated id"),
        pytest.param(f"{HEADER}\n,A,,,,,true,", id="a missing id"),
        pytest.param(
            f"{HEADER.replace('data_origin', 'owner')}\n2,,,,,,true,",
            id="another header",
        ),
    ],
)
def test_invalid_registry_csv_leaves_table_unchanged(registry, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|listed exactly once"):
        load_registry_csv(registry, f"{tmp_path}/bad.csv")
    assert values(registry.read(), "source_system_id") == [1]
