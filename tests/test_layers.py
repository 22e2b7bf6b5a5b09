"""Tests for the individual staging, history, target and serving layers. All phone numbers and addresses are fake."""

import random

import pytest
from pyspark.sql.functions import lit

from optledger.model import REGISTRY_SCHEMA, STAGING_SCHEMA, TARGET_SCHEMA
from optledger.operators import keyed
from optledger.plans import table_jobs as jobs
from optledger.plans import table_jobs_sql as jobs_sql
from optledger.plans.history import advance_history, backfill_daily, take_snapshot
from optledger.plans.intake import append_batches, write_audit_publish, replace_consents
from optledger.plans.serving import served
from optledger.plans.staging import merge_into
from optledger.plans.target import sync_target, build_target_rows
from optledger.plans.warehouse import Warehouse
from optledger.storage.table import FINAL_PARTITION, Table, bucket_of
from tests.compare import (
    assert_matches_sql,
    to_multiset,
    parametrize_jobs,
    get_physical_plan,
    get_shuffled_columns,
)
from tests.samples import (
    parse_datetime,
    make_consent_row,
    make_df,
    make_registry_rows,
    values,
)

NOW = parse_datetime("2026-07-01")


@parametrize_jobs(
    {
        jobs.source_watermarks: jobs_sql.RELOAD_BOUNDS,
        jobs.staging_upsert: jobs_sql.MERGED_RELOAD,
        jobs.latest_per_business_key: jobs_sql.CURRENT_ROWS,
        jobs.history_snapshot: jobs_sql.QUARTERLY_HISTORY,
        jobs.changed_business_keys: jobs_sql.LATEST_CHANGES,
        jobs.target_replace_changed_keys: jobs_sql.QUARTERLY_TARGET,
        jobs.history_daily_backfill: jobs_sql.DAILY_HISTORY,
        jobs.served_as_of: jobs_sql.SERVED_AT_QUARTER_START,
        jobs.serving_view: jobs_sql.SERVED_ROWS,
    }
)
def test_job_matches_reference_sql(spark, job, statement, location):
    assert_matches_sql(job(spark, location), statement, location)


def test_daily_backfill_matches_reference_sql_with_sliced_keys(
    spark, awkward, tiny_slices
):
    assert_matches_sql(
        jobs.history_daily_backfill(spark, awkward), jobs_sql.DAILY_HISTORY, awkward
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_pruning_unaffected_keys_does_not_change_results(spark, tmp_path, monkeypatch):
    choice = random.Random(0).choice

    def generate_records(count: int, loaded_at: str) -> list[dict]:
        ids = [str(i) for i in range(60)]
        start_dates = [None, "2025-01-01", "2025-02-01", "2025-03-01"]
        value_pools = {
            "object_key": ids[:30],
            "source_identifier": [None, *ids],
            "consent_start_date": start_dates,
        }
        return [
            make_consent_row(
                etl_timestamp=loaded_at,
                **{column: choice(value_pools[column]) for column in value_pools},
            )
            for _ in range(count)
        ]

    existing_rows = generate_records(100, "2026-01-01")
    batch_rows = generate_records(12, "2026-02-01")
    results = []
    for limit in (0, 1000):
        monkeypatch.setattr(keyed, "MAX_BROADCAST_HASHES", limit)
        warehouse = Warehouse(spark, f"{tmp_path}/{limit}")
        warehouse.staging.overwrite(make_df(spark, STAGING_SCHEMA, *existing_rows))
        advance_history(
            warehouse.history, warehouse.staging, parse_datetime("2026-01-02")
        )
        key_filter = merge_into(
            warehouse.staging, make_df(spark, STAGING_SCHEMA, *batch_rows)
        ).touched
        assert (key_filter is not None) == bool(limit)
        advance_history(
            warehouse.history,
            warehouse.staging,
            parse_datetime("2026-02-02"),
            key_filter,
        )
        results.append(
            (
                to_multiset(warehouse.staging.read()),
                to_multiset(warehouse.history.read()),
            )
        )
    assert results[0] == results[1]


def test_run_rewrites_only_buckets_with_replaced_rows(spark, warehouse, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        }
    )
    tables = (warehouse.staging, warehouse.history, warehouse.target)

    def make_record(record_id: int, day: int, group: str = "WEB") -> dict:
        key, loaded_at = str(record_id), f"2026-01-0{day}"
        return make_consent_row(
            object_key=key,
            source_identifier=key,
            etl_timestamp=loaded_at,
            consumer_group=group,
        )

    def run_pipeline(day: int, *records: dict) -> list[tuple[int, list[int]]]:
        """Load the records and return each layer's affected row count and the buckets of its replaced folders."""
        folders_before = [table.version().folders for table in tables]
        merge_result = merge_into(
            warehouse.staging, make_df(spark, STAGING_SCHEMA, *records).repartition(4)
        )
        history_count = advance_history(
            warehouse.history,
            warehouse.staging,
            parse_datetime(f"2026-01-0{day}"),
            merge_result.touched,
        )
        affected_counts = (
            merge_result.rows,
            history_count,
            sync_target(warehouse.target, warehouse.history),
        )
        replaced_folders = (
            folders.keys() - table.version().folders
            for table, folders in zip(tables, folders_before)
        )
        return [
            (count, list(map(bucket_of, folders)))
            for count, folders in zip(affected_counts, replaced_folders)
        ]

    run_pipeline(1, *(make_record(record_id, 1) for record_id in range(40)))
    assert [len(table.version().folders) for table in tables] == [4, 4, 4]
    assert (
        run_pipeline(2, make_record(40, 2), make_consent_row(source_identifier=None))
        == [(2, [])] * 3
    )
    for day, group in [(3, "KIOSK"), (4, "STORE")]:
        layer_results = run_pipeline(day, make_record(7, day, group))
        assert [(count, len(buckets)) for count, buckets in layer_results] == [
            (1, 1),
            (2, 1),
            (2, 1),
        ]
        assert all(FINAL_PARTITION not in buckets for _, buckets in layer_results)
    assert [table.count() for table in tables] == [42, 44, 44]
    assert to_multiset(warehouse.target.read()) == to_multiset(
        build_target_rows(warehouse.history.read())
    )


def test_target_matches_full_rebuild_after_skipped_and_repeated_runs(spark, warehouse):
    rng = random.Random(1)
    for day, should_sync in [
        (1, True),
        (2, True),
        (2, True),
        (3, False),
        (4, True),
        (4, False),
        (5, True),
    ]:
        keys = rng.sample(range(8 * day), 6 * day)
        rows = [
            make_consent_row(object_key=str(key), consumer_group=rng.choice("AB"))
            for key in keys
        ]
        take_snapshot(
            warehouse.history,
            make_df(spark, STAGING_SCHEMA, *rows),
            parse_datetime(f"2026-01-0{day}"),
        )
        if should_sync:
            sync_target(warehouse.target, warehouse.history)
            assert to_multiset(warehouse.target.read()) == to_multiset(
                build_target_rows(warehouse.history.read())
            )
    assert sync_target(warehouse.target, warehouse.history) == 0


def test_backfilled_history_accepts_later_snapshots_and_rejects_earlier_ones(
    spark, warehouse
):
    superseded_row = make_consent_row(
        consumer_group="OVERTAKEN", etl_timestamp="2026-01-02 08:00"
    )
    backfill_daily(
        warehouse.history,
        make_df(
            spark,
            STAGING_SCHEMA,
            superseded_row,
            make_consent_row(etl_timestamp="2026-01-02 09:00"),
        ),
    )
    changed_df = make_df(
        spark, STAGING_SCHEMA, make_consent_row(consumer_group="KIOSK")
    )
    with pytest.raises(ValueError, match="later than"):
        take_snapshot(warehouse.history, changed_df, parse_datetime("2026-01-02"))
    take_snapshot(warehouse.history, changed_df, NOW)
    assert values(
        warehouse.history.read(), "valid_from", "valid_to", "consumer_group"
    ) == [
        (parse_datetime("2026-01-03"), NOW, "WEB"),
        (NOW, None, "KIOSK"),
    ]


def build_serving_view(spark, *rows):
    return served(
        make_df(spark, TARGET_SCHEMA, *rows),
        make_df(spark, REGISTRY_SCHEMA, *make_registry_rows(3)),
        NOW,
    )


def test_view_defaults_email_and_media_to_opt_in_and_phone_to_opt_out(spark):
    view_df = build_serving_view(
        spark,
        make_consent_row(channel="EMAIL", object_key="ann@mail.example", decision=None),
        make_consent_row(channel="MEDIA", object_key=None, decision=" "),
        make_consent_row(channel="PHONE", decision=""),
        make_consent_row(channel="POST", decision=None),
    )
    expected = [
        ("EMAIL", "OPT-IN"),
        ("MEDIA", "OPT-IN"),
        ("PHONE", "OPT-OUT"),
        ("POST", None),
    ]
    assert values(view_df, "channel", "decision") == expected


def test_view_excludes_inactive_rows_and_invalid_contacts(spark):
    excluded_cases = [
        {"active": False},
        {"active": None},
        {"channel": None},
        {"channel": "EMAIL"},
        {"object_key": "5550100"},
    ]
    assert build_serving_view(
        spark, *(make_consent_row(**overrides) for overrides in excluded_cases)
    ).isEmpty()


def test_end_date_ten_years_ahead_is_treated_as_open_ended(spark):
    end_dates = [None, "2036-07-01", "2036-06-30 23:59:59"]
    view_df = build_serving_view(
        spark, *(make_consent_row(consent_end_date=end_date) for end_date in end_dates)
    )
    assert values(view_df, "consent_end_date") == [
        parse_datetime("2036-06-30 23:59:59"),
        parse_datetime("9999-12-31"),
        parse_datetime("9999-12-31"),
    ]


def test_rejected_batch_writes_nothing_and_does_not_block_other_batches(
    spark, warehouse
):
    df = make_df(spark, STAGING_SCHEMA, make_consent_row(), make_consent_row())
    batches = [
        df.withColumnRenamed("decision", "choice"),
        df,
        df.select(*reversed(df.columns)),
    ]
    assert sorted(to_multiset(append_batches(warehouse.staging, batches))) == [
        (1, False, "decision", "choice", "", 0, 0),
        (2, True, "", "", "", 2, 1),
        (3, True, "", "", "", 4, 1),
    ]


def test_batch_adds_new_column_without_backfill(spark, tmp_path):
    target = Table(spark, str(tmp_path))
    target.overwrite(
        make_df(
            spark,
            TARGET_SCHEMA,
            make_consent_row(object_key="kept"),
            make_consent_row(object_key="replaced"),
        )
    )
    replace_consents(
        target,
        make_df(
            spark, TARGET_SCHEMA, make_consent_row(object_key="replaced")
        ).withColumn("origin", lit("CRM")),
    )
    assert target.read().columns == [*TARGET_SCHEMA.names, "origin"]
    assert values(target.read(), "object_key", "origin") == [
        ("kept", None),
        ("replaced", "CRM"),
    ]


def test_candidate_with_audit_errors_is_written_but_not_published(spark, warehouse):
    warehouse.registry.overwrite(
        make_df(spark, REGISTRY_SCHEMA, *make_registry_rows(3))
    )
    warning_report_df = write_audit_publish(
        warehouse,
        make_df(spark, TARGET_SCHEMA, make_consent_row(source_identifier=None)),
        NOW,
    )
    error_report_df = write_audit_publish(
        warehouse,
        make_df(
            spark,
            TARGET_SCHEMA,
            make_consent_row(),
            make_consent_row(),
            make_consent_row(active=False),
        ),
        NOW,
    )
    assert tuple(warning_report_df.first()) == (1, 0, 1, True, 1)
    assert tuple(error_report_df.first()) == (3, 2, 0, False, 1)
    assert not warehouse.serving.is_current()


def test_large_batch_still_prunes_unaffected_keys(
    spark, warehouse, many_keys, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_HASHES", 5)
    records = [
        make_consent_row(object_key=str(i), source_identifier=str(i))
        for i in range(200)
    ]
    warehouse.staging.overwrite(make_df(spark, STAGING_SCHEMA, *records))
    key_filter = merge_into(
        warehouse.staging, make_df(spark, STAGING_SCHEMA, *records[:20])
    ).touched
    matched_keys = set(
        values(key_filter.touched(warehouse.staging.read()), "object_key")
    )
    assert matched_keys >= set(map(str, range(20))) and len(matched_keys) < 30


def test_target_sync_materializes_only_locations_of_stale_rows(
    spark, warehouse, many_keys, written
):
    for day, keys in [(1, range(60)), (2, range(50, 70))]:
        rows = [
            make_consent_row(object_key=str(key), consumer_group=f"DAY {day}")
            for key in keys
        ]
        take_snapshot(
            warehouse.history,
            make_df(spark, STAGING_SCHEMA, *rows),
            parse_datetime(f"2026-01-0{day}"),
        )
        written.clear()
        rows_affected = sync_target(warehouse.target, warehouse.history)
    stale_df, output_df = written
    assert "consumer_group" not in {
        *stale_df.columns,
        *get_shuffled_columns(stale_df),
        *get_shuffled_columns(output_df),
    }
    assert rows_affected == 30 and to_multiset(warehouse.target.read()) == to_multiset(
        build_target_rows(warehouse.history.read())
    )


def test_each_layer_applies_key_filter_before_deriving_folder_column(
    spark, warehouse, many_keys, written
):
    for day, keys in [(1, range(60)), (2, range(50, 70))]:
        rows = [
            make_consent_row(
                object_key=str(key),
                source_identifier=str(key),
                consumer_group=f"DAY {day}",
            )
            for key in keys
        ]
        written.clear()
        merge_result = merge_into(
            warehouse.staging, make_df(spark, STAGING_SCHEMA, *rows)
        )
        advance_history(
            warehouse.history,
            warehouse.staging,
            parse_datetime(f"2026-01-0{day}"),
            merge_result.touched,
        )
        sync_target(warehouse.target, warehouse.history)
    plans = [get_physical_plan(df) for df in written if "_folder" in df.columns]
    # Physical plans list the last operator first, and the key filter starts with a Generate node.
    assert [
        plan.rindex("substring_index") < plan.rindex("Generate explode")
        for plan in plans
    ] == [True] * 3
    assert [
        table.count()
        for table in (warehouse.staging, warehouse.history, warehouse.target)
    ] == [70, 80, 80]
