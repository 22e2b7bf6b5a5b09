"""Tests for the data quality checks, using rows with synthetic defects."""

import pytest

from optledger.model import REGISTRY_SCHEMA, TARGET_SCHEMA
from optledger.monitoring.run_log import RunLog
from optledger.plans.serving import served
from optledger.quality import jobs, jobs_sql, rules
from optledger.quality.catalog import ALL_CHECKS
from optledger.quality.suite import evaluate_checks
from tests.compare import (
    assert_matches_sql,
    to_multiset,
    parametrize_jobs,
    get_shuffled_columns,
)
from tests.samples import (
    parse_datetime,
    make_consent_row,
    make_df,
    make_registry_rows,
    values,
)


@parametrize_jobs(
    {
        jobs.quality_check_suite: jobs_sql.CHECK_RESULTS,
        jobs.store_check_failures: jobs_sql.TARGET_FAILURES,
        jobs.check_not_null: jobs_sql.MISSING_VALUES,
        jobs.check_accepted_values: jobs_sql.INVALID_VALUES,
        jobs.check_source_registered: jobs_sql.UNREGISTERED_ROWS,
        jobs.check_one_active_per_key: jobs_sql.DUPLICATE_ACTIVE_KEYS,
        jobs.check_invalid_contact_keys: jobs_sql.MALFORMED_SERVED_CONTACTS,
        jobs.check_end_before_start: jobs_sql.SERVED_ENDS_BEFORE_START,
        jobs.check_view_duplicates: jobs_sql.SERVED_DUPLICATES,
        jobs.check_source_coverage: jobs_sql.SOURCES_WITHOUT_ROWS,
        jobs.check_group_present: jobs_sql.ACTIVE_WITHOUT_GROUP,
        jobs.check_phone_key_format: jobs_sql.MALFORMED_PHONES,
    }
)
def test_job_matches_reference_sql(spark, job, statement, location):
    assert_matches_sql(job(spark, location), statement, location)


def findings(spark, *rows) -> dict[str, str]:
    """Run all checks on the rows and return the status of each non-passing check, keyed by step name."""
    target_df = make_df(spark, TARGET_SCHEMA, *rows)
    registry_df = make_df(spark, REGISTRY_SCHEMA, *make_registry_rows(3))
    layers = {
        "staging": target_df,
        "target": target_df,
        "view": served(target_df, registry_df, parse_datetime("2026-07-01")),
    }
    results = evaluate_checks(ALL_CHECKS, layers, registry_df)
    return {
        result.check.step_name: result.status
        for result in results
        if result.status != "pass"
    }


@pytest.mark.parametrize(
    ("second_row", "expected"),
    [
        ({"active": False}, {}),
        ({}, {"target_one_active_per_key": "fail", "view_view_duplicates": "warn"}),
        ({"communication_type": "ALL"}, {"view_view_duplicates": "warn"}),
        ({"object_key": "5550100"}, {"staging_phone_key_format": "warn"}),
        (
            {"object_key": "290-555-01"},
            {"staging_phone_key_format": "warn", "view_invalid_contact_keys": "fail"},
        ),
        ({"channel": "SMS", "decision": None}, {"staging_not_null_decision": "fail"}),
        (
            {"channel": "SMS", "consent_end_date": "2025-12-31"},
            {"view_end_before_start": "warn"},
        ),
        ({"source_system_id": 42}, {"target_source_registered": "fail"}),
    ],
    ids=str,
)
def test_each_defect_triggers_only_expected_checks(spark, second_row, expected):
    assert (
        findings(spark, make_consent_row(), make_consent_row(**second_row)) == expected
    )


def test_suite_logs_one_row_per_check(spark, awkward, tmp_path):
    results_df = jobs.quality_check_suite(spark, awkward, str(tmp_path))
    run_log_df = RunLog(spark, f"{tmp_path}/run_log").read()
    assert len(set(values(run_log_df, "node_name"))) == 32
    assert values(run_log_df, "status") == values(results_df, "status")


def test_stored_failures_overwrite_previous_run(spark, awkward, empty, tmp_path):
    assert not jobs.store_check_failures(spark, awkward, str(tmp_path)).isEmpty()
    assert jobs.store_check_failures(spark, empty, str(tmp_path)).isEmpty()


def test_duplicate_check_shuffles_only_hashes_when_keys_are_unique(spark, written):
    target_df = make_df(
        spark, TARGET_SCHEMA, *(make_consent_row(object_key=str(i)) for i in range(20))
    )
    duplicates_df = rules.find_duplicate_active_keys(target_df)
    assert not any(
        "object_key" in get_shuffled_columns(df) for df in (*written, duplicates_df)
    )
    assert duplicates_df.isEmpty()


@pytest.mark.parametrize("packed", [False, True])
def test_hash_collisions_are_not_reported_as_duplicate_active_keys(
    spark, request, packed
):
    if packed:
        request.getfixturevalue("many_keys")
    # Hashing skips nulls, so ("a", None) and (None, "a") collide.
    keys = [
        ("a", None),
        (None, "a"),
        ("b", None),
        ("b", None),
        (None, "b"),
        ("c", "d"),
        *[(None, None)] * 3,
    ]
    target_df = make_df(
        spark,
        TARGET_SCHEMA,
        *(
            make_consent_row(object_key=contact, channel=channel)
            for contact, channel in keys
        ),
    )
    duplicates_df = rules.find_duplicate_active_keys(target_df).select(
        "object_key", "channel", "active_rows"
    )
    assert to_multiset(duplicates_df) == {("b", None, 2): 1, (None, None, 3): 1}
