"""Tests for merges, schema contracts and SCD Type 2 versioning, using tables with two or three data columns."""

import pytest
from pyspark.sql.functions import col, desc, lit

from optledger.model import TEXT, TIME, LONG, shape
from optledger.operators.contract import ContractError, enforce_contract, extend
from optledger.operators.frames import create_small_df
from optledger.operators.merge import keep_first, replace_keys, upsert
from optledger.operators.versions import (
    drop_zero_length_versions,
    compute_version_changes,
    get_versions_as_of,
)
from tests.compare import get_physical_plan
from tests.samples import parse_datetime, values

ROW_SCHEMA = shape(key=TEXT, value=LONG)
ROW_WITH_NOTE_SCHEMA = shape(ROW_SCHEMA, note=TEXT)
VERSION_SCHEMA = shape(ROW_WITH_NOTE_SCHEMA, valid_from=TIME, valid_to=TIME)
FIRST = parse_datetime("2026-01-01")
SECOND = parse_datetime("2026-02-01")
THIRD = parse_datetime("2026-03-01")


@pytest.fixture
def stored(spark):
    return create_small_df(
        spark, [("both", 8), ("both", 9), ("old", 1), ("old", 1), (None, 1)], ROW_SCHEMA
    )


@pytest.fixture
def batch(spark):
    return create_small_df(
        spark, [("both", 2), ("both", 3), ("new", 4), ("new", 5), (None, 1)], ROW_SCHEMA
    )


def test_upsert_replaces_matched_key_with_one_batch_row_even_if_older(stored, batch):
    merged_df = upsert(stored, batch, ["key"], [desc("value")])
    assert values(merged_df, *ROW_SCHEMA.names) == [
        ("both", 3),
        ("new", 4),
        ("new", 5),
        *[("old", 1)] * 2,
        *[(None, 1)] * 2,
    ]


def test_keep_first_is_independent_of_input_order(stored, batch):
    expected = [("both", 9), ("new", 5), ("old", 1), (None, 1), (None, 1)]
    for target_df, source_df in [(stored, batch), (batch, stored)]:
        assert (
            values(
                keep_first(target_df, source_df, ["key"], [desc("value")]),
                *ROW_SCHEMA.names
            )
            == expected
        )


def test_replace_keys_inserts_all_batch_rows_and_adds_new_column(stored, batch):
    merged_df = replace_keys(stored, batch.select(lit("x").alias("note"), "*"), ["key"])
    assert merged_df.columns == ROW_WITH_NOTE_SCHEMA.names
    assert values(merged_df.filter("note IS NULL"), "key") == ["old", "old", None]
    assert values(merged_df.filter("note = 'x'"), *ROW_SCHEMA.names) == values(
        batch, *ROW_SCHEMA.names
    )


def test_upsert_rejects_column_type_change(stored, batch):
    with pytest.raises(ContractError, match="mistyped columns: value"):
        upsert(
            stored,
            batch.withColumn("value", col("value").cast("int")),
            ["key"],
            [desc("value")],
        )


def test_contract_accepts_columns_in_any_order(stored):
    assert (
        enforce_contract(stored.select("value", "key"), ROW_SCHEMA).columns
        == ROW_SCHEMA.names
    )


def test_contract_reports_all_violations(stored):
    with pytest.raises(ContractError) as exc_info:
        enforce_contract(
            stored.selectExpr("key", "key", "string(value) AS value", "1 AS other"),
            ROW_WITH_NOTE_SCHEMA,
        )
    assert (exc_info.value.missing, exc_info.value.extra, exc_info.value.mistyped) == (
        ["note"],
        ["key", "other"],
        ["value"],
    )


def test_extend_fills_missing_column_with_null(stored):
    extended_df = extend(stored.selectExpr("value", "1 AS added"), ROW_SCHEMA)
    assert extended_df.columns == ["key", "value", "added"]
    assert set(values(extended_df, "key")) == {None}


@pytest.fixture
def history(spark):
    versions = [
        (key, value, "old", FIRST, None)
        for key, value in [("absent", 1), ("nulled", 1), ("same", None)]
    ]
    versions += [("twice", 1, "old", FIRST, SECOND), ("twice", 2, "old", SECOND, None)]
    return create_small_df(spark, versions, VERSION_SCHEMA)


def test_only_new_keys_and_tracked_column_changes_create_versions(spark, history):
    current_values = {"new": 1, "nulled": None, "same": None, "twice": 1}
    current_df = create_small_df(
        spark,
        [(key, value, "new") for key, value in current_values.items()],
        ROW_WITH_NOTE_SCHEMA,
    )
    assert values(
        compute_version_changes(history, current_df, ["key"], ["value"], THIRD),
        *VERSION_SCHEMA.names
    ) == [
        ("new", 1, "new", THIRD, None),
        ("nulled", 1, "old", FIRST, THIRD),
        ("nulled", None, "new", THIRD, None),
        ("twice", 1, "new", THIRD, None),
        ("twice", 2, "old", SECOND, THIRD),
    ]


def test_rerun_with_same_timestamp_supersedes_previous_version(spark, history):
    current_df = create_small_df(spark, [("twice", 3, "new")], ROW_WITH_NOTE_SCHEMA)
    changes_df = compute_version_changes(
        history, current_df, ["key"], ["value"], SECOND
    )
    assert values(changes_df, "value", "valid_from", "valid_to") == [
        (2, SECOND, SECOND),
        (3, SECOND, None),
    ]
    assert values(drop_zero_length_versions(changes_df), "value") == [3]


def test_get_versions_as_of_returns_point_in_time_history(history):
    versions_df = history.filter("key = 'twice'")
    assert values(
        get_versions_as_of(versions_df, parse_datetime("2026-01-31")),
        "value",
        "valid_to",
    ) == [(1, None)]
    assert values(get_versions_as_of(versions_df, SECOND), "value", "valid_to") == [
        (1, SECOND),
        (2, None),
    ]


def test_upsert_avoids_sort_merge_join(stored, batch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "SortMergeJoin" not in get_physical_plan(
        upsert(stored, batch, ["key"], [desc("value")])
    )


def test_merge_results_are_unchanged_with_many_matched_keys(stored, batch, many_keys):
    unmatched_rows = [("new", 4), ("new", 5), *[("old", 1)] * 2, *[(None, 1)] * 2]
    assert values(
        upsert(stored, batch, ["key"], [desc("value")]), *ROW_SCHEMA.names
    ) == [("both", 3), *unmatched_rows]
    assert values(replace_keys(stored, batch, ["key"]), *ROW_SCHEMA.names) == [
        ("both", 2),
        ("both", 3),
        *unmatched_rows,
    ]
