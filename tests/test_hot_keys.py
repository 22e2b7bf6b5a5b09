"""Tests that operators stay exact and distribute work across tasks when one key holds a third of the rows."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from optledger.model import TEXT, LONG, shape
from optledger.operators import keyed
from optledger.operators.as_of import as_of_join
from optledger.operators.frames import repeat_rows, create_small_df
from optledger.operators.keyed import (
    KeyFilter,
    first_per_key,
    hash_keys,
    lacking_keys,
    join_lookup,
    split_by_keys,
)
from optledger.operators.sliced_window import SlicedWindow
from optledger.operators.statistics import compute_exact_medians
from tests.compare import to_multiset, get_physical_plan
from tests.samples import values

ROW_SCHEMA = shape(key=TEXT, time=LONG, id=LONG, value=LONG)


def generate_skewed_rows(seed: int, count: int = 600) -> list[tuple]:
    choice = random.Random(seed).choice
    keys = ["hot"] * 30 + [None] * 20 + [f"cold {i}" for i in range(40)]
    value_pool = [None] * 150 + list(range(50))
    return [
        (choice(keys), choice([None, *range(20)]), row_id, choice(value_pool))
        for row_id in range(count)
    ]


def drop_nulls(items):
    return [item for item in items if item is not None]


# Pure Python equivalent of each window function, applied to one key's ordered values.
REFERENCE_IMPLEMENTATIONS = {
    "previous": lambda items: [None, *items[:-1]],
    "following": lambda items: [*items[1:], None],
    "last_known": lambda items: [
        [None, *drop_nulls(items[: i + 1])][-1] for i in range(len(items))
    ],
    "next_known": lambda items: [
        [*drop_nulls(items[i + 1 :]), None][0] for i in range(len(items))
    ],
    "running_max": lambda items: [
        max(drop_nulls(items[: i + 1]), default=None) for i in range(len(items))
    ],
    "running_sum": lambda items: accumulate(item or 0 for item in items),
}


@pytest.fixture
def fixed_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def largest_task_share(df, column: str) -> float:
    """Return the fraction of rows in the largest partition when computing `column`."""
    partition_ids = [
        partition_id
        for partition_id, _ in df.select(spark_partition_id(), column).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("sliced", [False, True])
@pytest.mark.parametrize("function", REFERENCE_IMPLEMENTATIONS)
def test_window_functions_match_reference_regardless_of_slice_boundaries(
    spark, tiny_slices, function, sliced
):
    rows = generate_skewed_rows(seed=1)
    by_key = defaultdict(dict)
    for key, _, row_id, value in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2])
    ):
        by_key[key][row_id] = value
    expected = {}
    for values_by_id in by_key.values():
        expected.update(
            zip(
                values_by_id,
                REFERENCE_IMPLEMENTATIONS[function](list(values_by_id.values())),
            )
        )

    df = create_small_df(spark, rows, ROW_SCHEMA)
    key = ["key"]
    order_by = ["time", "id"]
    window = (
        SlicedWindow.fit(df, key, order_by) if sliced else SlicedWindow(key, order_by)
    )
    assert (window.cuts is not None) == sliced
    assert (
        dict(
            getattr(window, function)(df, "found", col("value"))
            .select("id", "found")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "time", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_hot_key_row_numbering_is_distributed_across_tasks(
    spark, tiny_slices, fixed_partitions, time
):
    df = spark.range(3000).selectExpr("'hot' AS key", f"{time} AS time")
    numbered_df = SlicedWindow.fit(df, ["key"], ["time"]).running_sum(
        df, "number", lit(1)
    )
    assert values(numbered_df, "number") == list(range(1, 3001))
    assert largest_task_share(numbered_df, "number") < 0.3


def test_sliced_window_matches_unsliced_with_duplicate_rows(spark, tiny_slices):
    df = spark.range(900).selectExpr("id % 2 AS key", "if(id % 3 = 0, 450, id) AS time")
    window = SlicedWindow.fit(df, ["key"], ["time"])
    assert window.cuts.has_ties
    for function in ("previous", "following", "running_sum"):
        expected_df = getattr(SlicedWindow(["key"], ["time"]), function)(
            df, "found", col("time")
        )
        assert to_multiset(
            getattr(window, function)(df, "found", col("time"))
        ) == to_multiset(expected_df)


def test_plan_stays_small_with_thousands_of_slice_boundaries(
    spark, tiny_slices, configure
):
    configure({"spark.sql.shuffle.partitions": 2000})
    df = spark.range(40_000).selectExpr("id % 2 AS key", "id AS time")
    window = SlicedWindow.fit(df, ["key"], ["time"])
    lagged_df = window.previous(df, "before", col("time"))
    assert (
        window.cuts.most_per_key > 5000 and len(get_physical_plan(lagged_df)) < 100_000
    )
    assert values(lagged_df.filter("NOT before <=> time - 2"), "time", "before") == [
        (0, None),
        (1, None),
    ]


def test_window_is_not_sliced_without_hot_keys(spark, tiny_slices):
    df = spark.range(3000).selectExpr("id AS key", "0 AS time")
    assert SlicedWindow.fit(df, ["key"], ["time"]).cuts is None


def test_split_preserves_rows_and_produces_disjoint_keys(spark, tiny_slices):
    df = create_small_df(spark, generate_skewed_rows(seed=2), ROW_SCHEMA)
    regular_df, hot_df = SlicedWindow.fit(df, ["key"], ["id"]).split(df)
    assert to_multiset(regular_df) + to_multiset(hot_df) == to_multiset(df)
    assert {"hot", None} <= set(values(hot_df, "key"))
    assert set(values(hot_df, "key")).isdisjoint(values(regular_df, "key"))


def test_as_of_join_matches_latest_event_at_or_before_each_row(spark, tiny_slices):
    rows = [row for row in generate_skewed_rows(seed=3) if row[1] is not None]
    events = generate_skewed_rows(seed=4)

    def get_latest_value(key, time):
        key_events = [
            (ts, value)
            for event_key, ts, _, value in events
            if event_key == key and None not in (ts, value)
        ]
        return max(
            (event for event in key_events if event[0] <= time), default=(None, None)
        )[1]

    left_df = create_small_df(spark, rows, ROW_SCHEMA).drop("value")
    joined_df = as_of_join(
        left_df, create_small_df(spark, events, ROW_SCHEMA), ["key"], "time", "value"
    )
    assert values(joined_df, "id", "value") == [
        (row_id, get_latest_value(key, time)) for key, time, row_id, _ in rows
    ]


def test_medians_are_exact(spark, tiny_slices):
    rows = generate_skewed_rows(seed=5)
    times_by_key = {
        key: drop_nulls(time for row_key, time, *_ in rows if row_key == key)
        for key, *_ in rows
    }
    medians_df = compute_exact_medians(
        create_small_df(spark, rows, ROW_SCHEMA), ["key"], "time"
    )
    assert set(to_multiset(medians_df)) == {
        (key, len(times), statistics.median(times))
        for key, times in times_by_key.items()
        if times
    }


def test_first_per_key_partially_deduplicates_before_shuffle(spark):
    deduplicated_df = first_per_key(
        spark.range(90).selectExpr("id", "id % 3 AS key"), ["key"], [desc("id")]
    )
    assert values(deduplicated_df, "id") == [87, 88, 89]
    assert "Partial" in get_physical_plan(deduplicated_df).split("Exchange")[1]


def test_join_lookup_against_aggregate_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 40,
        }
    )
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert sum(row["count"] == 10_000 for row in joined_df.collect()) == 10_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("nulls_equal", "left"), [(False, ["b", None]), (True, ["b"])])
def test_null_keys_match_only_when_nulls_equal_is_set(spark, nulls_equal, left):
    df = create_small_df(spark, [("a",), ("b",), (None,)], shape(key=TEXT))
    assert (
        values(
            lacking_keys(
                df, df.filter("NOT key <=> 'b'"), ["key"], nulls_equal=nulls_equal
            ),
            "key",
        )
        == left
    )


def test_key_filter_selects_rows_without_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 100 AS key")
    key_filter = KeyFilter.if_small(["key"], hash_keys(spark.range(2), ["id"]), count=2)
    assert values(key_filter.touched(df), "key") == [0] * 10 + [1] * 10
    assert "Exchange hashpartitioning" not in get_physical_plan(key_filter.touched(df))


def test_large_batch_is_never_broadcast(spark):
    assert (
        KeyFilter.if_small(
            ["key"], hash_keys(spark.range(1), ["id"]), keyed.MAX_BROADCAST_HASHES + 1
        )
        is None
    )


def test_rows_can_be_repeated_any_number_of_times(spark):
    df = create_small_df(
        spark,
        [("none", 0), ("once", 1), ("many", 25_001)],
        shape(key=TEXT, copies=LONG),
    )
    assert dict(repeat_rows(df, "copies").groupBy("key").count().collect()) == {
        "once": 1,
        "many": 25_001,
    }


@pytest.mark.parametrize("nulls_equal", [False, True])
def test_split_by_keys_is_exact_despite_filter_false_positives(
    spark, many_keys, nulls_equal
):
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key", "id")
    keys_df = df.filter("id % 10 = 0")
    assert (
        KeyFilter.of(["key"], hash_keys(keys_df, ["key"]), count=8).touched(df).count()
        > 400
    )
    matched_df, unmatched_df = split_by_keys(
        df, keys_df, ["key"], count=8, nulls_equal=nulls_equal
    )
    expected_ids = [
        row_id for row_id in range(0, 2000, 10) if nulls_equal or row_id % 1000
    ]
    assert values(matched_df, "id") == expected_ids
    assert values(unmatched_df, "id") == sorted(set(range(2000)) - set(expected_ids))
