"""Tests that compare approximate metrics with exact results and evaluate the stop-risk model on held-out phones."""

import hashlib
import math
import random
from datetime import timedelta
from itertools import combinations

import pandas as pd
import pytest

from optledger.functions.duckdb_sql import FEED_LOADS, IS_STOP, extract_digits
from optledger.profiling import jobs
from optledger.profiling.sketches import (
    estimate_distinct_contacts,
    find_heavy_hitter_phones,
    estimate_phone_overlaps,
)
from optledger.profiling.stop_risk import predict_stop_risks
from optledger.sources.feeds import DNC_PHONES, SMS_MESSAGES
from tests.compare import query
from tests.samples import parse_datetime, make_df, message, values

RAW_PHONE_QUERIES = {
    1: "SELECT concat(area_code, phone_number) FROM privacy_requests",
    2: "SELECT phone_number FROM dnc_phones",
    3: "SELECT unnest([home_phone, work_phone, cell_phone]) FROM external_leads",
    4: "SELECT tmphone_number__c FROM texting_permissions",
    5: "SELECT unnest([h_phone, a_phone]) FROM brand_profiles",
    6: "SELECT phone::HUGEINT::VARCHAR FROM loan_contacts WHERE phone = floor(phone)",
    7: "SELECT mobile FROM sms_messages",
}


@pytest.fixture
def sample(data_root):
    """Return the path of the largest sample dataset, whose cardinality exceeds the sketch capacity."""
    return str(data_root / "sf0.1")


def test_distinct_contacts_are_within_five_percent(spark, location):
    exact = query(
        """SELECT channel, source_system_id, count(*), count(DISTINCT object_key) FROM legacy_consents
        WHERE object_key || channel || source_system_id IS NOT NULL GROUP BY channel, ROLLUP (source_system_id)""",
        location,
    )
    actual = {
        row[:2]: row[2:]
        for row in jobs.approx_distinct_contacts(spark, location).collect()
    }
    assert actual == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    }


def test_overlaps_are_within_three_percent_of_union(spark, location):
    phones = {
        source: set(
            query(
                f"SELECT {extract_digits('raw')} AS p FROM ({sql}) t(raw) WHERE length(p) IN (10, 11)",
                location,
            )
        )
        for source, sql in RAW_PHONE_QUERIES.items()
    }
    actual = sorted(jobs.approx_source_overlap(spark, location).collect())
    assert [row[:2] for row in actual] == list(combinations(phones, 2))
    for a, b, *estimates in actual:
        union_size = len(phones[a] | phones[b])
        intersection_size = len(phones[a] & phones[b])
        assert estimates == pytest.approx(
            [union_size, intersection_size], abs=max(2, 0.03 * union_size)
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    phones_df = spark.range(1_000_000).selectExpr(
        "id", "string(2900000000 + id) AS phone"
    )
    dnc_df = phones_df.where("id < 600000").selectExpr("phone AS phone_number")
    sms_df = phones_df.where("id >= 400000").selectExpr("phone AS mobile")
    assert estimate_phone_overlaps({DNC_PHONES: dnc_df, SMS_MESSAGES: sms_df}).first()[
        2:
    ] == pytest.approx((1e6, 2e5), abs=3e4)
    target_df = phones_df.selectExpr(
        "phone AS object_key", "'SMS' AS channel", "1L AS source_system_id"
    )
    assert values(estimate_distinct_contacts(target_df), "contacts") == pytest.approx(
        [1e6, 1e6], rel=0.05
    )


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, location):
    exact = query(
        f"""SELECT table_name, list_sort(list(date_sub('microsecond', loaded_at, landed_at) / 1e6))
        FROM ({FEED_LOADS}) WHERE loaded_at IS NOT NULL GROUP BY table_name""",
        location,
    )
    actual = {
        table: metrics
        for table, *metrics in jobs.approx_landing_lag(spark, location).collect()
    }
    assert actual.keys() == dict(exact).keys()
    for table, lags in exact:
        count, *percentiles, max_lag = actual[table]
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count + 1))
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def test_heavy_hitters_include_frequent_and_exclude_infrequent_phones(spark, location):
    statement = f"SELECT {extract_digits('mobile')} AS phone, count(*) FROM sms_messages WHERE phone <> '' GROUP BY phone"
    exact = dict(query(statement, location))
    total = sum(exact.values())
    actual = jobs.approx_heavy_phones(spark, location).collect()
    assert {phone for phone, count in exact.items() if count >= 0.002 * total} <= {
        row.phone for row in actual
    }
    for phone, message_count, share in actual:
        assert exact[phone] >= 0.001 * total
        assert (
            abs(message_count - exact[phone]) <= 0.001 * total
            and share == message_count / total
        )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 50})
    mobile_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 300 = 1 THEN 2 WHEN id % 1200 = 2 THEN 3 ELSE 10 + id END"
    heavy_hitters_df = find_heavy_hitter_phones(
        spark.range(0, 600_000, 1, 4).selectExpr(f"string({mobile_expr}) AS mobile")
    )
    assert dict(values(heavy_hitters_df, "phone", "messages")) == pytest.approx(
        {"1": 200_000, "2": 2000}, abs=600
    )


def test_model_labels_and_scores_recently_texted_phones_without_prior_stop(
    spark, location
):
    expected_labels = query(
        f"""SELECT {extract_digits("mobile")} AS phone, bool_or({IS_STOP})::INT FROM sms_messages
        WHERE phone <> '' AND modifieddatetime IS NOT NULL GROUP BY phone
        HAVING bool_or(modifieddatetime >= '2026-01-01' AND modifieddatetime < '2026-04-01')
            AND NOT bool_or({IS_STOP} AND modifieddatetime < '2026-04-01') ORDER BY phone""",
        location,
    )
    actual = values(
        jobs.stop_risk_model(spark, location), "phone", "label", "split", "risk"
    )
    assert [row[:2] for row in actual] == expected_labels
    for phone, _, split, risk in actual:
        assert (split == "test") == (
            hashlib.md5(phone.encode()).hexdigest() < "4"
        ) and 0 <= risk <= 1


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_model_beats_recency_baseline_and_is_calibrated_on_test_split(spark, sample):
    recency_sql = f"SELECT {extract_digits('mobile')}, max(modifieddatetime) FROM sms_messages WHERE modifieddatetime < '2026-04-01'"
    held_out = jobs.stop_risk_model(spark, sample).where("split = 'test'").toPandas()
    recency = held_out.phone.map(dict(query(f"{recency_sql} GROUP BY ALL", sample)))
    assert len(held_out) >= 1000
    assert area_under_curve(held_out.risk, held_out.label) >= area_under_curve(
        recency, held_out.label
    )
    assert held_out.risk.mean() == pytest.approx(held_out.label.mean(), abs=0.05)


def test_held_out_labels_do_not_leak_into_risk_scores(spark):
    # The messages are synthetic.
    rng = random.Random(0)
    start = parse_datetime("2026-01-01")
    cutoff = parse_datetime("2026-04-01")
    phones = [str(2905550000 + i) for i in range(200)]
    timestamps = [str(start + timedelta(days=rng.randrange(90))) for _ in phones]
    history = [
        message(rng.choice(["SPRING", None]), ts, mobile=phone)
        for phone, ts in zip(phones, timestamps)
    ]
    stops = [message("STOP", "2026-05-01", mobile=phone) for phone in phones[::3]]
    train_stops = [
        stop
        for stop in stops
        if hashlib.md5(stop["mobile"].encode()).hexdigest() >= "4"
    ]

    def predict_risks(future_messages: list[dict]) -> dict[str, float]:
        predictions_df = predict_stop_risks(
            make_df(spark, SMS_MESSAGES.schema, *history, *future_messages),
            start,
            cutoff,
        )
        return dict(values(predictions_df, "phone", "risk"))

    assert predict_risks(stops) == pytest.approx(predict_risks(train_stops), abs=1e-4)
