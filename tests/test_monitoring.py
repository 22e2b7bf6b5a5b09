"""Tests for the run log and the build and feed monitoring reports."""

from datetime import date, timedelta

import pytest
from pyspark.sql.types import DateType

from optledger.functions.duckdb_sql import FEED_LOADS
from optledger.model import LOG_ENTRY_SCHEMA, TEXT, LONG, shape
from optledger.monitoring import jobs, jobs_sql
from optledger.monitoring.freshness import Limits, check_freshness
from optledger.monitoring.health import failure_streaks, health
from optledger.monitoring.run_log import MODEL, RunLog, StepResult
from optledger.monitoring.summary import (
    build_recipient_lists,
    build_summary_email,
    get_run_summary,
)
from optledger.monitoring.volume import detect_anomalies, forecast_volumes
from optledger.normalize.jobs_sql import DO_NOT_CALL_OPT_OUTS
from optledger.operators.frames import create_small_df
from optledger.session import run_concurrently
from optledger.sources.feeds import (
    DNC_PHONES,
    EXTERNAL_LEADS,
    LOAN_CONTACTS,
    SMS_MESSAGES,
)
from optledger.sources.landing import Landing, read_table
from optledger.sources.tables import RUN_LOG
from optledger.storage.files import Folder
from tests.compare import assert_matches_sql, to_multiset, parametrize_jobs, query
from tests.samples import (
    parse_datetime,
    make_dnc_entry,
    make_df,
    land,
    lead,
    make_log_entry,
    message,
    values,
)

NOW = parse_datetime("2026-07-01")
JUNE = date(2026, 6, 1)

STEP_WINDOW_JOBS = {
    jobs.recent_run_audit: jobs_sql.AUDIT_TRAIL,
    jobs.failure_streaks: jobs_sql.FAILURE_STREAKS,
    jobs.run_duration_regressions: jobs_sql.SLOWDOWNS,
}


@parametrize_jobs(
    {
        jobs.source_freshness: jobs_sql.FRESHNESS_STATUSES,
        jobs.freshness_gaps: jobs_sql.LOAD_GAPS,
        jobs.feed_volume_anomalies: jobs_sql.DAILY_VOLUME_ANOMALIES,
        jobs.run_health_report: jobs_sql.STEP_HEALTH,
        jobs.run_summary_report: jobs_sql.RUN_SUMMARIES,
        jobs.run_duration_model: jobs_sql.DURATION_REGRESSION_FITS,
        **STEP_WINDOW_JOBS,
    }
)
def test_job_matches_reference_sql(spark, job, statement, location):
    assert_matches_sql(job(spark, location), statement, location)


@parametrize_jobs(STEP_WINDOW_JOBS)
def test_job_matches_reference_sql_with_sliced_keys(
    spark, job, statement, awkward, tiny_slices
):
    assert_matches_sql(job(spark, awkward), statement, awkward)


def test_run_log_append_records_build_steps_idempotently(spark, awkward, tmp_path):
    log_df = jobs.run_log_append(spark, awkward, str(tmp_path))
    ((row_count, key_count),) = query(
        f"SELECT count(*), count(DISTINCT object_key) FROM ({DO_NOT_CALL_OPT_OUTS})",
        awkward,
    )
    assert to_multiset(log_df.filter("invocation_id <> 'manual-1'")) == to_multiset(
        read_table(spark, awkward, RUN_LOG)
    )
    assert values(
        log_df.filter("invocation_id = 'manual-1'"),
        "node_id",
        "status",
        "rows_affected",
        "logged_at",
    ) == [
        ("model.consent.staging", "success", row_count, NOW),
        ("model.consent.target", "success", key_count, NOW),
        ("snapshot.consent.history", "success", key_count, NOW),
    ]
    assert to_multiset(log_df) == to_multiset(
        jobs.run_log_append(spark, awkward, str(tmp_path))
    )


def test_logs_failed_and_skipped_steps_before_reraising(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), log.recording(NOW) as run:
        run.step(MODEL, "first", lambda: 5)
        run.step(MODEL, "second", lambda: 1 // 0)
        run.step(MODEL, "third", lambda: 5)
    assert values(log.read(), "node_name", "status", "rows_affected") == [
        ("first", "success", 5),
        ("second", "error", None),
        ("third", "skipped", None),
    ]


def test_concurrent_runs_are_all_logged(spark, tmp_path):
    def record_run(step_name: str) -> None:
        with RunLog(spark, str(tmp_path)).recording(NOW) as run:
            run.step(MODEL, step_name, lambda: None)

    run_concurrently(spark, record_run, "abcdef")
    assert values(RunLog(spark, str(tmp_path)).read(), "node_name") == list("abcdef")


def test_health_lists_unhealthy_steps_first(spark):
    log_df = make_df(
        spark,
        LOG_ENTRY_SCHEMA,
        make_log_entry("a", "success", "2026-06-23 23:59:59"),
        make_log_entry("b", "success", "2026-06-24", execution_seconds=0.1),
        make_log_entry("b", "warn", "2026-06-30", execution_seconds=0.6),
        make_log_entry("c", "error", "2026-06-30"),
    )
    report_df = health(log_df, NOW).select(
        "node_name", "hours_since_success", "avg_seconds_7d", "runs_7d"
    )
    assert list(map(tuple, report_df.collect())) == [
        ("b", 168, 0.4, 2),
        ("c", None, 1.0, 1),
        ("a", 169, None, 0),
    ]


def test_warning_ends_failure_streak(spark):
    statuses = ["fail", "skipped", "warn", "success", "error"]
    log_df = make_df(
        spark,
        LOG_ENTRY_SCHEMA,
        *(
            make_log_entry("a", status, f"2026-06-0{day}")
            for day, status in enumerate(statuses, 1)
        ),
    )
    assert values(
        failure_streaks(log_df),
        "streak_number",
        "first_status",
        "down_runs",
        "recovered_at",
    ) == [
        (1, "fail", 2, parse_datetime("2026-06-03")),
        (2, "error", 1, None),
    ]


def test_summary_uses_latest_run_unless_invocation_id_is_given(spark):
    latest_entry = make_log_entry(
        "target", "success", "2026-06-02", rows_affected=12, execution_seconds=0.25
    )
    log_df = make_df(
        spark,
        LOG_ENTRY_SCHEMA,
        make_log_entry("target", "error", "2026-06-01"),
        latest_entry,
    )
    assert get_run_summary(log_df).html.endswith(
        "<td>model</td><td>success</td><td>12</td><td>0.3</td></tr></table>"
    )
    assert get_run_summary(log_df, "2026-06-01").html.endswith(
        "<td>error</td><td></td><td>1.0</td></tr></table>"
    )
    assert get_run_summary(log_df, "unknown") is None


def test_only_active_recipients_of_known_notifications_receive_email(spark):
    # All email addresses are fake.
    recipient_rows = [
        (14, "bo@x.example", True),
        (14, "ann@x.example", True),
        (15, "cy@x.example", None),
        (16, "di", True),
    ]
    recipients_df = spark.createDataFrame(
        recipient_rows, "notification_id long, address string, active boolean"
    )
    recipient_lists_df = build_recipient_lists(
        spark.range(14, 16).toDF("notification_id"), recipients_df
    )
    assert sorted(to_multiset(recipient_lists_df)) == [
        (14, "ann@x.example,bo@x.example", True),
        (15, "", False),
    ]

    summary = get_run_summary(
        make_df(
            spark, LOG_ENTRY_SCHEMA, make_log_entry("target", "error", "2026-06-01")
        )
    )
    email = build_summary_email(summary, recipients_df, "PRD")
    assert (email["To"], email.get_content().strip()) == (
        "ann@x.example, bo@x.example",
        summary.html,
    )
    assert email["Subject"] == "[PRD] consent build: 1 of 1 steps need a look"
    assert (
        build_summary_email(
            summary, recipients_df.filter("notification_id <> 14"), "PRD"
        )
        is None
    )


def test_freshness_status_changes_exactly_at_per_feed_thresholds(spark, tmp_path):
    land(tmp_path, DNC_PHONES, make_dnc_entry("D1", "1", "2026-06-30 00:00:01"))
    land(tmp_path, EXTERNAL_LEADS, lead("L1", None, "2026-06-30"))
    land(tmp_path, LOAN_CONTACTS, {"feed": "ADDRESS", "last_update_date": "2026-07-02"})
    land(tmp_path, SMS_MESSAGES, message("STOP", "2026-06-30 22:00"))
    freshness_df = check_freshness(
        Landing(spark, str(tmp_path)), NOW, {("sms_messages", "ALL"): Limits(2, 6)}
    )
    assert values(
        freshness_df.filter("status <> 'error'"), "table_name", "feed", "status"
    ) == [
        ("dnc_phones", "ALL", "pass"),
        ("external_leads", "ALL", "warn"),
        ("loan_contacts", "ADDRESS", "pass"),
        ("sms_messages", "ALL", "warn"),
    ]
    assert values(freshness_df.filter("status = 'error'"), "age_hours") == [None] * 5


def make_daily_counts(spark, start_date: date, **counts: list[int]):
    rows = [
        (table, start_date + timedelta(days=day), n)
        for table in counts
        for day, n in enumerate(counts[table])
        if n
    ]
    return create_small_df(
        spark, rows, shape(table_name=TEXT, landed_day=DateType(), row_count=LONG)
    )


def test_volume_exactly_three_standard_deviations_from_mean_is_normal(spark):
    stable, volatile = [9, 11] * 14, [1, 99] * 14
    counts_df = make_daily_counts(
        spark,
        JUNE,
        a=[*stable, 13],
        b=[*stable, 14],
        c=[*stable, 7],
        d=[*stable, 6],
        e=[*volatile, 0, 0, 50],
    )
    verdicts = [
        verdict
        for *_, verdict in values(
            detect_anomalies(counts_df), "table_name", "landed_day", "verdict"
        )
    ]
    assert verdicts == ["normal", "high", "normal", "low", "silent", "normal", "normal"]


def test_forecast_captures_trend_and_weekly_seasonality_without_data_leakage(spark):
    seasonal_counts = [
        round((1000 + 5 * day) * (0.3 if day % 7 > 4 else 1)) for day in range(217)
    ]
    counts_df = make_daily_counts(
        spark,
        JUNE - timedelta(days=210),
        usual=seasonal_counts,
        flooded=[*seasonal_counts[:210], *[10**6] * 7],
    )
    forecasts = values(
        forecast_volumes(counts_df, ["flooded", "idle", "usual"], JUNE, 7),
        "table_name",
        "landed_day",
        "expected_rows",
    )
    spike_forecast, idle_forecast, normal_forecast = (
        [count for *_, count in forecasts[start : start + 7]] for start in (0, 7, 14)
    )
    assert normal_forecast == pytest.approx(seasonal_counts[210:], rel=0.05)
    assert spike_forecast == pytest.approx(normal_forecast) and idle_forecast == [0] * 7


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_is_within_tolerance_of_eight_week_same_weekday_baseline(
    spark, data_root, size
):
    location = str(data_root / size)
    count_rows = query(
        f"SELECT table_name, landed_at::DATE, count(*) FROM ({FEED_LOADS}) GROUP BY ALL",
        location,
    )
    counts = {(table, day): count for table, day, count in count_rows}
    forecasts = jobs.feed_volume_forecast(spark, location).collect()
    forecast_error = baseline_error = 0
    for table, day, actual, predicted in forecasts:
        assert actual == counts.get((table, day), 0) and predicted >= 0
        same_weekdays = [
            JUNE + timedelta(days=(day - JUNE).days % 7, weeks=-weeks)
            for weeks in range(1, 9)
        ]
        baseline_error += abs(
            actual
            - sum(counts.get((table, past_day), 0) for past_day in same_weekdays) / 8
        )
        forecast_error += abs(actual - predicted)
    assert len(forecasts) == 210 and forecast_error <= 1.15 * baseline_error


def test_health_reports_latest_attempt_when_timestamps_tie(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    timestamp = parse_datetime("2026-07-01")
    for attempt in range(5):
        with log.recording(timestamp) as run:
            run.steps.append(StepResult(MODEL, "staging", "success", rows=attempt))
        assert values(health(log.read(), timestamp), "last_rows") == [attempt]


def test_interrupted_log_import_can_be_retried_without_data_loss(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError("stopped on purpose")

    entries = (make_log_entry(f"step_{i}", "success", "2026-06-01") for i in range(9))
    log = RunLog(spark, f"{tmp_path}/log")
    existing_df = make_df(spark, LOG_ENTRY_SCHEMA, *entries).repartition(3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", raise_interrupted)
        log.create_if_absent(existing_df)
    assert list(tmp_path.iterdir()) == []
    log.create_if_absent(existing_df)
    assert to_multiset(log.read()) == to_multiset(existing_df)
