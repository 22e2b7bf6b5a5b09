"""DuckDB SQL equivalents of the monitoring reports."""

from optledger.functions.duckdb_sql import FEED_LOADS, NOW, first_row_per_key

_THIS_WEEK = "logged_at >= '2026-06-24'"

LATEST_LOG_ENTRIES = first_row_per_key(
    "run_log", "node_name", "logged_at DESC, invocation_id DESC, node_id DESC"
)

FRESHNESS_STATUSES = f"""
SELECT table_name, feed, max(loaded_at) AS max_loaded_at,
    date_sub('microsecond', max_loaded_at, {NOW}) / 3.6e9 AS age_hours,
    if(age_hours < 24, 'pass', if(age_hours < 48, 'warn', 'error')) AS status
FROM (VALUES ('privacy_requests', 'ALL'), ('dnc_phones', 'ALL'), ('external_leads', 'ALL'),
    ('texting_permissions', 'ALL'), ('brand_profiles', 'MAIN'), ('brand_profiles', 'TAP'),
    ('loan_contacts', 'ADDRESS'), ('loan_contacts', 'TELECOMS'), ('sms_messages', 'ALL')) declared(table_name, feed)
LEFT JOIN ({FEED_LOADS}) USING (table_name, feed)
GROUP BY table_name, feed"""

LOAD_GAPS = f"""
SELECT table_name, feed, gap_start, coalesce(resumed, {NOW}) AS gap_end,
    date_sub('microsecond', gap_start, gap_end) / 3.6e9 AS gap_hours, resumed IS NULL AS ongoing,
    if(gap_hours >= 48, 'error', 'warn') AS status
FROM (
    SELECT table_name, feed, loaded_at AS gap_start,
        lead(loaded_at) OVER (PARTITION BY table_name, feed ORDER BY loaded_at) AS resumed
    FROM ({FEED_LOADS}) WHERE loaded_at < {NOW})
WHERE gap_hours >= 24"""

DAILY_VOLUME_ANOMALIES = f"""
WITH counts AS (SELECT table_name, landed_at::DATE AS landed_day, count(*) AS n FROM ({FEED_LOADS}) GROUP BY ALL),
days AS (
    SELECT table_name, unnest(generate_series(min(landed_day), max(landed_day), INTERVAL 1 DAY))::DATE AS landed_day
    FROM counts GROUP BY table_name),
series AS (
    SELECT table_name, landed_day, coalesce(n, 0) AS row_count,
        list(coalesce(n, 0))
            OVER (PARTITION BY table_name ORDER BY landed_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline
    FROM days LEFT JOIN counts USING (table_name, landed_day))
SELECT table_name, landed_day, row_count, list_avg(baseline) AS baseline_mean,
    list_stddev_pop(baseline) AS baseline_stddev,
    CASE WHEN row_count > baseline_mean + 3 * baseline_stddev + 1e-9 THEN 'high'
        WHEN row_count < baseline_mean - 3 * baseline_stddev - 1e-9 THEN 'low'
        WHEN row_count = 0 AND list_min(baseline) > 0 THEN 'silent' ELSE 'normal' END AS verdict
FROM series WHERE len(baseline) = 28"""

STEP_HEALTH = f"""
SELECT node_name, resource_type, status AS last_status, last_success_at,
    date_sub('hour', date_trunc('hour', last_success_at), {NOW}) AS hours_since_success,
    execution_seconds AS last_seconds, avg_seconds_7d, rows_affected AS last_rows, runs_7d, total_runs,
    logged_at AS last_run_at, message AS last_message
FROM ({LATEST_LOG_ENTRIES})
JOIN (
    SELECT node_name, max(logged_at) FILTER (status IN ('success', 'pass')) AS last_success_at,
        (sum((execution_seconds::VARCHAR::DECIMAL(24, 12) * 1000000000000)::HUGEINT) FILTER ({_THIS_WEEK})
            // count(*) FILTER ({_THIS_WEEK}) + 50000000000) // 100000000000 / 10 AS avg_seconds_7d,
        count(*) FILTER ({_THIS_WEEK}) AS runs_7d, count(*) AS total_runs
    FROM run_log GROUP BY node_name) USING (node_name)"""

RUN_SUMMARIES = """
SELECT invocation_id, count(*) AS step_count, count(*) FILTER (status NOT IN ('success', 'pass')) AS issues,
    '<table border="2"><tr><th>Model</th><th>Type</th><th>Status</th><th>Rows</th><th>Seconds</th></tr>'
        || string_agg(line, '' ORDER BY node_name, node_id) || '</table>' AS html
FROM (
    SELECT *, format('<tr><td>{}</td><td>{}</td><td>{}</td><td>{}</td><td>{}</td></tr>', node_name, resource_type,
        status, concat(rows_affected), execution_seconds::VARCHAR::DECIMAL(38, 1)::VARCHAR) AS line
    FROM run_log)
GROUP BY invocation_id"""

AUDIT_TRAIL = """
SELECT row_number() OVER (ORDER BY logged_at DESC, invocation_id, node_id) AS line_number,
    invocation_id, node_name, status, execution_seconds, rows_affected, logged_at
FROM run_log"""

FAILURE_STREAKS = """
WITH flagged AS (
    SELECT *, status NOT IN ('success', 'pass', 'warn') AS down,
        row_number() OVER (PARTITION BY node_name ORDER BY logged_at, invocation_id, node_id) AS run
    FROM run_log),
linked AS (
    SELECT *, down AND NOT lag(down, 1, false) OVER runs AS begins, lead(logged_at) OVER runs AS next_at
    FROM flagged WINDOW runs AS (PARTITION BY node_name ORDER BY run)),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY node_name ORDER BY run) AS streak_number FROM linked)
SELECT node_name, streak_number, min(logged_at) AS started_at, first(status ORDER BY run) AS first_status,
    count(*) AS down_runs, count(*) FILTER (status = 'skipped') AS skipped_runs,
    last(next_at ORDER BY run) AS recovered_at
FROM numbered WHERE down GROUP BY node_name, streak_number"""

SLOWDOWNS = f"""
SELECT node_name, count(*) FILTER ({_THIS_WEEK}) AS recent_runs, count(*) FILTER (NOT {_THIS_WEEK}) AS earlier_runs,
    median(execution_seconds) FILTER ({_THIS_WEEK}) AS recent_median,
    median(execution_seconds) FILTER (NOT {_THIS_WEEK}) AS earlier_median,
    recent_median / nullif(earlier_median, 0) AS slowdown, coalesce(slowdown > 1.5, false) AS regressed
FROM run_log WHERE status IN ('success', 'pass', 'warn') GROUP BY node_name"""

DURATION_REGRESSION_FITS = f"""
WITH runs AS (
    SELECT node_name, rows_affected AS x, execution_seconds AS y, {_THIS_WEEK} AS is_test
    FROM run_log WHERE status = 'success' AND rows_affected IS NOT NULL),
lines AS (
    SELECT node_name, count(*) AS train_rows, if(min(x) = max(x), 0, covar_pop(x, y) / var_pop(x)) AS seconds_per_row,
        avg(y) - seconds_per_row * avg(x) AS intercept
    FROM runs WHERE NOT is_test GROUP BY node_name)
SELECT node_name, train_rows, count(y) AS test_rows, intercept, seconds_per_row,
    avg(abs(y - intercept - seconds_per_row * x)) AS test_mae, avg(y - intercept - seconds_per_row * x) AS test_bias
FROM lines LEFT JOIN (SELECT * FROM runs WHERE is_test) USING (node_name)
GROUP BY node_name, train_rows, intercept, seconds_per_row"""
