"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from optledger.functions.duckdb_sql import (
    IS_STOP,
    LATEST_LOAD_FIRST,
    STAGING_COLUMNS,
    UPSERT_KEY,
    extract_digits,
)
from optledger.monitoring.jobs_sql import LATEST_LOG_ENTRIES
from optledger.normalize.jobs_sql import ROWS_SQL_BY_SOURCE
from optledger.plans.table_jobs_sql import replay_history_sql

STATELESS_STAGING = (
    f"SELECT {STAGING_COLUMNS} FROM ({' UNION ALL '.join(ROWS_SQL_BY_SOURCE.values())})"
)

LATEST_RECORDS = f"""
SELECT {STAGING_COLUMNS} FROM legacy_consents
QUALIFY row_number() OVER (PARTITION BY {UPSERT_KEY} ORDER BY {LATEST_LOAD_FIRST}) = 1
    OR source_system_id || source_identifier || channel || communication_type IS NULL"""

LOAD_TIME_HISTORY = replay_history_sql("etl_timestamp")

SUPPRESSION_LIST = f"""
SELECT {extract_digits("mobile")} AS phone, if(shortcode = '59637', 'TRANSACTIONAL', 'MARKETING') AS communication_type,
    count(*) FILTER ({IS_STOP}) AS stop_count, count(*) AS message_count,
    min(modifieddatetime) FILTER ({IS_STOP}) AS first_stop_at, max(modifieddatetime) FILTER ({IS_STOP}) AS last_stop_at,
    max(modifieddatetime) AS last_message_at
FROM sms_messages WHERE modifieddatetime IS NOT NULL AND phone <> '' GROUP BY ALL HAVING stop_count > 0"""

HOURLY_STOP_COUNTS = f"""
SELECT date_trunc('hour', modifieddatetime) AS hour_start, shortcode, count(*) AS messages,
    count(*) FILTER ({IS_STOP}) AS stops, stops / messages AS stop_rate
FROM sms_messages WHERE modifieddatetime IS NOT NULL GROUP BY hour_start, shortcode"""

DISTINCT_MESSAGES = "SELECT DISTINCT * EXCLUDE (landed_at) FROM sms_messages"

LIVE_STEP_HEALTH = f"""
SELECT node_name, latest.status AS last_status, latest.logged_at AS last_run_at,
    max(runs.logged_at) FILTER (runs.status IN ('success', 'pass')) AS last_success_at, count(*) AS total_runs,
    count(*) FILTER (runs.status NOT IN ('success', 'pass')) AS issue_runs, avg(runs.execution_seconds) AS avg_seconds
FROM run_log runs JOIN ({LATEST_LOG_ENTRIES}) latest USING (node_name) GROUP BY ALL"""
