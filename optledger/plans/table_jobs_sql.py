"""DuckDB SQL equivalents of the single-layer jobs."""

from optledger.functions.duckdb_sql import (
    BUSINESS_KEY,
    KEY_HASH,
    LATEST_CONSENT_FIRST,
    LATEST_LOAD_FIRST,
    STAGING_COLUMNS,
    UPSERT_KEY,
    BUSINESS_KEY_NOT_NULL,
    is_blank,
    first_row_per_key,
    is_valid_email,
)

_TRACKED_COLUMNS_STRUCT = (
    "struct_pack(decision, consent_start_date, consent_end_date, consumer_group)"
)

IS_SERVED = f"""active AND channel IS NOT NULL
    AND (channel NOT IN ('PHONE', 'SMS') OR length(object_key) IN (10, 11))
    AND (channel <> 'EMAIL' OR {is_valid_email("object_key")})"""


def upsert_sql(stored: str, batch: str) -> str:
    """Build a query for the result of upserting the `batch` relation into `stored`."""
    matched = f"(SELECT * FROM {batch} b SEMI JOIN {stored} s USING ({UPSERT_KEY}))"
    return f"""
SELECT {STAGING_COLUMNS} FROM {stored} s ANTI JOIN {batch} b USING ({UPSERT_KEY})
UNION ALL SELECT {STAGING_COLUMNS} FROM {batch} b ANTI JOIN {stored} s USING ({UPSERT_KEY})
UNION ALL SELECT {STAGING_COLUMNS} FROM ({first_row_per_key(matched, UPSERT_KEY, LATEST_LOAD_FIRST)})"""


def current_rows_sql(staging: str) -> str:
    ranked = first_row_per_key(
        f"{staging} WHERE {BUSINESS_KEY_NOT_NULL}", BUSINESS_KEY, LATEST_CONSENT_FIRST
    )
    return f"SELECT {STAGING_COLUMNS}, {KEY_HASH} AS business_key FROM ({ranked})"


def versions_sql(snapshots: str) -> str:
    """Build an SCD Type 2 query from per-key snapshots at each `valid_from`, dropping unchanged rows."""
    key_window = f"OVER (PARTITION BY {BUSINESS_KEY} ORDER BY valid_from)"
    return f"""
SELECT {STAGING_COLUMNS}, {KEY_HASH} AS business_key, valid_from, lead(valid_from) {key_window} AS valid_to
FROM (SELECT * FROM ({snapshots}) QUALIFY lag({_TRACKED_COLUMNS_STRUCT}) {key_window} IS DISTINCT FROM {_TRACKED_COLUMNS_STRUCT})"""


def snapshot_history_sql(staging_by_time: dict[str, str]) -> str:
    """Build a history query from a mapping of run times to staging relations."""
    snapshots = (
        f"SELECT *, TIMESTAMP '{run_time}' AS valid_from FROM ({current_rows_sql(staging)})"
        for run_time, staging in staging_by_time.items()
    )
    return versions_sql(" UNION ALL ".join(snapshots))


def replay_history_sql(seen_at: str, row_filter: str = "true") -> str:
    """Build a history query that replays the legacy table at each `seen_at` time, ranking all rows loaded by then."""
    legacy_rows = f"""(SELECT *, {seen_at} AS seen_at FROM legacy_consents
        WHERE etl_timestamp IS NOT NULL AND {BUSINESS_KEY_NOT_NULL} AND {row_filter})"""
    cumulative_rows = f"""(SELECT DISTINCT {BUSINESS_KEY}, seen_at AS valid_from FROM {legacy_rows}) runs
        JOIN {legacy_rows} loaded USING ({BUSINESS_KEY}) WHERE seen_at <= valid_from"""
    return versions_sql(
        first_row_per_key(
            cumulative_rows, f"{BUSINESS_KEY}, valid_from", LATEST_CONSENT_FIRST
        )
    )


def target_sql(history: str) -> str:
    return f"SELECT {STAGING_COLUMNS}, valid_to IS NULL AS active FROM ({history})"


def serving_view_sql(target: str, far_off: str = "2036-07-01") -> str:
    return f"""
SELECT object_key, channel, communication_type,
    if({is_blank("decision")}, coalesce(fallback, decision), decision) AS decision,
    consent_start_date,
    if(consent_end_date < '{far_off}', consent_end_date, TIMESTAMP '9999-12-31') AS consent_end_date,
    consumer_group, source_identifier, source_system_id, source_description, source_database, source_schema,
    source_table, is_active AS source_is_active, last_etl_update AS source_last_update, etl_timestamp, active
FROM {target} t
LEFT JOIN source_registry USING (source_system_id)
LEFT JOIN (VALUES ('EMAIL', 'OPT-IN'), ('MEDIA', 'OPT-IN'), ('PHONE', 'OPT-OUT'), ('SMS', 'OPT-OUT'))
    d(channel, fallback) USING (channel)
WHERE {IS_SERVED}"""


RELOAD_BOUNDS = """
WITH bounds AS (
    SELECT setting, source_system_id,
        (SELECT max(etl_timestamp) FROM legacy_consents l WHERE l.source_system_id = r.source_system_id) AS watermark,
        CASE WHEN setting = 'all' OR (setting <> 'normal' AND source_system_id = 1)
                OR (setting = 'list' AND source_system_id = 4) THEN TIMESTAMP '2026-01-01'
            WHEN setting = 'map' AND source_system_id = 5 THEN TIMESTAMP '2025-06-01' END AS reload_date
    FROM (SELECT source_system_id, unnest(['normal', 'one', 'list', 'all', 'map']) AS setting FROM source_registry) r)
SELECT setting, source_system_id, watermark, reload_date IS NOT NULL AS reloaded,
    coalesce(reload_date, watermark) AS lower_bound,
    (SELECT count(*) FROM legacy_consents l WHERE l.source_system_id = bounds.source_system_id
        AND etl_timestamp > coalesce(reload_date, watermark)) AS rows_above
FROM bounds"""

MERGED_RELOAD = upsert_sql(
    "(SELECT * FROM legacy_consents WHERE etl_timestamp IS NULL OR etl_timestamp < '2026-04-01')",
    "(SELECT * FROM legacy_consents WHERE etl_timestamp > '2026-01-01')",
)

CURRENT_ROWS = current_rows_sql("legacy_consents")

QUARTERLY_HISTORY = snapshot_history_sql(
    {
        "2026-01-01": "(SELECT * FROM legacy_consents WHERE etl_timestamp < '2026-01-01')",
        "2026-04-01": "(SELECT * FROM legacy_consents WHERE etl_timestamp < '2026-04-01')",
        "2026-07-01": "legacy_consents",
    }
)

LATEST_CHANGES = f"""
WITH history AS MATERIALIZED ({QUARTERLY_HISTORY}),
opened AS (SELECT * FROM history QUALIFY valid_from = max(valid_from) OVER ())
SELECT {BUSINESS_KEY}, opened.valid_from AS changed_at, if(closed.valid_to IS NULL, 'new', 'changed') AS change_type,
    closed.decision AS old_decision, opened.decision AS new_decision
FROM opened
LEFT JOIN (SELECT * FROM history WHERE valid_to IN (SELECT valid_from FROM opened)) closed USING ({BUSINESS_KEY})"""

QUARTERLY_TARGET = target_sql(QUARTERLY_HISTORY)
NEXT_MIDNIGHT = "(etl_timestamp::DATE + 1)::TIMESTAMP"
DAILY_HISTORY = replay_history_sql(NEXT_MIDNIGHT)
SERVED_ROWS = serving_view_sql("legacy_consents")

_VALID_AT_QUARTER_START = (
    "valid_from <= '2026-04-01' AND coalesce(valid_to > '2026-04-01', true)"
)
SERVED_AT_QUARTER_START = serving_view_sql(
    f"(SELECT *, {_VALID_AT_QUARTER_START} AS active FROM ({DAILY_HISTORY}))",
    far_off="2036-04-01",
)
