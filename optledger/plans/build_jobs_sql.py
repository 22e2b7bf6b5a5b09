"""DuckDB SQL equivalents of the build simulation jobs."""

from collections.abc import Iterable, Mapping

from optledger.functions.duckdb_sql import BUSINESS_KEY, STAGING_COLUMNS, is_blank
from optledger.normalize.jobs_sql import (
    ALL_STAGING_ROWS,
    DO_NOT_CALL_OPT_OUTS,
    ROWS_SQL_BY_SOURCE,
    LEAD_CONSENTS,
    stop_rows_sql,
)
from optledger.plans.table_jobs_sql import (
    NEXT_MIDNIGHT,
    current_rows_sql,
    upsert_sql,
    replay_history_sql,
    snapshot_history_sql,
    target_sql,
    versions_sql,
    serving_view_sql,
)

ALL_SOURCES = range(1, 8)


def extract_sql(
    previous_run: int | None,
    source_ids: Iterable[int] = ALL_SOURCES,
    landed_before: str | None = None,
    reload: Mapping[int, str] | None = None,
    sql_by_source: Mapping[int, str] = ROWS_SQL_BY_SOURCE,
) -> str:
    """Build the query for a run's extract, using the watermarks in the staging table of `previous_run`, if any."""
    landed_filter = f"landed_at < '{landed_before}'" if landed_before else "true"
    queries = []
    for source_id in source_ids:
        watermark = f"(SELECT max(etl_timestamp) FROM staging_{previous_run} WHERE source_system_id = {source_id})"
        lower_bound = (
            f"TIMESTAMP '{reload[source_id]}'"
            if source_id in (reload or {})
            else watermark
        )
        if source_id == 7:
            queries.append(
                stop_rows_sql(
                    landed_filter,
                    f"modifieddatetime > {lower_bound}" if previous_run else "true",
                )
            )
        else:
            incremental_filter = (
                f"etl_timestamp > {lower_bound}" if previous_run else "true"
            )
            queries.append(
                f"SELECT * FROM ({sql_by_source[source_id]}) WHERE {landed_filter} AND {incremental_filter}"
            )
    return f"SELECT {STAGING_COLUMNS} FROM ({' UNION ALL '.join(queries)})"


def staging_ctes_sql(initial_extract: str, *incremental_extracts: str) -> str:
    """Build a `WITH` clause with a CTE for the staging table after each load: `staging_1`, `staging_2` and so on."""
    ctes = [f"staging_1 AS MATERIALIZED ({initial_extract})"]
    for run_number, extract in enumerate(incremental_extracts, start=2):
        ctes.append(f"pull_{run_number} AS MATERIALIZED ({extract})")
        ctes.append(
            f"staging_{run_number} AS MATERIALIZED ({upsert_sql(f'staging_{run_number - 1}', f'pull_{run_number}')})"
        )
    return "WITH " + ",\n".join(ctes)


INITIAL_EXTRACT = extract_sql(None, landed_before="2026-04-01")
TWO_RUN_STAGING_CTES = staging_ctes_sql(INITIAL_EXTRACT, extract_sql(1))
TWO_RUN_HISTORY = snapshot_history_sql(
    {"2026-04-01": "staging_1", "2026-07-01": "staging_2"}
)
TWO_RUN_TARGET = target_sql(TWO_RUN_HISTORY)

INCREMENTAL_STAGING = f"{TWO_RUN_STAGING_CTES} SELECT * FROM staging_2"

FIRST_BUILD_VIEW = f"""{staging_ctes_sql(ALL_STAGING_ROWS)}
{serving_view_sql(f"({target_sql(snapshot_history_sql({'2026-07-01': 'staging_1'}))})")}
AND NOT EXISTS (SELECT 1 FROM staging_1 ANTI JOIN source_registry USING (source_system_id))"""

INCREMENTAL_TARGET = f"{TWO_RUN_STAGING_CTES} {TWO_RUN_TARGET}"

DAILY_BUILD_TARGET = (
    f"{staging_ctes_sql(INITIAL_EXTRACT, extract_sql(1, [2, 6]))} {TWO_RUN_TARGET}"
)

HOURLY_BUILD_HISTORY = f"""{staging_ctes_sql(INITIAL_EXTRACT, extract_sql(1, [3, 4, 7], "2026-06-30 23:00:00"), extract_sql(2, [3, 4, 7]))}
{snapshot_history_sql({"2026-04-01": "staging_1", "2026-06-30 23:00:00": "staging_2", "2026-07-01": "staging_3"})}"""

RELOADED_STAGING = f"""{staging_ctes_sql(INITIAL_EXTRACT, extract_sql(1, reload={1: "2026-01-01", 4: "2026-01-01"}))}
SELECT * FROM staging_2"""

RELOADED_TARGET = f"""{staging_ctes_sql(INITIAL_EXTRACT, extract_sql(1, reload={1: "2026-01-01", 5: "2025-06-01"}))}
{TWO_RUN_TARGET}"""

BACKFILLED_HISTORY = f"""
{staging_ctes_sql(extract_sql(None, [2], "2026-04-01"), extract_sql(1, [2]), extract_sql(2, [2], reload={2: "2026-01-01"}))}
{snapshot_history_sql({"2026-04-01": "staging_1", "2026-07-01": "staging_2", "2026-07-01 01:00:00": "staging_3"})}"""

REFRESHED_TARGET = f"{staging_ctes_sql(INITIAL_EXTRACT)}, staging_2 AS ({ALL_STAGING_ROWS}) {TWO_RUN_TARGET}"

HISTORY_AFTER_PURGE = f"""{staging_ctes_sql(extract_sql(None, [2], "2026-04-01"), extract_sql(1, [2]))}
{snapshot_history_sql({"2026-04-01": "staging_1", "2026-07-01": "staging_2", "2026-07-01 01:00:00": f"({extract_sql(None, [1])})"})}"""

ONBOARDING_PROGRESS = f"""
SELECT unnest([1, 2, 3]) AS run_number, 2::BIGINT AS source_system_id, count(*) AS staged_rows,
    max(etl_timestamp) AS watermark
FROM ({DO_NOT_CALL_OPT_OUTS})
UNION ALL SELECT unnest([1, 2]), 3, 0, NULL
UNION ALL SELECT 3, 3, count(*), max(etl_timestamp) FROM ({LEAD_CONSENTS}) WHERE etl_timestamp > '1970-01-01'"""

TARGET_WITH_ORIGIN = f"""{TWO_RUN_STAGING_CTES}
SELECT {STAGING_COLUMNS}, valid_to IS NULL AS active, if(valid_from = '2026-07-01', data_origin, NULL) AS data_origin
FROM ({TWO_RUN_HISTORY}) LEFT JOIN source_registry USING (source_system_id)"""

_VIEW_COLUMNS = """object_key channel communication_type decision consent_start_date consent_end_date consumer_group
    source_identifier source_system_id source_description source_database source_schema source_table source_is_active
    source_last_update etl_timestamp active""".split()

# Assumes all sources are registered, so that neither build is blocked by a failed check.
CHANGES_WITHOUT_PROFILES = f"""{TWO_RUN_STAGING_CTES},
o AS ({serving_view_sql(f"({target_sql(snapshot_history_sql({'2026-04-01': 'staging_1'}))})", far_off="2036-04-01")}),
n AS ({serving_view_sql(f"({TWO_RUN_TARGET})")} AND source_system_id <> 5)
SELECT if(o.active IS NULL, 'added', if(n.active IS NULL, 'removed', 'changed')) AS change_type,
    if(o.active AND n.active, concat_ws(',',
        {", ".join(f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)" for name in _VIEW_COLUMNS)}
    ), NULL) AS changed_columns,
    {", ".join(f"if(n.active, n.{name}, o.{name}) AS {name}" for name in _VIEW_COLUMNS)}
FROM o FULL JOIN n USING ({BUSINESS_KEY}) WHERE changed_columns IS DISTINCT FROM ''"""

_IS_MIGRATABLE = f"""etl_timestamp < '2026-07-01' AND source_system_id IN (SELECT source_system_id FROM source_registry)
    AND (channel IN ('EMAIL', 'MEDIA') OR channel IN ('PHONE', 'SMS') AND regexp_full_match(object_key, '[0-9]*'))
    AND communication_type IN ('MARKETING', 'TRANSACTIONAL', 'ALL')
    AND (decision IN ('OPT-IN', 'OPT-OUT') OR {is_blank("decision")})"""

HISTORY_AFTER_CUTOVER = staging_ctes_sql(ALL_STAGING_ROWS) + versions_sql(
    f"""SELECT * EXCLUDE (valid_to) FROM ({replay_history_sql(NEXT_MIDNIGHT, _IS_MIGRATABLE)})
    UNION ALL SELECT *, TIMESTAMP '2026-07-01 01:00:00' FROM ({current_rows_sql("staging_1")})"""
)
