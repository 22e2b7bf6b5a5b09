"""DuckDB SQL equivalents of the audit jobs."""

from optledger.functions.duckdb_sql import (
    BUSINESS_KEY,
    LATEST_CONSENT_FIRST,
    STAGING_COLUMNS,
    UPSERT_KEY,
    BUSINESS_KEY_NOT_NULL,
    is_blank,
    extract_digits,
    first_row_per_key,
    upper_trim,
    parse_load_tag,
    parse_timestamp,
)
from optledger.normalize.jobs_sql import ALL_STAGING_ROWS, ROWS_SQL_BY_SOURCE
from optledger.plans.build_jobs_sql import TWO_RUN_STAGING_CTES, TWO_RUN_TARGET
from optledger.plans.table_jobs_sql import IS_SERVED

_KEY_PARTS = BUSINESS_KEY.split(", ")
_DIFF_COLUMN_EXPRS = ", ".join(
    f"if(n.{name} IS DISTINCT FROM l.{name}, '{name}', NULL)"
    for name in ("decision", "consent_start_date", "consent_end_date", "consumer_group")
)

RECONCILED_KEYS = f"""
WITH staged AS (SELECT *, true AS is_new FROM ({ALL_STAGING_ROWS})),
live AS (SELECT *, count(*) OVER (PARTITION BY {BUSINESS_KEY}) AS active_rows FROM legacy_consents WHERE active)
SELECT {", ".join(f"coalesce(n.{name}, l.{name}) AS {name}" for name in _KEY_PARTS)},
    CASE WHEN active_rows IS NULL THEN 'only_new' WHEN is_new IS NULL THEN 'only_legacy'
        WHEN coalesce({_DIFF_COLUMN_EXPRS}) IS NULL THEN 'same' ELSE 'differs' END AS status,
    if(status = 'differs', concat_ws(',', {_DIFF_COLUMN_EXPRS}), NULL) AS differing_columns,
    n.decision AS new_decision, l.decision AS legacy_decision, coalesce(active_rows, 0) AS legacy_active_rows
FROM ({first_row_per_key("staged", BUSINESS_KEY, LATEST_CONSENT_FIRST)}) n
FULL JOIN ({first_row_per_key("live", BUSINESS_KEY, LATEST_CONSENT_FIRST)}) l
    ON {" AND ".join(f"n.{name} IS NOT DISTINCT FROM l.{name}" for name in _KEY_PARTS)}"""

MISPLACED_MARKS = f"""
SELECT {BUSINESS_KEY}, if(marks = 0, 'none', if(marks > 1, 'several', 'outdated')) AS problem, marks AS active_rows,
    decision AS current_decision, coalesce(opt_ins > 0 AND decision = 'OPT-OUT', false) AS overrides_opt_out
FROM (
    SELECT *, count(*) FILTER (active) OVER of_key AS marks,
        count(*) FILTER (active AND decision = 'OPT-IN') OVER of_key AS opt_ins
    FROM legacy_consents WHERE {BUSINESS_KEY_NOT_NULL} WINDOW of_key AS (PARTITION BY {BUSINESS_KEY})
    QUALIFY row_number() OVER (of_key ORDER BY {LATEST_CONSENT_FIRST}, active DESC NULLS LAST) = 1)
WHERE marks <> 1 OR active IS NOT true"""

TIER_COUNTS = f"""
SELECT source_system_id, count(*) AS total_rows, count(*) FILTER (active) AS active_rows,
    count(*) FILTER ({IS_SERVED}) AS clean_rows
FROM legacy_consents GROUP BY source_system_id"""


def _validation_status_sql(
    table: str,
    load_time_expr: str,
    phone_columns: str,
    email_expr: str = "''",
    flags: str = "",
    extra_values_sql: str = "",
) -> str:
    invalid_flag_conditions = [
        f"{upper_trim(flag)} NOT IN ('', 'Y', 'N'{extra_values_sql})"
        for flag in flags.split()
    ]
    return f"""
SELECT '{table}' AS table_name,
    CASE WHEN {load_time_expr} IS NULL THEN 'bad_load_time'
        WHEN {is_blank(email_expr)} AND {extract_digits(f"concat({phone_columns})")} = '' THEN 'no_contact'
        WHEN {" OR ".join(["false", *invalid_flag_conditions])} THEN 'unknown_flag' ELSE 'ok' END AS verdict
FROM {table}"""


_VALIDATION_QUERIES = [
    _validation_status_sql(
        "privacy_requests",
        parse_load_tag("etl_tag_upd"),
        "area_code, phone_number",
        "email_address",
    ),
    _validation_status_sql(
        "dnc_phones", parse_load_tag("dnc_etl_tag_upd"), "phone_number"
    ),
    _validation_status_sql(
        "external_leads",
        "etl_insert_date",
        "home_phone, work_phone, cell_phone",
        "email",
        "phone_opt_in email_opt_in sms_opt_in",
        ", 'TRUE', 'FALSE'",
    ),
    _validation_status_sql(
        "texting_permissions", "lastmodifieddate", "tmphone_number__c"
    ),
    _validation_status_sql(
        "brand_profiles",
        parse_timestamp("load_date"),
        "h_phone, a_phone",
        "e_mail",
        "phone_opt_in email_opt_in marketing_opt_in",
        ", 'TRUE', 'FALSE'",
    ),
    _validation_status_sql(
        "loan_contacts",
        "last_update_date",
        "phone",
        flags="permission_to_call_ind permission_to_text_ind",
    ),
    _validation_status_sql("sms_messages", "modifieddatetime", "mobile"),
]

VERDICT_COUNTS = f"SELECT *, count(*) AS row_count FROM ({' UNION ALL '.join(_VALIDATION_QUERIES)}) GROUP BY ALL"


def _unpivot_sql(**columns_by_table: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {name}::VARCHAR AS cell,
            {"feed" if table == "brand_profiles" else "NULL"} AS feed FROM {table}"""
        for table, column_names in columns_by_table.items()
        for name in column_names.split()
    )


_FLAG_CELLS = _unpivot_sql(
    external_leads="phone_opt_in email_opt_in sms_opt_in",
    brand_profiles="phone_opt_in email_opt_in marketing_opt_in",
    loan_contacts="permission_to_call_ind permission_to_text_ind",
)

FLAG_VALUES = f"""
SELECT table_name, column_name, value, count(*) AS row_count,
    CASE WHEN value = '' THEN 'assumed' WHEN feed = 'TAP' AND column_name <> 'phone_opt_in' THEN 'ignored'
        WHEN table_name = 'loan_contacts' AND length(value) > 1 THEN 'dropped' WHEN value IN ('Y', 'TRUE') THEN 'OPT-IN'
        WHEN value IN ('N', 'FALSE') THEN 'OPT-OUT' ELSE 'dropped' END AS outcome
FROM (SELECT *, coalesce({upper_trim("cell")}, '') AS value FROM ({_FLAG_CELLS})) GROUP BY ALL"""

_TIMESTAMP_CELLS = _unpivot_sql(
    privacy_requests="misc3 load_date etl_tag_upd",
    dnc_phones="start_date expired_date dnc_etl_tag_upd",
    external_leads="source_timestamp",
    texting_permissions="tmopt_out_date__c tmreceived_date__c",
    brand_profiles="load_date",
)

UNREADABLE_TIMES = rf"""
SELECT table_name, column_name, regexp_replace(translate(cell, '012345678', '999999999'), '\pL+', 'a', 'g') AS pattern,
    count(*) AS row_count, min(cell) AS example
FROM ({_TIMESTAMP_CELLS}) WHERE NOT {is_blank("cell")}
    AND if(column_name LIKE '%tag_upd', {parse_load_tag("try_cast(cell AS BIGINT)")}, {parse_timestamp("cell")}) IS NULL
GROUP BY ALL"""

SHARED_UPSERT_KEYS = f"""
SELECT {UPSERT_KEY}, count(*) AS row_count, count(DISTINCT object_key) AS contact_count,
    count(DISTINCT decision) AS decision_count,
    count(DISTINCT struct_pack({STAGING_COLUMNS})) FILTER (etl_timestamp = latest) AS tied_rows
FROM (SELECT *, max(etl_timestamp) OVER (PARTITION BY {UPSERT_KEY}) AS latest FROM ({ALL_STAGING_ROWS}))
WHERE source_identifier IS NOT NULL GROUP BY {UPSERT_KEY} HAVING row_count > 1"""

MISSED_LATE_ROWS = f"""
WITH marked AS (
    SELECT *, landed_at >= '2026-04-01' AS later,
        max(etl_timestamp) FILTER (landed_at < '2026-04-01') OVER (PARTITION BY source_system_id) AS watermark
    FROM ({" UNION ALL ".join(ROWS_SQL_BY_SOURCE.values())}))
SELECT source_system_id, channel, watermark, count(*) FILTER (later) AS later_rows,
    count(*) FILTER (missed) AS missed_rows,
    count(*) FILTER (missed AND decision = 'OPT-OUT') AS missed_opt_outs,
    min(etl_timestamp) FILTER (missed) AS earliest_missed
FROM (SELECT *, later AND (watermark IS NULL OR etl_timestamp <= watermark) AS missed FROM marked)
GROUP BY ALL"""

STALE_CONSENTS = f"""{TWO_RUN_STAGING_CTES}
SELECT {STAGING_COLUMNS} FROM ({TWO_RUN_TARGET}) ANTI JOIN staging_2 USING ({BUSINESS_KEY}) WHERE active"""


def _lookup_profile_sql(name: str, input_sql: str, lookup_sql: str) -> str:
    return f"""
SELECT '{name}' AS lookup_name, count(*) AS input_rows, count(*) FILTER (wanted IS NULL) AS null_key_rows,
    count(wanted) FILTER (matches = 0) AS unmatched_rows, count(*) FILTER (matches = 1) AS single_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows, coalesce(sum(greatest(matches - 1, 0)), 0)::BIGINT AS extra_rows
FROM (
    SELECT wanted, (SELECT count(*) FROM ({lookup_sql}) o(offered) WHERE offered = wanted) AS matches
    FROM ({input_sql}) w(wanted))"""


_OFFERS = f"SELECT tmsource_id__c FROM texting_permissions WHERE {upper_trim('tmopt_in_for__c')} = 'OFFER TRANSACTION'"

LOOKUP_MATCHES = " UNION ALL ".join(
    [
        _lookup_profile_sql(
            "quote",
            _OFFERS,
            "SELECT offer_number FROM offer_dates WHERE feed = 'QUOTE'",
        ),
        _lookup_profile_sql(
            "tour", _OFFERS, "SELECT offer_number FROM offer_dates WHERE feed = 'TOUR'"
        ),
        _lookup_profile_sql(
            "segment",
            "SELECT ssk FROM brand_profiles",
            "SELECT source_id || segment_id FROM profile_segments",
        ),
    ]
)
