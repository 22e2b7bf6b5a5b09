"""DuckDB SQL equivalents of the data quality checks."""

from optledger.functions.duckdb_sql import (
    BUSINESS_KEY,
    STAGING_COLUMNS,
    is_blank,
    is_valid_email,
)
from optledger.plans.table_jobs_sql import SERVED_ROWS

_ALLOWED_VALUES = {
    "channel": ("PHONE", "SMS", "EMAIL", "MEDIA"),
    "communication_type": ("MARKETING", "TRANSACTIONAL", "ALL"),
    "decision": ("OPT-IN", "OPT-OUT"),
}
_REQUIRED_COLUMNS = [
    "object_key",
    "channel",
    "communication_type",
    "source_identifier",
    "source_system_id",
    "etl_timestamp",
]
_WARNING_CHECKS = (
    "not_null_source_identifier",
    "phone_key_format",
    "source_coverage",
    "group_present",
    "end_before_start",
    "view_duplicates",
)

_IS_MALFORMED_PHONE = (
    "channel IN ('PHONE', 'SMS') AND NOT regexp_full_match(object_key, '[0-9]{10,11}')"
)
_IS_UNREGISTERED = """source_system_id IS NOT NULL
    AND source_system_id NOT IN (SELECT source_system_id FROM source_registry)"""
_IS_MISSING_GROUP = f"active AND {is_blank('consumer_group')}"


def _severity(label: str) -> str:
    return "'warn'" if label in _WARNING_CHECKS else "'error'"


MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {_severity(f"not_null_{name}")} AS severity, *
    FROM legacy_consents WHERE {name} IS NULL"""
    for name in [*_REQUIRED_COLUMNS, "decision", "active"]
)

INVALID_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS bad_value, count(*) AS row_count
    FROM legacy_consents WHERE {name} NOT IN {values} GROUP BY {name}"""
    for name, values in _ALLOWED_VALUES.items()
)

UNREGISTERED_ROWS = f"SELECT * FROM legacy_consents WHERE {_IS_UNREGISTERED}"

DUPLICATE_ACTIVE_KEYS = f"""
SELECT {BUSINESS_KEY}, count(*) AS active_rows FROM legacy_consents WHERE active GROUP BY ALL HAVING active_rows > 1"""

MALFORMED_SERVED_CONTACTS = f"""
SELECT * FROM ({SERVED_ROWS}) WHERE ({_IS_MALFORMED_PHONE}) OR (channel = 'EMAIL' AND NOT {is_valid_email("object_key")})"""

SERVED_ENDS_BEFORE_START = (
    f"SELECT * FROM ({SERVED_ROWS}) WHERE consent_end_date < consent_start_date"
)

SERVED_DUPLICATES = f"""
SELECT object_key, channel, source_description, consent_start_date, count(*) AS row_count
FROM ({SERVED_ROWS}) GROUP BY ALL HAVING row_count > 1"""

SOURCES_WITHOUT_ROWS = """
SELECT source_system_id, source_description FROM source_registry ANTI JOIN legacy_consents USING (source_system_id)
WHERE is_active"""

ACTIVE_WITHOUT_GROUP = f"""
SELECT source_system_id, object_key, channel, communication_type FROM legacy_consents WHERE {_IS_MISSING_GROUP}"""

MALFORMED_PHONES = f"""
SELECT source_system_id, channel, communication_type, object_key, length(object_key)::INTEGER AS key_length
FROM legacy_consents WHERE {_IS_MALFORMED_PHONE}"""

# Violation predicate for each target check, evaluated against `TARGET_WITH_ACTIVE_COUNTS`.
TARGET_VIOLATION_CONDITIONS = {
    **{
        f"not_null_{name}": f"{name} IS NULL" for name in [*_REQUIRED_COLUMNS, "active"]
    },
    **{
        f"accepted_values_{name}": f"{name} NOT IN {_ALLOWED_VALUES[name]}"
        for name in ("channel", "communication_type")
    },
    "source_registered": _IS_UNREGISTERED,
    "one_active_per_key": "active AND active_rows > 1",
    "group_present": _IS_MISSING_GROUP,
}
TARGET_WITH_ACTIVE_COUNTS = f"""
(SELECT *, count(*) FILTER (active) OVER (PARTITION BY {BUSINESS_KEY}) AS active_rows FROM legacy_consents)"""

TARGET_FAILURES = " UNION ALL ".join(
    f"""SELECT '{label}' AS check_name, {_severity(label)} AS severity, {STAGING_COLUMNS}, active
    FROM {TARGET_WITH_ACTIVE_COUNTS} WHERE {condition}"""
    for label, condition in TARGET_VIOLATION_CONDITIONS.items()
)


def _build_check_queries(
    layer: str,
    relation: str,
    required_columns: list[str],
    enum_columns: list[str],
    **custom_queries: str,
) -> list[str]:
    checks = [
        *(
            ("not_null", name, f"SELECT 1 FROM {relation} WHERE {name} IS NULL")
            for name in required_columns
        ),
        *(
            (
                "accepted_values",
                name,
                f"SELECT 1 FROM {relation} WHERE {name} NOT IN {_ALLOWED_VALUES[name]}",
            )
            for name in enum_columns
        ),
        *((check, "", query) for check, query in custom_queries.items()),
    ]
    return [
        f"""SELECT '{layer}' AS layer, '{check}' AS check_name, nullif('{column}', '') AS column_name,
            {_severity(f"{check}_{column}" if column else check)} AS severity, count(*) AS failing_rows
        FROM ({query})"""
        for check, column, query in checks
    ]


_CHECK_COUNT_QUERIES = [
    *_build_check_queries(
        "staging",
        "legacy_consents",
        [*_REQUIRED_COLUMNS, "decision"],
        list(_ALLOWED_VALUES),
        phone_key_format=MALFORMED_PHONES,
    ),
    *_build_check_queries(
        "target",
        "legacy_consents",
        [*_REQUIRED_COLUMNS, "active"],
        ["channel", "communication_type"],
        source_registered=UNREGISTERED_ROWS,
        one_active_per_key=DUPLICATE_ACTIVE_KEYS,
        source_coverage=SOURCES_WITHOUT_ROWS,
        group_present=ACTIVE_WITHOUT_GROUP,
    ),
    *_build_check_queries(
        "view",
        f"({SERVED_ROWS})",
        ["object_key", "decision", "consent_end_date"],
        ["channel", "decision"],
        invalid_contact_keys=MALFORMED_SERVED_CONTACTS,
        end_before_start=SERVED_ENDS_BEFORE_START,
        view_duplicates=SERVED_DUPLICATES,
    ),
]

CHECK_RESULTS = f"""
SELECT *, if(failing_rows = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
FROM ({" UNION ALL ".join(_CHECK_COUNT_QUERIES)})"""
