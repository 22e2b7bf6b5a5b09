"""Shared SQL fragments for the `*_sql` modules, which define a DuckDB reference query for each job.

The reference queries favor simplicity over scalability and share no code with the Spark
implementation. Tests compare each job's output against its reference query.
"""

STAGING_COLUMNS = """object_key, channel, communication_type, decision, consent_start_date, consent_end_date,
    consumer_group, source_identifier, source_system_id, etl_timestamp"""
BUSINESS_KEY = "object_key, channel, communication_type, source_system_id"
UPSERT_KEY = "source_system_id, source_identifier, channel, communication_type"
BUSINESS_KEY_NOT_NULL = " AND ".join(
    f"{name} IS NOT NULL" for name in BUSINESS_KEY.split(", ")
)
KEY_HASH = f"md5(concat_ws('|', {BUSINESS_KEY}))"

LATEST_CONSENT_FIRST = """consent_start_date DESC NULLS LAST, etl_timestamp DESC NULLS LAST,
    source_identifier DESC NULLS LAST, decision NULLS LAST, consumer_group NULLS LAST, consent_end_date NULLS LAST"""
LATEST_LOAD_FIRST = """etl_timestamp DESC NULLS LAST, consent_start_date DESC NULLS LAST, object_key NULLS LAST,
    decision NULLS LAST, consumer_group NULLS LAST, consent_end_date NULLS LAST"""
MESSAGE_ORDER = """modifieddatetime, actiondatetime NULLS LAST, subscriberid NULLS LAST, sharedkeyword NULLS LAST,
    shortcode NULLS LAST"""

NOW = "TIMESTAMP '2026-07-01'"


def extract_digits(expr: str) -> str:
    return f"regexp_replace({expr}, '[^0-9]', '', 'g')"


def is_blank(expr: str) -> str:
    return f"(coalesce(trim({expr}, ' '), '') = '')"


def upper_trim(expr: str) -> str:
    return f"upper(trim({expr}, ' '))"


def parse_timestamp(expr: str) -> str:
    trimmed = f"trim({expr}, ' ')"
    return rf"""(CASE
        WHEN {trimmed} LIKE '0000%' OR {trimmed} LIKE '%/0000' THEN NULL
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?')
            THEN try_cast({trimmed} AS TIMESTAMP)
        WHEN regexp_full_match({trimmed}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({trimmed}, '%m/%d/%Y')
    END)"""


def parse_load_tag(tag: str) -> str:
    return f"(CASE WHEN {tag} >= 10000000000000 THEN try_strptime(({tag}::VARCHAR)[:14], '%Y%m%d%H%M%S') END)"


def is_valid_email(address: str) -> str:
    return f"""(length({address}) > 5 AND len(string_split({address}, '@')) = 2
        AND NOT starts_with({address}, '@') AND NOT ends_with({address}, '@'))"""


def first_row_per_key(relation: str, key: str, order: str) -> str:
    return f"SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


IS_STOP = f"coalesce(outbound AND {upper_trim('sharedkeyword')} = 'STOP', false)"

# The load time and landing time of every row in the seven feeds.
FEED_LOADS = f"""
SELECT 'privacy_requests' AS table_name, 'ALL' AS feed, {parse_load_tag("etl_tag_upd")} AS loaded_at, landed_at
FROM privacy_requests
UNION ALL SELECT 'dnc_phones', 'ALL', {parse_load_tag("dnc_etl_tag_upd")}, landed_at FROM dnc_phones
UNION ALL SELECT 'external_leads', 'ALL', etl_insert_date, landed_at FROM external_leads
UNION ALL SELECT 'texting_permissions', 'ALL', lastmodifieddate, landed_at FROM texting_permissions
UNION ALL SELECT 'brand_profiles', feed, {parse_timestamp("load_date")}, landed_at FROM brand_profiles
UNION ALL SELECT 'loan_contacts', feed, last_update_date, landed_at FROM loan_contacts
UNION ALL SELECT 'sms_messages', 'ALL', modifieddatetime, landed_at FROM sms_messages
"""
