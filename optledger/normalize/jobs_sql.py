"""DuckDB SQL equivalents of the feed normalization jobs."""

from optledger.functions.duckdb_sql import (
    IS_STOP,
    MESSAGE_ORDER,
    STAGING_COLUMNS,
    is_blank,
    extract_digits,
    upper_trim,
    parse_load_tag,
    parse_timestamp,
)


def _decision_sql(flag: str, valid_values: str = "'Y', 'TRUE', 'N', 'FALSE'") -> str:
    return f"""CASE WHEN {is_blank(flag)} THEN if(channel = 'EMAIL', 'OPT-IN', 'OPT-OUT')
        WHEN {upper_trim(flag)} IN ({valid_values}) THEN if({upper_trim(flag)}[1] IN ('Y', 'T'), 'OPT-IN', 'OPT-OUT') END"""


def _rows(source: int, relation: str, channels: list[str], **columns: str) -> str:
    """Build a query for staging rows plus `landed_at`. Column expressions may reference `channel`."""
    defaults = {
        "channel": "channel",
        "communication_type": "'MARKETING'",
        "consent_end_date": "NULL::TIMESTAMP",
    }
    column_exprs = {**defaults, **columns, "source_system_id": f"{source}::BIGINT"}
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())
    return f"""
SELECT {STAGING_COLUMNS}, landed_at
FROM (SELECT {select_list}, landed_at FROM (SELECT *, unnest({channels}) AS channel FROM {relation}))
WHERE NOT {is_blank("object_key")} AND decision IS NOT NULL AND etl_timestamp IS NOT NULL"""


_PRIVACY_ROWS = _rows(
    1,
    "privacy_requests WHERE upper(misc2) IN ('OPT-OUT', 'DELETE')",
    ["MEDIA", "PHONE"],
    object_key=f"if(channel = 'MEDIA', email_address, {extract_digits('concat(area_code, phone_number)')})",
    decision="'OPT-OUT'",
    consent_start_date=f"coalesce({parse_timestamp('misc3')}, {parse_timestamp('load_date')}, {parse_load_tag('etl_tag_upd')})",
    consumer_group="'CCPA'",
    source_identifier="misc1",
    etl_timestamp=parse_load_tag("etl_tag_upd"),
)

_DO_NOT_CALL_ROWS = _rows(
    2,
    "dnc_phones",
    ["PHONE"],
    object_key=extract_digits("phone_number"),
    decision="'OPT-OUT'",
    consent_start_date=parse_timestamp("start_date"),
    consent_end_date=parse_timestamp("expired_date"),
    consumer_group="'DNC_' || dnc_list",
    source_identifier="dnc_phone_id",
    etl_timestamp=parse_load_tag("dnc_etl_tag_upd"),
)

_LEAD_ROWS = _rows(
    3,
    "external_leads",
    ["EMAIL", "SMS", "PHONE"],
    object_key=f"""CASE WHEN channel = 'EMAIL' THEN email WHEN channel = 'SMS' THEN {extract_digits("cell_phone")}
        WHEN NOT {is_blank("coalesce(cell_phone, work_phone, home_phone)")}
        THEN {extract_digits("coalesce(home_phone, work_phone)")} END""",
    decision=_decision_sql(
        "CASE channel WHEN 'EMAIL' THEN email_opt_in WHEN 'SMS' THEN sms_opt_in ELSE phone_opt_in END"
    ),
    consent_start_date=f"coalesce({parse_timestamp('source_timestamp')}, etl_insert_date)",
    consumer_group="source",
    source_identifier="external_lead_id",
    etl_timestamp="etl_insert_date",
)

_PERMISSIONS = f"""(
    SELECT *, {upper_trim("tmopt_in_for__c")} AS purpose,
        coalesce(regexp_matches(upper(tmsource__c), '(?s)OPT.*OUT'), false) AS withdrawn,
        coalesce({upper_trim("tm_opt_in_text_message__c")} = 'TRUE', false) AS agreed,
        coalesce(purpose = 'FULL TCPA' AND {upper_trim("tmsource__c")} = 'JOURNEY OFFERS', false) AS promotional,
        if(withdrawn, {parse_timestamp("tmopt_out_date__c")},
            coalesce({parse_timestamp("tmreceived_date__c")}, lastmodifieddate)) AS given_at
    FROM texting_permissions) p"""
_PERMISSION_COLUMNS = {
    "object_key": extract_digits("tmphone_number__c"),
    "consumer_group": "coalesce(tmsource__c, 'JOURNEY')",
    "source_identifier": "id",
    "etl_timestamp": "lastmodifieddate",
}

_STANDING_ROWS = _rows(
    4,
    f"{_PERMISSIONS} WHERE purpose <> 'OFFER TRANSACTION' AND given_at IS NOT NULL",
    ["SMS", "PHONE"],
    communication_type="if(promotional, 'MARKETING', if(purpose = 'FULL TCPA', 'ALL', 'TRANSACTIONAL'))",
    decision="""CASE WHEN if(channel = 'SMS', withdrawn OR agreed, promotional)
        THEN if(agreed AND NOT withdrawn, 'OPT-IN', 'OPT-OUT') END""",
    consent_start_date="given_at",
    **_PERMISSION_COLUMNS,
)

_EXPIRY = parse_timestamp("coalesce(tour_end, quote_end)")
_OFFER_BOUND_ROWS = _rows(
    4,
    f"""{_PERMISSIONS}
    LEFT JOIN (SELECT offer_number AS quoted, end_time AS quote_end FROM offer_dates WHERE feed = 'QUOTE')
        ON quoted = tmsource_id__c
    LEFT JOIN (SELECT offer_number AS toured, end_time AS tour_end FROM offer_dates WHERE feed = 'TOUR')
        ON toured = tmsource_id__c
    WHERE purpose = 'OFFER TRANSACTION' AND agreed AND {_EXPIRY} IS NOT NULL""",
    ["SMS"],
    decision="'OPT-IN'",
    consent_start_date=_EXPIRY,
    consent_end_date=_EXPIRY,
    **_PERMISSION_COLUMNS,
)

_LOAN_ROWS = _rows(
    6,
    "loan_contacts",
    ["PHONE", "SMS"],
    object_key="if(phone % 1 = 0, abs(phone)::HUGEINT::VARCHAR, replace(abs(phone)::VARCHAR, '.', ''))",
    communication_type="'TRANSACTIONAL'",
    decision=_decision_sql(
        "if(channel = 'SMS', permission_to_text_ind, permission_to_call_ind)",
        "'Y', 'N'",
    ),
    consent_start_date="last_update_date",
    consumer_group="'OFSLL ' || feed",
    source_identifier="record_id",
    etl_timestamp="last_update_date",
)


def profile_rows_sql(
    condition: str = "true", join_condition: str = "ssk = source_id || segment_id"
) -> str:
    """Build the source 5 staging query for profiles matching `condition`."""
    return _rows(
        5,
        f"brand_profiles LEFT JOIN profile_segments ON {join_condition} WHERE {condition}",
        ["EMAIL", "PHONE", "SMS"],
        object_key=f"if(channel = 'EMAIL', e_mail, {extract_digits('coalesce(h_phone, a_phone)')})",
        decision=_decision_sql(
            """CASE WHEN channel = 'PHONE' THEN phone_opt_in WHEN feed = 'TAP' THEN NULL
            WHEN channel = 'SMS' THEN marketing_opt_in ELSE email_opt_in END"""
        ),
        consent_start_date=parse_timestamp("load_date"),
        consumer_group="coalesce(segment_description, 'HELLO_PROFILES')",
        source_identifier="profile_id",
        etl_timestamp=parse_timestamp("load_date"),
    )


def stop_rows_sql(condition: str = "true", stop_condition: str = "true") -> str:
    """Build the source 7 staging query for messages matching `condition`.

    Only phones with a STOP message that also matches `stop_condition` are included.
    """
    return _rows(
        7,
        f"""(SELECT *, lag(sharedkeyword) OVER (PARTITION BY phone ORDER BY {MESSAGE_ORDER}) AS campaign
        FROM (SELECT *, {extract_digits("mobile")} AS phone, {IS_STOP} AND {stop_condition} AS counts FROM sms_messages)
        WHERE modifieddatetime IS NOT NULL AND {condition}
        QUALIFY bool_or(counts) OVER (PARTITION BY phone))""",
        ["PHONE"],
        object_key="phone",
        communication_type="if(shortcode = '59637', 'TRANSACTIONAL', 'MARKETING')",
        decision="'OPT-OUT'",
        consent_start_date="actiondatetime",
        consumer_group="if(shortcode = '59595', campaign, if(shortcode = '59637', 'OFSLL', 'UNKNOWN SHORTCODE'))",
        source_identifier="subscriberid",
        etl_timestamp="modifieddatetime",
    )


# Queries keyed by source ID. Each returns the ten staging columns followed by `landed_at`.
ROWS_SQL_BY_SOURCE = {
    1: _PRIVACY_ROWS,
    2: _DO_NOT_CALL_ROWS,
    3: _LEAD_ROWS,
    4: f"{_STANDING_ROWS} UNION ALL {_OFFER_BOUND_ROWS}",
    5: profile_rows_sql(),
    6: _LOAN_ROWS,
}


def _staging_union_sql(*queries: str) -> str:
    return f"SELECT {STAGING_COLUMNS} FROM ({' UNION ALL '.join(queries)})"


PRIVACY_OPT_OUTS = _staging_union_sql(_PRIVACY_ROWS)
DO_NOT_CALL_OPT_OUTS = _staging_union_sql(_DO_NOT_CALL_ROWS)
LEAD_CONSENTS = _staging_union_sql(_LEAD_ROWS)
STANDING_TEXTING_CONSENTS = _staging_union_sql(_STANDING_ROWS)
OFFER_BOUND_CONSENTS = _staging_union_sql(_OFFER_BOUND_ROWS)
PROFILE_CONSENTS = _staging_union_sql(profile_rows_sql())
LOAN_CONSENTS = _staging_union_sql(_LOAN_ROWS)
STOP_OPT_OUTS = _staging_union_sql(stop_rows_sql())
ALL_STAGING_ROWS = _staging_union_sql(*ROWS_SQL_BY_SOURCE.values(), stop_rows_sql())
