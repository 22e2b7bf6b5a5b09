"""DuckDB reference queries for the compliance reports."""

from optledger.functions.duckdb_sql import (
    BUSINESS_KEY,
    IS_STOP,
    MESSAGE_ORDER,
    NOW,
    BUSINESS_KEY_NOT_NULL,
    is_blank,
    extract_digits,
    first_row_per_key,
    upper_trim,
    is_valid_email,
    parse_timestamp,
)
from optledger.plans.table_jobs_sql import DAILY_HISTORY, SERVED_ROWS, serving_view_sql

_HAS_DECISION = "decision IN ('OPT-IN', 'OPT-OUT')"
_HAS_STARTED = f"coalesce(consent_start_date <= {NOW}, true)"
_IS_WITHDRAWAL = "upper(misc2) IN ('OPT-OUT', 'DELETE')"
_OUTBOUND_MESSAGES = f"""(SELECT *, {extract_digits("mobile")} AS phone, actiondatetime AS sent_at, {upper_trim("sharedkeyword")} AS keyword
    FROM sms_messages WHERE outbound AND actiondatetime IS NOT NULL AND phone <> '')"""

SEND_LIST = f"""
WITH in_force AS (
    SELECT * FROM ({SERVED_ROWS})
    WHERE object_key IS NOT NULL AND communication_type IN ('MARKETING', 'ALL')
        AND {_HAS_STARTED} AND consent_end_date > {NOW})
SELECT object_key, channel, count(DISTINCT source_system_id) AS source_count, max(consent_start_date) AS latest_opt_in,
    max(consent_end_date) AS valid_until
FROM in_force ANTI JOIN (SELECT * FROM in_force WHERE decision = 'OPT-OUT') USING (object_key, channel)
WHERE decision = 'OPT-IN' GROUP BY ALL"""

# One row per version per day it was current. The day replaces `etl_timestamp` to pass through the serving view.
_DAILY_VERSIONS = f"""(
    SELECT true AS active, * REPLACE (
        unnest(range(valid_from, least(valid_to, {NOW} + INTERVAL 1 DAY), INTERVAL 1 DAY)) AS etl_timestamp)
    FROM ({DAILY_HISTORY}))"""

AUDIENCE_TREND = f"""
WITH listed AS (
    SELECT object_key, channel, etl_timestamp::DATE AS audience_day FROM ({serving_view_sql(_DAILY_VERSIONS)})
    WHERE object_key IS NOT NULL AND communication_type IN ('MARKETING', 'ALL') AND {_HAS_DECISION}
        AND coalesce(consent_start_date <= etl_timestamp, true) AND consent_end_date > etl_timestamp
    GROUP BY ALL HAVING bool_and(decision = 'OPT-IN')),
day_after AS (SELECT * REPLACE (audience_day + 1 AS audience_day) FROM listed),
moves AS (
    SELECT *, 1 AS step FROM (FROM listed EXCEPT FROM day_after)
    UNION ALL SELECT *, -1 FROM (FROM day_after EXCEPT FROM listed))
SELECT channel, audience_day, count(*) FILTER (step = 1) AS gained, count(*) FILTER (step = -1) AS lost,
    (sum(sum(step)) OVER (PARTITION BY channel ORDER BY audience_day))::BIGINT AS audience_size
FROM moves WHERE audience_day <= {NOW} GROUP BY channel, audience_day"""

CONFLICTS = f"""
WITH sides AS (
    SELECT object_key, channel, communication_type, decision, list_sort(list(DISTINCT source_system_id)) AS sources,
        max(consent_start_date) AS latest
    FROM legacy_consents WHERE active AND {BUSINESS_KEY_NOT_NULL} GROUP BY ALL)
SELECT object_key, channel, communication_type, array_to_string(i.sources, ',') AS opt_in_sources,
    array_to_string(o.sources, ',') AS opt_out_sources, i.latest AS latest_opt_in, o.latest AS latest_opt_out,
    if(i.latest > o.latest, 'OPT-IN', 'OPT-OUT') AS newer_decision
FROM sides i JOIN sides o USING (object_key, channel, communication_type)
WHERE i.decision = 'OPT-IN' AND o.decision = 'OPT-OUT' AND NOT (len(i.sources) = 1 AND i.sources = o.sources)"""

EXPIRING = f"""
SELECT object_key, channel, communication_type, max(consent_end_date) AS expires_at,
    (expires_at::DATE - DATE '2026-07-01')::INTEGER AS days_left
FROM legacy_consents
WHERE active AND decision = 'OPT-IN' AND object_key || channel || communication_type IS NOT NULL AND {_HAS_STARTED}
    AND coalesce(consent_end_date > {NOW}, true)
GROUP BY object_key, channel, communication_type
HAVING count(consent_end_date) = count(*) AND expires_at <= '2026-09-29'"""

SPELLING_VARIANTS = f"""
SELECT channel, contact, count(DISTINCT object_key) AS spellings, count(*) AS row_count,
    coalesce(spellings - nullif(count(DISTINCT object_key) FILTER (decision = 'OPT-OUT'), 0), 0)
        AS unprotected_spellings
FROM (
    SELECT *, {extract_digits("object_key")} AS number,
        CASE WHEN channel IN ('PHONE', 'SMS') THEN if(length(number) = 11 AND number[1] = '1', number[2:], number)
            WHEN channel IN ('EMAIL', 'MEDIA')
            THEN translate(trim(object_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                END AS contact
    FROM legacy_consents WHERE active)
WHERE contact <> '' GROUP BY channel, contact HAVING spellings > 1"""

MONTHLY_CHANGES = f"""
WITH events AS (
    SELECT {BUSINESS_KEY}, etl_timestamp, max(decision) AS said FROM legacy_consents
    WHERE {_HAS_DECISION} AND etl_timestamp IS NOT NULL AND {BUSINESS_KEY_NOT_NULL} GROUP BY ALL),
moves AS (
    SELECT *, concat(lag(said) OVER (PARTITION BY {BUSINESS_KEY} ORDER BY etl_timestamp), '>', said) AS move
    FROM events)
SELECT date_trunc('month', etl_timestamp)::DATE AS month_start, source_system_id, channel,
    count(*) FILTER (move = '>OPT-IN') AS first_opt_ins, count(*) FILTER (move = '>OPT-OUT') AS first_opt_outs,
    count(*) FILTER (move = 'OPT-IN>OPT-OUT') AS withdrawals, count(*) FILTER (move = 'OPT-OUT>OPT-IN') AS comebacks,
    count(*) FILTER (move = said || '>' || said) AS unchanged
FROM moves GROUP BY ALL"""

_SMS_CONSENTS = first_row_per_key(
    f"legacy_consents WHERE channel = 'SMS' AND {_HAS_DECISION} AND consent_start_date IS NOT NULL",
    "object_key, consent_start_date",
    "decision DESC, consent_end_date DESC NULLS FIRST",
)

CONSENT_WHEN_SENT = f"""
SELECT phone, subscriberid, shortcode, sent_at,
    if(consent_end_date <= sent_at, 'EXPIRED', coalesce(decision, 'NONE')) AS consent_status,
    consent_start_date AS consent_since
FROM {_OUTBOUND_MESSAGES} texts ASOF LEFT JOIN ({_SMS_CONSENTS}) consents ON phone = object_key AND sent_at >= consent_start_date"""

UNWANTED_TEXTS = f"""
WITH sent AS (SELECT *, concat(phone, '/' || shortcode) AS line FROM {_OUTBOUND_MESSAGES}),
commands AS (
    SELECT line, sent_at AS given_at, max(keyword) AS command FROM sent WHERE keyword IN ('START', 'STOP') GROUP BY ALL)
SELECT phone, shortcode, count(*) AS unwanted_texts, min(sent_at) AS first_unwanted_at, max(sent_at) AS last_unwanted_at
FROM sent ASOF JOIN commands ON sent.line = commands.line AND sent_at > given_at
WHERE coalesce(keyword, '') NOT IN ('START', 'STOP') AND command = 'STOP' GROUP BY ALL"""

STOPS_BY_KEYWORD = f"""
WITH usable AS (
    SELECT *, {extract_digits("mobile")} AS phone FROM sms_messages WHERE modifieddatetime IS NOT NULL AND phone <> '')
SELECT sharedkeyword, count(*) AS messages, count(DISTINCT phone) AS phones, count(*) FILTER (prompted) AS stops_after,
    stops_after / messages AS stop_rate
FROM (
    SELECT *, lead({IS_STOP} AND shortcode = '59595')
        OVER (PARTITION BY phone ORDER BY {MESSAGE_ORDER}, outbound NULLS LAST)
        AS prompted
    FROM usable)
GROUP BY sharedkeyword"""

SCRUBBED_LEADS = f"""
WITH leads AS (
    SELECT DISTINCT external_lead_id, {extract_digits("given")} AS phone
    FROM (SELECT external_lead_id, unnest([home_phone, work_phone, cell_phone]) AS given FROM external_leads)
    WHERE external_lead_id IS NOT NULL AND length(phone) IN (10, 11)),
entries AS (
    SELECT {extract_digits("phone_number")} AS listed, dnc_list,
        coalesce({parse_timestamp("start_date")} <= {NOW}, true)
            AND coalesce({parse_timestamp("expired_date")} > {NOW}, true) AS in_force
    FROM dnc_phones)
SELECT external_lead_id, phone, count(listed) > 0 AS ever_listed, count(*) FILTER (in_force) > 0 AS blocked,
    count(DISTINCT dnc_list) FILTER (in_force) AS list_count
FROM leads LEFT JOIN entries ON phone = listed GROUP BY ALL"""

REQUEST_FOOTPRINTS = f"""
WITH asked AS (
    SELECT kind, contact, bool_or(upper(misc2) = 'DELETE') AS delete_requested
    FROM (
        SELECT misc2, unnest(['email', 'phone']) AS kind,
            unnest([email_address, {extract_digits("concat(area_code, phone_number)")}]) AS contact
        FROM privacy_requests WHERE {_IS_WITHDRAWAL})
    WHERE NOT {is_blank("contact")} GROUP BY ALL)
SELECT kind, contact, delete_requested, count(object_key) AS stored_rows,
    count(DISTINCT source_system_id) AS source_count,
    count(*) FILTER (active AND decision = 'OPT-IN') AS active_opt_ins
FROM asked LEFT JOIN legacy_consents ON object_key = contact AND source_system_id IS DISTINCT FROM 1
    AND if(kind = 'email', channel IN ('EMAIL', 'MEDIA'), channel IN ('PHONE', 'SMS'))
GROUP BY ALL"""

_CONTACT_GRAPH = f"""
WITH RECURSIVE records AS MATERIALIZED (
    SELECT row_number() OVER () AS record, * FROM (
        SELECT email, [home_phone, work_phone, cell_phone] AS phones, false AS withdraws FROM external_leads
        UNION ALL SELECT e_mail, [h_phone, a_phone], false FROM brand_profiles
        UNION ALL SELECT email_address, [concat(area_code, phone_number)], {_IS_WITHDRAWAL} FROM privacy_requests)),
named AS MATERIALIZED (
    SELECT record, withdraws, email AS contact FROM records WHERE {is_valid_email("email")}
    UNION ALL SELECT record, withdraws, {extract_digits("phone")} AS contact
    FROM (SELECT *, unnest(phones) AS phone FROM records)
    WHERE length(contact) IN (10, 11)),
pairs AS MATERIALIZED (
    SELECT DISTINCT a.contact AS here, b.contact AS there FROM named a JOIN named b USING (record) WHERE here <> there),
hubs AS (SELECT here FROM pairs GROUP BY here HAVING count(*) > 20),
links AS MATERIALIZED (SELECT * FROM pairs WHERE here NOT IN (FROM hubs) AND there NOT IN (FROM hubs))"""

IDENTITY_CLUSTERS = f"""{_CONTACT_GRAPH},
reaches(contact, reached) AS (
    SELECT contact, contact FROM named UNION SELECT contact, there FROM reaches JOIN links ON here = reached)
SELECT contact, contact IN (FROM hubs) AS is_hub, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT contact, min(reached) AS cluster_id FROM reaches GROUP BY contact)"""

OPT_OUT_REACH = f"""{_CONTACT_GRAPH},
found(contact, hops, nearest_origin) USING KEY (contact) AS (
    SELECT DISTINCT contact, 0, contact FROM named WHERE withdraws
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_origin) FROM found JOIN links ON here = contact
    WHERE there NOT IN (SELECT contact FROM recurring.found) GROUP BY there)
SELECT * FROM found"""
