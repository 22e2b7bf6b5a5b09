"""Tests for each feed's normalization rules. All phone numbers and addresses are fake."""

from decimal import Decimal

import pytest

from optledger.normalize import (
    brand_profiles,
    dnc_phones,
    external_leads,
    jobs,
    jobs_sql,
    loan_contacts,
    privacy_requests,
    sms_stops,
    texting_permissions,
)
from optledger.sources import feeds, tables
from tests.compare import assert_matches_sql, parametrize_jobs, get_physical_plan
from tests.samples import parse_datetime, make_dnc_entry, make_df, lead, message, values

PHONE, ADDRESS = "2905550100", "ann@mail.example"


@parametrize_jobs(
    {
        jobs.normalize_privacy_requests: jobs_sql.PRIVACY_OPT_OUTS,
        jobs.normalize_dnc_phones: jobs_sql.DO_NOT_CALL_OPT_OUTS,
        jobs.normalize_external_leads: jobs_sql.LEAD_CONSENTS,
        jobs.normalize_texting_permissions: jobs_sql.STANDING_TEXTING_CONSENTS,
        jobs.normalize_offer_permissions: jobs_sql.OFFER_BOUND_CONSENTS,
        jobs.normalize_brand_profiles: jobs_sql.PROFILE_CONSENTS,
        jobs.normalize_loan_contacts: jobs_sql.LOAN_CONSENTS,
        jobs.normalize_sms_stops: jobs_sql.STOP_OPT_OUTS,
    }
)
def test_job_matches_reference_sql(spark, job, statement, location):
    assert_matches_sql(job(spark, location), statement, location)


def test_sms_stops_match_reference_sql_with_sliced_keys(spark, awkward, tiny_slices):
    assert_matches_sql(
        jobs.normalize_sms_stops(spark, awkward), jobs_sql.STOP_OPT_OUTS, awkward
    )


@pytest.mark.parametrize(
    "job", [jobs.normalize_external_leads, jobs.normalize_loan_contacts]
)
def test_derives_all_channels_in_single_scan_without_shuffle(spark, sample, job):
    plan = get_physical_plan(job(spark, sample))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_privacy_request_opts_out_of_media_and_phone(spark):
    request = {
        "email_address": ADDRESS,
        "area_code": "290",
        "phone_number": "555-0100",
        "misc3": "n/a",
    }
    request |= {"load_date": "01/02/2026", "etl_tag_upd": 20260103000000123}
    df = make_df(
        spark,
        feeds.PRIVACY_REQUESTS.schema,
        *({**request, "misc2": request_type} for request_type in ("Delete", "ACCESS")),
    )
    assert values(
        privacy_requests.normalize(df),
        "channel",
        "object_key",
        "decision",
        "consent_start_date",
    ) == [
        ("MEDIA", ADDRESS, "OPT-OUT", parse_datetime("2026-01-02")),
        ("PHONE", PHONE, "OPT-OUT", parse_datetime("2026-01-02")),
    ]


def test_dnc_entry_requires_phone_digit_and_parseable_etl_tag(spark):
    df = make_df(
        spark,
        feeds.DNC_PHONES.schema,
        make_dnc_entry(
            "listed", "290-555-0100", "2026-01-01", expired_date="2031-01-01"
        ),
        make_dnc_entry(
            "no list",
            "1 290 555 0100",
            "2026-01-01",
            dnc_list=None,
            expired_date="never",
        ),
        make_dnc_entry("no digit", "unknown", "2026-01-01"),
        make_dnc_entry("no tag", PHONE, "2026-01-01", dnc_etl_tag_upd=0),
    )
    assert values(
        dnc_phones.normalize(df), "object_key", "consumer_group", "consent_end_date"
    ) == [
        (f"1{PHONE}", None, None),
        (PHONE, "DNC_STATE", parse_datetime("2031-01-01")),
    ]


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        pytest.param(
            {"email": ADDRESS, "home_phone": "1", "cell_phone": "2"},
            [
                ("EMAIL", ADDRESS, "OPT-IN"),
                ("PHONE", "1", "OPT-OUT"),
                ("SMS", "2", "OPT-OUT"),
            ],
            id="without flags only mail is allowed",
        ),
        pytest.param(
            {
                "email": ADDRESS,
                "email_opt_in": "MAYBE",
                "work_phone": "3",
                "phone_opt_in": " true",
            },
            [("PHONE", "3", "OPT-IN")],
            id="a stray flag drops only its channel",
        ),
        pytest.param(
            {"cell_phone": "2", "sms_opt_in": "y"},
            [("SMS", "2", "OPT-IN")],
            id="cell phones get no calls",
        ),
        pytest.param(
            {"home_phone": " ", "work_phone": "3"},
            [],
            id="a blank home phone hides the work phone",
        ),
    ],
)
def test_lead_explodes_into_channels_by_opt_in_flags(spark, given, expected):
    df = make_df(
        spark, feeds.EXTERNAL_LEADS.schema, lead("L1", None, "2026-01-01") | given
    )
    assert (
        values(external_leads.normalize(df), "channel", "object_key", "decision")
        == expected
    )


def make_permission_row(
    record_id: str, purpose: str | None, source: str | None = None, **overrides: object
) -> dict:
    return {
        "id": record_id,
        "tmphone_number__c": PHONE,
        "tmopt_in_for__c": purpose,
        "tm_opt_in_text_message__c": "true",
        "tmsource__c": source,
        "tmsource_id__c": record_id,
        "lastmodifieddate": "2026-01-01",
        **overrides,
    }


def test_standing_permission_scope_is_derived_from_purpose_and_source(spark):
    df = make_df(
        spark,
        feeds.TEXTING_PERMISSIONS.schema,
        make_permission_row("full", "FULL TCPA"),
        make_permission_row("promotional", "full tcpa", "Journey Offers"),
        make_permission_row(
            "withdrawn", "TOUR", "Agent Opt Out", tmopt_out_date__c="2026-01-01"
        ),
        make_permission_row("withdrawn without a date", "TOUR", "Agent Opt Out"),
        make_permission_row("not agreed", "TOUR", tm_opt_in_text_message__c="false"),
        make_permission_row("no purpose", None),
    )
    consents_df = texting_permissions.normalize_standing(df)
    assert values(
        consents_df, "source_identifier", "channel", "communication_type", "decision"
    ) == [
        ("full", "SMS", "ALL", "OPT-IN"),
        ("promotional", "PHONE", "MARKETING", "OPT-IN"),
        ("promotional", "SMS", "MARKETING", "OPT-IN"),
        ("withdrawn", "SMS", "TRANSACTIONAL", "OPT-OUT"),
    ]


def test_offer_end_date_uses_tour_and_falls_back_to_quote(spark):
    offers = {
        "both": [("QUOTE", "2026-02-01"), ("QUOTE", None), ("TOUR", "2026-03-01")],
        "endless tour": [("QUOTE", "2026-02-01"), ("TOUR", None)],
        "unreadable tour": [("QUOTE", "2026-02-01"), ("TOUR", "n/a")],
        "unknown": [],
    }
    offer_dates = [
        {"offer_number": offer, "feed": feed, "end_time": end}
        for offer in offers
        for feed, end in offers[offer]
    ]
    df = make_df(
        spark,
        feeds.TEXTING_PERMISSIONS.schema,
        *(make_permission_row(offer, "OFFER TRANSACTION") for offer in offers),
    )
    consents_df = texting_permissions.normalize_offer_bound(
        df, make_df(spark, tables.OFFER_DATES.schema, *offer_dates)
    )
    assert values(consents_df, "source_identifier", "consent_end_date") == [
        ("both", parse_datetime("2026-03-01")),
        ("both", parse_datetime("2026-03-01")),
        ("endless tour", parse_datetime("2026-02-01")),
    ]


def test_profile_yields_one_row_per_matching_segment_and_tap_feed_ignores_email_flag(
    spark,
):
    profile = {
        "feed": "MAIN",
        "e_mail": ADDRESS,
        "email_opt_in": "N",
        "load_date": "2026-01-01",
    }
    profiles_df = make_df(
        spark,
        feeds.BRAND_PROFILES.schema,
        profile | {"ssk": "111"},
        profile | {"feed": "TAP"},
    )
    segments_df = make_df(
        spark,
        tables.PROFILE_SEGMENTS.schema,
        {"source_id": "1", "segment_id": "11", "segment_description": "GOLF"},
        {"source_id": "11", "segment_id": "1", "segment_description": "SKI"},
    )
    assert values(
        brand_profiles.normalize(profiles_df, segments_df), "consumer_group", "decision"
    ) == [
        ("GOLF", "OPT-OUT"),
        ("HELLO_PROFILES", "OPT-IN"),
        ("SKI", "OPT-OUT"),
    ]


def test_decimal_phone_number_excludes_fractional_zeros(spark):
    contact = {
        "phone": Decimal(PHONE),
        "permission_to_call_ind": "Y",
        "last_update_date": "2026-01-01",
    }
    consents_df = loan_contacts.normalize(
        make_df(spark, feeds.LOAN_CONTACTS.schema, contact)
    )
    assert values(
        consents_df, "object_key", "channel", "communication_type", "decision"
    ) == [
        (PHONE, "PHONE", "TRANSACTIONAL", "OPT-IN"),
        (PHONE, "SMS", "TRANSACTIONAL", "OPT-OUT"),
    ]


def test_stop_after_watermark_includes_older_messages_for_same_phone(spark):
    df = make_df(
        spark,
        feeds.SMS_MESSAGES.schema,
        message("SPRING", "2026-01-01", shortcode="59637", outbound=False),
        message(" stop", "2026-02-01", mobile=PHONE),
        message("STOP", "2026-01-15", mobile="2905550101"),
        message("STOP", "2026-02-01", mobile="2905550102", outbound=False),
    )
    consents_df = sms_stops.normalize(df, stopped_after=parse_datetime("2026-01-15"))
    assert values(
        consents_df,
        "etl_timestamp",
        "object_key",
        "communication_type",
        "consumer_group",
    ) == [
        (parse_datetime("2026-01-01"), PHONE, "TRANSACTIONAL", "OFSLL"),
        (parse_datetime("2026-02-01"), PHONE, "MARKETING", "SPRING"),
    ]


def test_messages_for_phones_without_stop_are_filtered_before_shuffle(
    spark, many_keys, written
):
    rows = [
        message("STOP", "2026-01-02"),
        message("GOLF", "2026-01-01", mobile="2905550101"),
    ]
    assert values(
        sms_stops.normalize(make_df(spark, feeds.SMS_MESSAGES.schema, *rows)),
        "object_key",
    ) == [PHONE]
    assert "BroadcastHashJoin" in get_physical_plan(written[-1]).split("Exchange")[1]


def test_phone_digits_are_extracted_once_per_message(spark, sample, written):
    sms_stops.normalize(spark.read.parquet(f"{sample}/sms_messages.parquet"))
    assert get_physical_plan(written[-1]).count("regexp_replace") == 1
