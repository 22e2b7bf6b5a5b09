"""Tests for the audits. All phone numbers and addresses are synthetic."""

import json

from optledger.audits import jobs, jobs_sql
from optledger.audits.comparison import find_active_flag_errors, reconcile
from optledger.audits.lineage import trace_lineage
from optledger.audits.loading import find_key_collisions
from optledger.audits.quarantine import quarantine_invalid_rows
from optledger.audits.raw_values import profile_flag_values, find_unparseable_timestamps
from optledger.model import STAGING_SCHEMA, TARGET_SCHEMA
from optledger.normalize.catalog import build_staging_rows
from optledger.normalize.jobs import normalize_dnc_phones
from optledger.plans.build_jobs_sql import FIRST_BUILD_VIEW
from optledger.plans.history import get_current_rows
from optledger.sources.feeds import (
    BRAND_PROFILES,
    DNC_PHONES,
    EXTERNAL_LEADS,
    SMS_MESSAGES,
)
from optledger.sources.landing import Landing
from optledger.sources.tables import LEGACY_CONSENTS, PROFILE_SEGMENTS
from optledger.storage.table import Table
from tests.awkward import write_empty_landing
from tests.compare import assert_matches_sql, parametrize_jobs, get_physical_plan
from tests.samples import (
    parse_datetime,
    make_consent_row,
    make_dnc_entry,
    make_df,
    land,
    lead,
    message,
    values,
)


@parametrize_jobs(
    {
        jobs.reconcile_with_legacy: jobs_sql.RECONCILED_KEYS,
        jobs.misplaced_active_marks: jobs_sql.MISPLACED_MARKS,
        jobs.two_tier_counts: jobs_sql.TIER_COUNTS,
        jobs.feed_row_quarantine: jobs_sql.VERDICT_COUNTS,
        jobs.flag_value_profile: jobs_sql.FLAG_VALUES,
        jobs.unreadable_time_formats: jobs_sql.UNREADABLE_TIMES,
        jobs.upsert_key_collisions: jobs_sql.SHARED_UPSERT_KEYS,
        jobs.late_rows_missed: jobs_sql.MISSED_LATE_ROWS,
        jobs.lookup_match_audit: jobs_sql.LOOKUP_MATCHES,
    }
)
def test_job_matches_sql(spark, job, statement, location):
    assert_matches_sql(job(spark, location), statement, location)


def test_stale_active_keys_matches_sql(spark, sample):
    stale_df = jobs.stale_active_keys(spark, sample)
    assert not stale_df.isEmpty()
    assert_matches_sql(stale_df, jobs_sql.STALE_CONSENTS, sample)


def test_reconcile_reports_differing_tracked_columns(spark):
    new_rows = [
        make_consent_row(object_key=key) for key in ("differs", "only_new", "same")
    ]
    legacy_rows = [
        make_consent_row(object_key="differs", decision=None, consumer_group="KIOSK"),
        make_consent_row(object_key="only_new", active=False),
        make_consent_row(object_key="same", source_identifier="another"),
        *[make_consent_row(object_key=None)] * 2,
    ]
    reconciled_df = reconcile(
        make_df(spark, STAGING_SCHEMA, *new_rows),
        make_df(spark, TARGET_SCHEMA, *legacy_rows),
    )
    assert values(
        reconciled_df, "object_key", "status", "differing_columns", "legacy_active_rows"
    ) == [
        ("differs", "differs", "decision,consumer_group", 1),
        ("only_new", "only_new", None, 0),
        ("same", "same", None, 1),
        (None, "only_legacy", None, 2),
    ]


def test_reconcile_join_reuses_deduplication_shuffles(spark, sample, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    reconciled_df = reconcile(
        normalize_dnc_phones(spark, sample),
        Landing(spark, sample).read(LEGACY_CONSENTS),
    )
    assert get_physical_plan(reconciled_df).count("Exchange") == 3


def test_active_flag_must_be_on_row_with_latest_start_date(spark):
    opt_out = {"decision": "OPT-OUT", "consent_start_date": "2026-02-01"}
    active_flags = {
        "right": (False, True),
        "none": (None, False),
        "outdated": (True, False),
        "several": (True, True),
    }
    rows = [
        make_consent_row(object_key=key, active=first)
        for key, (first, _) in active_flags.items()
    ]
    rows += [
        make_consent_row(object_key=key, active=second, **opt_out)
        for key, (_, second) in active_flags.items()
    ]
    assert values(
        find_active_flag_errors(make_df(spark, TARGET_SCHEMA, *rows)),
        "object_key",
        "problem",
        "overrides_opt_out",
    ) == [
        ("none", "none", False),
        ("outdated", "outdated", True),
        ("several", "several", True),
    ]


def test_exact_duplicates_count_as_collisions_but_not_ties(spark):
    rows = [
        make_consent_row(),
        make_consent_row(),
        make_consent_row(decision="OPT-OUT"),
        make_consent_row(object_key="1", etl_timestamp="2025-01-01"),
    ]
    rows += [
        make_consent_row(source_identifier=record_id)
        for record_id in (None, None, "alone")
    ]
    collisions_df = find_key_collisions(make_df(spark, STAGING_SCHEMA, *rows))
    assert values(
        collisions_df, "row_count", "contact_count", "decision_count", "tied_rows"
    ) == [(4, 2, 2, 2)]


def test_quarantine_stores_raw_values_and_first_failure_reason(spark, tmp_path):
    # Synthetic leads with deliberately invalid values.
    land(
        tmp_path,
        EXTERNAL_LEADS,
        lead("ok", "ann@mail.example", "2026-01-01"),
        lead("unknown_flag", "ann@mail.example", "2026-01-01", sms_opt_in="U"),
        lead("no_contact", " ", "2026-01-01", cell_phone="none", sms_opt_in="U"),
        lead("bad_load_time", None, "2026-01-01", etl_insert_date=None),
    )
    quarantine_table = Table(spark, f"{tmp_path}/quarantine")
    counts_df = quarantine_invalid_rows(
        Landing(spark, str(tmp_path)), quarantine_table, [EXTERNAL_LEADS]
    )
    assert values(counts_df, "row_count") == [1, 1, 1, 1]
    assert quarantine_table.count() == 3
    for verdict, raw_row in values(quarantine_table.read(), "verdict", "raw_row"):
        assert list(json.loads(raw_row)) == EXTERNAL_LEADS.schema.names
        assert json.loads(raw_row)["external_lead_id"] == verdict


def test_unparseable_timestamps_are_grouped_by_pattern(spark):
    raw_dates = ["5 March 2026", "7 Août 2026", "31/12/2025", "2026-01-01", " ", None]
    dnc_df = make_df(
        spark,
        DNC_PHONES.schema,
        *(
            make_dnc_entry("D1", "1", "2026-01-01", start_date=raw_date)
            for raw_date in raw_dates
        ),
    )
    assert values(
        find_unparseable_timestamps(dnc_df, DNC_PHONES),
        "column_name",
        "pattern",
        "row_count",
        "example",
    ) == [
        ("start_date", "9 a 9999", 2, "5 March 2026"),
        ("start_date", "99/99/9999", 1, "31/12/2025"),
    ]


def test_unparseable_load_tags_are_reported(spark):
    tags = [-1, 20260110, 202621101200000001, None, 202601101200000001]
    dnc_df = make_df(
        spark, DNC_PHONES.schema, *({"dnc_etl_tag_upd": tag} for tag in tags)
    )
    assert values(
        find_unparseable_timestamps(dnc_df, DNC_PHONES),
        "column_name",
        "pattern",
        "row_count",
        "example",
    ) == [
        ("dnc_etl_tag_upd", "-9", 1, "-1"),
        ("dnc_etl_tag_upd", "9" * 8, 1, "20260110"),
        ("dnc_etl_tag_upd", "9" * 18, 1, "202621101200000001"),
    ]


def test_flag_unsupported_by_delivery_is_reported_as_ignored(spark):
    profiles = (
        {"feed": feed, "email_opt_in": "N", "phone_opt_in": "Y"}
        for feed in ("MAIN", "TAP")
    )
    flags_df = profile_flag_values(
        make_df(spark, BRAND_PROFILES.schema, *profiles), BRAND_PROFILES
    )
    assert values(flags_df, "column_name", "value", "outcome", "row_count") == [
        ("email_opt_in", "N", "OPT-OUT", 1),
        ("email_opt_in", "N", "ignored", 1),
        ("marketing_opt_in", "", "assumed", 2),
        ("phone_opt_in", "Y", "OPT-IN", 2),
    ]


def test_lineage_counts_each_feed_row_once_and_flags_assumed_decisions(spark, tmp_path):
    ann_email = "ann@mail.example"
    bo_email = "bo@mail.example"
    phone = "2905550100"
    write_empty_landing(tmp_path)
    opt_in_lead = lead("L1", ann_email, "2026-02-01", email_opt_in="y")
    blank_flag_lead = lead("L1", ann_email, "2026-02-01", landed_at="2026-02-09")
    earlier_leads = [
        lead("L2", ann_email, "2026-01-01"),
        lead("L3", ann_email, "2026-01-02", email_opt_in="N"),
    ]
    land(
        tmp_path,
        EXTERNAL_LEADS,
        opt_in_lead,
        opt_in_lead,
        blank_flag_lead,
        *earlier_leads,
    )
    profile = {
        "feed": "TAP",
        "e_mail": bo_email,
        "email_opt_in": "N",
        "ssk": "111",
        "load_date": "2026-03-01",
    }
    land(tmp_path, BRAND_PROFILES, profile | {"landed_at": "2026-03-02"})
    land(
        tmp_path,
        PROFILE_SEGMENTS,
        {"source_id": "1", "segment_id": "11"},
        {"source_id": "11", "segment_id": "1"},
    )
    land(
        tmp_path,
        SMS_MESSAGES,
        message("SPRING", "2026-04-01"),
        *[message("STOP", "2026-04-02")] * 2,
    )

    landing = Landing(spark, str(tmp_path))
    lineage_df = trace_lineage(get_current_rows(build_staging_rows(landing)), landing)
    assert values(lineage_df, "object_key", *lineage_df.columns[4:]) == [
        (
            phone,
            "OPT-OUT",
            parse_datetime("2026-04-02"),
            2,
            0,
            parse_datetime("2026-04-02"),
            None,
            False,
        ),
        (
            ann_email,
            "OPT-IN",
            parse_datetime("2026-02-01"),
            3,
            1,
            parse_datetime("2026-02-01"),
            parse_datetime("2026-01-02"),
            False,
        ),
        (
            bo_email,
            "OPT-IN",
            parse_datetime("2026-03-01"),
            1,
            0,
            parse_datetime("2026-03-02"),
            None,
            True,
        ),
    ]


def test_lineage_finds_supporting_rows_for_every_served_consent(spark, awkward):
    supported_df = jobs.consent_lineage(spark, awkward).filter(
        "supporting_rows > 0 AND assumed IS NOT NULL"
    )
    columns = supported_df.columns[:6]
    assert_matches_sql(
        supported_df.select(columns),
        f"SELECT {', '.join(columns)} FROM ({FIRST_BUILD_VIEW})",
        awkward,
    )
