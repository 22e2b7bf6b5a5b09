"""Tests for the compliance reports. All phone numbers, addresses and messages are synthetic."""

from optledger.compliance import jobs, jobs_sql
from optledger.compliance.identity import ContactGraph
from optledger.compliance.messaging import get_consent_at_send_time, unwanted_texts
from optledger.compliance.standing import build_audience
from optledger.model import TARGET_SCHEMA
from optledger.sources.feeds import EXTERNAL_LEADS, SMS_MESSAGES
from tests.compare import assert_matches_sql, parametrize_jobs
from tests.samples import parse_datetime, make_consent_row, make_df, message, values

TIMELINE_JOBS = {
    jobs.decision_changes_monthly: jobs_sql.MONTHLY_CHANGES,
    jobs.consent_at_send_time: jobs_sql.CONSENT_WHEN_SENT,
    jobs.messages_after_stop: jobs_sql.UNWANTED_TEXTS,
    jobs.stop_keyword_attribution: jobs_sql.STOPS_BY_KEYWORD,
}


@parametrize_jobs(
    {
        jobs.marketing_audience: jobs_sql.SEND_LIST,
        jobs.audience_daily_trend: jobs_sql.AUDIENCE_TREND,
        jobs.consent_conflicts: jobs_sql.CONFLICTS,
        jobs.expiring_consents: jobs_sql.EXPIRING,
        jobs.contact_key_variants: jobs_sql.SPELLING_VARIANTS,
        jobs.leads_dnc_scrub: jobs_sql.SCRUBBED_LEADS,
        jobs.privacy_request_footprint: jobs_sql.REQUEST_FOOTPRINTS,
        jobs.contact_identity_clusters: jobs_sql.IDENTITY_CLUSTERS,
        jobs.privacy_opt_out_reach: jobs_sql.OPT_OUT_REACH,
        **TIMELINE_JOBS,
    }
)
def test_job_matches_sql(spark, job, statement, location):
    assert_matches_sql(job(spark, location), statement, location)


@parametrize_jobs(TIMELINE_JOBS)
def test_job_matches_sql_with_sliced_timelines(
    spark, job, statement, awkward, tiny_slices
):
    assert_matches_sql(job(spark, awkward), statement, awkward)


def test_send_list_is_partitioned_by_channel(spark, sample, tmp_path):
    channels = set(
        values(jobs.marketing_audience(spark, sample, str(tmp_path)), "channel")
    )
    partition_dirs = {
        path.name for path in (tmp_path / "send_list").iterdir() if path.is_dir()
    }
    assert len(channels) > 1 and partition_dirs == {
        f"send_by={channel}" for channel in channels
    }


def test_any_effective_opt_out_excludes_contact_from_send_list(spark):
    opt_out_overrides = {
        "refused long ago": {"consent_start_date": "2001-01-01"},
        "refusal has run out": {"consent_end_date": "2026-07-01"},
        "refusal starts later": {"consent_start_date": "2026-07-02"},
        "refused texts only": {"channel": "SMS"},
    }
    opt_ins = [
        make_consent_row(object_key=key, consent_end_date="9999-12-31")
        for key in opt_out_overrides
    ]
    opt_outs = [
        row
        | {"decision": "OPT-OUT", "source_system_id": 2}
        | opt_out_overrides[row["object_key"]]
        for row in opt_ins
    ]
    audience_df = build_audience(
        make_df(spark, TARGET_SCHEMA, *opt_ins, *opt_outs), parse_datetime("2026-07-01")
    )
    assert values(audience_df, "object_key") == [
        "refusal has run out",
        "refusal starts later",
        "refused texts only",
    ]


def test_consent_status_is_resolved_as_of_send_time(spark):
    messages_df = make_df(
        spark,
        SMS_MESSAGES.schema,
        *(message("SPRING", f"2026-01-0{day}") for day in range(1, 6)),
    )
    consents_df = make_df(
        spark,
        TARGET_SCHEMA,
        make_consent_row(
            channel="SMS",
            consent_start_date="2026-01-02",
            consent_end_date="2026-01-04",
            active=False,
        ),
        make_consent_row(channel="SMS", consent_start_date="2026-01-05"),
        make_consent_row(
            channel="SMS", consent_start_date="2026-01-05", decision="OPT-OUT"
        ),
    )
    statuses = [
        status
        for _, status in values(
            get_consent_at_send_time(messages_df, consents_df),
            "sent_at",
            "consent_status",
        )
    ]
    assert statuses == ["NONE", "OPT-IN", "OPT-IN", "EXPIRED", "OPT-OUT"]


def test_flags_messages_strictly_after_stop_until_next_start(spark):
    commands = [
        ("STOP", "2026-01-02"),
        ("START", "2026-01-02"),
        ("START", "2026-01-04"),
    ]
    events = [*commands, *((None, f"2026-01-0{day}") for day in range(1, 6))]
    other_shortcode_message = message(None, "2026-01-03", shortcode="59637")
    violations_df = unwanted_texts(
        make_df(
            spark,
            SMS_MESSAGES.schema,
            other_shortcode_message,
            *(message(*event) for event in events),
        )
    )
    assert values(
        violations_df, "unwanted_texts", "first_unwanted_at", "last_unwanted_at"
    ) == [(2, parse_datetime("2026-01-03"), parse_datetime("2026-01-04"))]


def test_hub_contact_does_not_merge_clusters(spark):
    ann, bo, cy = (f"{name}@mail.example" for name in ("ann", "bo", "cy"))
    home_phone, hub_phone = "2905550100", "2905550000"
    leads = [{"email": email, "work_phone": hub_phone} for email in (ann, bo, cy)]
    leads += [{"email": email, "home_phone": home_phone} for email in (ann, ann, bo)]
    graph = ContactGraph.of(
        {EXTERNAL_LEADS: make_df(spark, EXTERNAL_LEADS.schema, *leads)},
        max_neighbours=2,
    )
    assert values(
        graph.clusters(), "contact", "is_hub", "cluster_id", "cluster_size"
    ) == [
        (hub_phone, True, hub_phone, 1),
        (home_phone, False, home_phone, 3),
        (ann, False, home_phone, 3),
        (bo, False, home_phone, 3),
        (cy, False, cy, 1),
    ]
