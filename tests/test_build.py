"""End-to-end tests of build operations on a few synthetic rows."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from optledger.model import REGISTRY_SCHEMA, TEXT, TIME, shape
from optledger.normalize.catalog import DO_NOT_CALL, LEADS, SOURCES, Source
from optledger.normalize.fan_out import ChannelConsent, explode_consents
from optledger.operators import keyed
from optledger.operators.contract import ContractError
from optledger.plans.build import build, check_tables
from optledger.plans.build_jobs import logged_build_figures
from optledger.plans.settings import (
    DAILY_SOURCES,
    HOURLY_SOURCES,
    BuildSettings,
    Reload,
)
from optledger.plans.target import build_target_rows
from optledger.plans.warehouse import Warehouse
from optledger.quality.catalog import ALL_CHECKS
from optledger.sources.feeds import DNC_PHONES, EXTERNAL_LEADS, Feed
from optledger.sources.landing import Landing
from optledger.storage.files import ConcurrentWriteError
from tests.compare import to_multiset, get_shuffled_columns
from tests.samples import (
    parse_datetime,
    make_dnc_entry,
    make_df,
    land,
    lead,
    make_registry_rows,
    values,
)

ANN = "2905550100"
BO = "2905550101"
CY = "2905550102"
EMAIL = "ann@mail.example"


class BuildHarness:
    """Runs one build per simulated day from a landing area seeded with one do-not-call entry and one lead."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.inbox = base_dir / "landing"
        self.landing = Landing(spark, str(self.inbox))
        self.warehouse = Warehouse(spark, str(base_dir / "warehouse"))
        self.today = parse_datetime("2026-03-01")
        self.land(DNC_PHONES, make_dnc_entry("D1", ANN, "2026-01-10"))
        self.land(EXTERNAL_LEADS, lead("L1", EMAIL, "2026-01-10"))

    def land(self, feed, *rows):
        land(self.inbox, feed, *rows)

    def build(self, known=(DO_NOT_CALL, LEADS), registered=(2, 3), **settings):
        self.today += timedelta(days=1)
        registry_df = make_df(
            self.spark, REGISTRY_SCHEMA, *make_registry_rows(*registered)
        )
        return build(
            self.landing,
            self.warehouse,
            BuildSettings(self.today, **settings),
            known,
            registry_df,
        )

    def served(self, *columns):
        return values(self.warehouse.serving.read(), "object_key", *columns)

    def logged(self) -> dict[str, str]:
        """Return the status of each step in the latest run, read from the run log."""
        entries = values(
            self.warehouse.run_log.read(), "logged_at", "node_name", "status"
        )
        return {
            name: status
            for logged_at, name, status in entries
            if logged_at == self.today
        }


@pytest.fixture
def site(spark, tmp_path):
    return BuildHarness(spark, tmp_path)


def step(run, name):
    (matching_step,) = [step for step in run.steps if step.name == name]
    return matching_step


def stop(*_):
    raise InterruptedError(
        "stopped just before a table's new version would have appeared"
    )


def test_warnings_are_logged_without_blocking_publication(site, spark):
    site.land(DNC_PHONES, make_dnc_entry(None, "555-0100", "2026-01-10", dnc_list=None))
    run = site.build(registered=(2, 3, 9), store_failures=True)

    assert run.succeeded and site.served() == [ANN, EMAIL]
    assert values(site.warehouse.target.read(), "object_key") == [ANN, "5550100", EMAIL]
    assert to_multiset(spark.table("served_consents")) == to_multiset(
        site.warehouse.serving.read()
    )

    tables = {
        "registry",
        "health_view",
        "staging",
        "history",
        "target",
        "check_failures",
        "serving_view",
    }
    assert site.logged().keys() == tables | {check.step_name for check in ALL_CHECKS}
    assert values(
        spark.table("build_health").filter("last_status = 'warn'"), "node_name"
    ) == [
        "staging_not_null_source_identifier",
        "staging_phone_key_format",
        "target_group_present",
        "target_not_null_source_identifier",
        "target_source_coverage",
    ]
    assert values(site.warehouse.check_failures.read(), "check_name") == [
        "group_present",
        "not_null_source_identifier",
    ]


def test_rows_at_or_below_watermark_are_skipped_until_reload(site):
    site.build()
    site.land(
        DNC_PHONES,
        make_dnc_entry("D2", BO, "2026-01-10"),
        make_dnc_entry("D3", CY, "2026-01-05"),
    )

    site.build()
    tables = (site.warehouse.staging, site.warehouse.history, site.warehouse.target)
    assert [table.version().number for table in tables] == [1, 1, 1]

    site.build(reload=Reload(parse_datetime("2026-01-05"), DO_NOT_CALL.id))
    assert site.served() == [ANN, BO, EMAIL]
    assert [table.count() for table in tables] == [3, 3, 3]


def test_single_source_build_does_not_read_or_rewrite_other_sources(site):
    site.build()
    first_build_at = site.today
    first_version = site.warehouse.target.version()
    (site.inbox / "dnc_phones.parquet" / "a.parquet").write_text(
        "deliberately corrupt, made up for the test"
    )
    site.land(EXTERNAL_LEADS, lead("L1", EMAIL, "2026-02-01", email_opt_in="N"))
    site.build(sources=LEADS.id)

    assert site.served("decision") == [(ANN, "OPT-OUT"), (EMAIL, "OPT-OUT")]
    assert values(
        site.warehouse.served_at(first_build_at), "object_key", "decision"
    ) == [(ANN, "OPT-OUT"), (EMAIL, "OPT-IN")]
    assert site.warehouse.target.version().sources_changed_since(first_version) == {
        LEADS.id
    }


@pytest.mark.parametrize(
    "preset", [DAILY_SOURCES, HOURLY_SOURCES], ids=["daily", "hourly"]
)
def test_partial_build_check_results_match_full_check(site, preset):
    def get_check_results(run) -> dict[str, tuple[str, str]]:
        return {
            step.name: (step.status, step.message)
            for step in run.steps
            if step.resource_type == "test"
        }

    site.land(
        DNC_PHONES, make_dnc_entry("D2", BO, "2026-01-10", expired_date="2024-01-01")
    )
    site.land(EXTERNAL_LEADS, lead("L2", "bo@mail.example", "2026-01-10", source=None))
    site.build()
    check_results = get_check_results(site.build(known=SOURCES, sources=preset))

    assert (
        check_results["view_end_before_start"]
        == check_results["target_group_present"]
        == ("warn", "1 offending rows")
    )
    assert check_results == get_check_results(
        check_tables(site.warehouse, BuildSettings(site.today))
    )


def test_failed_check_keeps_last_published_view_until_fixed(site, spark):
    spark.sql("CREATE SCHEMA published")
    site.warehouse = Warehouse(spark, site.warehouse.path, view_schema="published")
    site.build()
    published_files = site.warehouse.serving.read().inputFiles()
    site.land(
        DNC_PHONES,
        make_dnc_entry("D1", ANN, "2026-02-01", dnc_list="CITY"),
        make_dnc_entry("D2", BO, "2026-02-01"),
    )

    assert not site.build(sources=DO_NOT_CALL.id, registered=[DO_NOT_CALL.id]).succeeded
    assert (
        site.logged()["target_source_registered"],
        site.logged()["serving_view"],
    ) == ("fail", "skipped")
    assert values(site.warehouse.target.read(), "object_key") == [ANN, ANN, BO, EMAIL]
    assert site.served("source_description") == [(ANN, "SOURCE 2"), (EMAIL, "SOURCE 3")]
    assert values(
        spark.newSession().table("published.served_consents"), "object_key"
    ) == [ANN, EMAIL]
    unused_dirs = site.warehouse.unused_folders(keep_versions=1)
    assert unused_dirs and not any(
        directory in file for directory in unused_dirs for file in published_files
    )

    assert site.build().succeeded
    assert values(
        spark.newSession().table("published.served_consents"), "object_key"
    ) == [ANN, BO, EMAIL]


def test_version_diffs_and_time_travel_exclude_unpublished_builds(site, spark):
    def get_changes(from_version=None) -> list[tuple]:
        return values(
            site.warehouse.serving.changes(from_version),
            "object_key",
            "change_type",
            "changed_columns",
        )

    site.build()
    site.land(
        DNC_PHONES,
        make_dnc_entry("D1", ANN, "2026-02-01", dnc_list="CITY"),
        make_dnc_entry("D2", BO, "2026-02-01"),
    )
    assert not site.build(registered=[DO_NOT_CALL.id]).succeeded
    assert get_changes(from_version=1) == []
    failed_build_at = site.today

    site.warehouse.purge_source(LEADS.id, site.today)
    site.build(sources=DO_NOT_CALL.id)
    assert get_changes() == [
        (ANN, "changed", "consumer_group,etl_timestamp"),
        (BO, "added", None),
        (EMAIL, "removed", None),
    ]
    assert values(site.warehouse.served_at(failed_build_at), "object_key") == [
        ANN,
        EMAIL,
    ]
    assert site.warehouse.served_at(parse_datetime("2026-03-01")).isEmpty()

    metrics_df = logged_build_figures(spark, site.landing, warehouse=site.warehouse)
    assert metrics_df.filter("execution_seconds >= 0").count() == 3 * 35
    rows_affected = values(
        metrics_df.dropna(subset="rows_affected"),
        "node_name",
        "logged_at",
        "rows_affected",
    )
    assert [row_count for *_, row_count in rows_affected] == [2, 3, 0] + [2, 2, 0] + [
        2,
        3,
        0,
    ], "history, staging, target"
    checks_df = metrics_df.filter(
        "node_name IN ('target_source_registered', 'view_view_duplicates') AND day(logged_at) = 3"
    )
    assert values(checks_df, "status", "failing_rows") == [
        ("fail", 1),
        ("skipped", None),
    ]


def test_build_recovers_from_interruption_in_each_layer_without_data_loss(
    site, monkeypatch
):
    site.build()
    for day, layer in enumerate(["staging", "target", "history"], start=1):
        site.land(
            DNC_PHONES,
            make_dnc_entry("D1", ANN, f"2026-02-0{day}", dnc_list=layer.upper()),
        )
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(getattr(site.warehouse, layer), "_commit", stop)
            site.build()
        assert (site.logged()[layer], site.logged()["serving_view"]) == (
            "error",
            "skipped",
        )
        assert site.served("consumer_group") == [(ANN, "DNC_STATE"), (EMAIL, "KIOSK")]

    run = site.build(sources=LEADS.id)
    assert site.served("consumer_group") == [(ANN, "DNC_HISTORY"), (EMAIL, "KIOSK")]
    assert to_multiset(site.warehouse.target.read()) == to_multiset(
        build_target_rows(site.warehouse.history.read())
    )
    assert values(
        site.warehouse.target.read().filter("NOT active"), "consumer_group"
    ) == ["DNC_STATE", "DNC_TARGET"]
    assert step(run, "target_one_active_per_key").message == ""


def test_untracked_column_change_is_applied_only_after_purge(site):
    site.build()
    site.land(
        DNC_PHONES,
        make_dnc_entry("D1", BO, "2026-02-01"),
        make_dnc_entry("D2", ANN, "2026-02-01"),
    )
    site.build()
    assert site.served("source_identifier") == [(ANN, "D1"), (BO, "D1"), (EMAIL, "L1")]

    site.warehouse.purge_source(DO_NOT_CALL.id, site.today)
    assert site.logged()["purge"] == "success" and site.served() == [ANN, BO, EMAIL]
    site.build(load_new_sources=True)
    assert site.served("source_identifier") == [(ANN, "D2"), (BO, "D1"), (EMAIL, "L1")]


def test_interrupted_purge_preserves_served_consents(site, monkeypatch):
    site.build()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(site.warehouse.staging, "_commit", stop)
        site.warehouse.purge_source(DO_NOT_CALL.id, site.today)
    assert site.build(sources=LEADS.id).succeeded and site.served() == [ANN, EMAIL]


def test_build_without_feeds_succeeds_with_empty_tables(site, tmp_path):
    site.landing = replace(site.landing, location=str(tmp_path / "nothing"))
    run = site.build(known=SOURCES)
    assert run.succeeded and site.served() == []
    assert len(site.warehouse.staging.read().columns) == 10
    assert all(
        f"{source.feed.name} is absent" in step(run, "staging").message
        for source in SOURCES
    )


def test_full_refresh_preserves_rows_of_missing_source(site, tmp_path):
    site.build()
    site.landing = replace(
        site.landing, elsewhere={DNC_PHONES.name: str(tmp_path / "nothing")}
    )
    site.land(EXTERNAL_LEADS, lead("L2", "bo@mail.example", "2025-01-01"))
    site.build(full_refresh=True)
    assert values(site.warehouse.staging.read(), "object_key") == [
        ANN,
        EMAIL,
        "bo@mail.example",
    ]


def test_missing_column_fails_build_unless_broken_sources_are_skipped(site, tmp_path):
    site.landing.read(EXTERNAL_LEADS).drop("email_opt_in").write.parquet(
        str(tmp_path / "broken")
    )
    site.landing = replace(
        site.landing, elsewhere={EXTERNAL_LEADS.name: str(tmp_path / "broken")}
    )
    with pytest.raises(ContractError):
        site.build()
    assert not site.warehouse.staging.exists()

    assert (
        "email_opt_in" in step(site.build(skip_broken_sources=True), "staging").message
    )
    assert site.served() == [ANN]


def test_lock_prevents_concurrent_builds(site):
    with site.warehouse.locked(), pytest.raises(ConcurrentWriteError):
        site.build()
    assert not site.warehouse.registry.exists()


def test_schema_evolution_adds_column_to_existing_warehouse(site, spark, monkeypatch):
    spark.sql("CREATE SCHEMA widened")
    site.build()
    site.warehouse = Warehouse(
        spark, site.warehouse.path, "widened", more_columns={"origin": TEXT}
    )
    sources = [
        source.then(lambda df: df.withColumn("origin", lit("CRM")))
        for source in (DO_NOT_CALL, LEADS)
    ]

    site.land(
        DNC_PHONES,
        make_dnc_entry("D1", ANN, "2026-02-01"),
        make_dnc_entry("D2", BO, "2026-02-01"),
    )
    site.build(sources)
    assert values(site.warehouse.staging.read(), "object_key", "origin") == [
        (ANN, "CRM"),
        (BO, "CRM"),
        (EMAIL, None),
    ]
    monkeypatch.setattr(keyed, "MAX_BROADCAST_HASHES", 0)
    site.land(EXTERNAL_LEADS, lead("L1", EMAIL, "2026-02-01", email_opt_in="N"))
    site.build(sources)
    expected = [
        (ANN, True, None),
        (BO, True, "CRM"),
        (EMAIL, False, None),
        (EMAIL, True, "CRM"),
    ]
    assert (
        values(site.warehouse.target.read(), "object_key", "active", "origin")
        == expected
    )

    assert site.build(sources, full_refresh=True).succeeded
    assert (
        values(site.warehouse.target.read(), "object_key", "active", "origin")
        == expected
    )
    view_df = spark.newSession().table("widened.served_consents")
    assert len(view_df.columns) == 17 and values(view_df, "object_key") == [
        ANN,
        BO,
        EMAIL,
    ]


SIGNUPS_FEED = Feed(
    "signups",
    shape(id=TEXT, address=TEXT, signed_at=TIME, landed_at=TIME),
    8,
    load_column="signed_at",
)


def make_signups_source(channel="EMAIL", end=None) -> Source:
    def normalize(df):
        consent = ChannelConsent(channel, col("address"), "OPT-IN")
        return explode_consents(
            df,
            SIGNUPS_FEED,
            consent,
            identifier="id",
            group=lit("WEB"),
            start=col("signed_at"),
            end=end,
        )

    return Source(SIGNUPS_FEED, normalize)


def test_new_source_must_pass_schema_contract_and_quality_checks(site):
    site.land(
        SIGNUPS_FEED,
        {
            "id": "S1",
            "address": EMAIL,
            "signed_at": "2026-01-01",
            "landed_at": "2026-01-01",
        },
    )
    with pytest.raises(ContractError, match="mistyped columns: consent_end_date"):
        site.build([DO_NOT_CALL, make_signups_source(end=lit("never"))])

    assert not site.build(
        [DO_NOT_CALL, make_signups_source(channel="FAX")], registered=(2, 8)
    ).succeeded
    assert (
        site.logged()["staging_accepted_values_channel"],
        site.logged()["history"],
    ) == ("fail", "skipped")
    assert not site.build(
        [DO_NOT_CALL, make_signups_source()], registered=(2, 8), sources=DO_NOT_CALL.id
    ).succeeded

    assert site.build(
        [DO_NOT_CALL, make_signups_source()],
        registered=(2, 8),
        sources=8,
        full_refresh=True,
    ).succeeded
    assert site.served("source_system_id") == [(ANN, 2), (EMAIL, 8)]


def test_large_batch_adds_column_without_shuffling_target_rows(
    site, spark, many_keys, written
):
    site.build()
    site.warehouse = Warehouse(
        spark, site.warehouse.path, more_columns={"origin": TEXT}
    )
    site.land(EXTERNAL_LEADS, lead("L1", EMAIL, "2026-02-01", email_opt_in="N"))
    site.build(
        [
            source.then(lambda df: df.withColumn("origin", lit("CRM")))
            for source in (DO_NOT_CALL, LEADS)
        ]
    )
    expected = [(ANN, True, None), (EMAIL, False, None), (EMAIL, True, "CRM")]
    assert (
        values(site.warehouse.target.read(), "object_key", "active", "origin")
        == expected
    )
    assert not any(
        "origin" in get_shuffled_columns(df) for df in written if "active" in df.columns
    )
