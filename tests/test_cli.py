"""Tests for the CLI commands, invoked as a scheduler would invoke them."""

import re
from pathlib import Path

import pytest

from optledger.cli import (
    JOBS,
    delivery_limits,
    main,
    plain_time,
    reload_start,
    source_choice,
)
from optledger.model import REGISTRY_SCHEMA
from optledger.monitoring.freshness import Limits
from optledger.plans.warehouse import Warehouse
from optledger.sources.feeds import DNC_PHONES, FEEDS, LOAN_CONTACTS
from optledger.sources.tables import LEGACY_CONSENTS, SOURCE_REGISTRY
from tests.awkward import write_empty_landing
from tests.samples import (
    parse_datetime,
    make_consent_row,
    make_dnc_entry,
    land,
    make_registry_rows,
    values,
)


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its exit code and stdout."""

    def run_command(command: str) -> tuple[int, str]:
        return main(command.split()), capsys.readouterr().out

    return run_command


@pytest.fixture
def places(tmp_path) -> str:
    """Seed a production landing area with one synthetic do-not-call entry and return CLI options for it and its warehouse."""
    write_empty_landing(tmp_path / "PRD")
    land(tmp_path / "PRD", DNC_PHONES, make_dnc_entry("D1", "2905550100", "2026-06-30"))
    land(tmp_path / "PRD", SOURCE_REGISTRY, *make_registry_rows(2))
    return f"--env PRD --landing {tmp_path}/{{env}} --warehouse {tmp_path}/warehouse"


def test_option_parsers_accept_all_supported_formats():
    assert [source_choice(arg) for arg in ("all", "hourly", "10", "1,4")] == [
        None,
        (3, 4, 7),
        [10],
        [1, 4],
    ]
    assert reload_start("1=2026-01-01,5=2025-06-01") == {
        1: parse_datetime("2026-01-01"),
        5: parse_datetime("2025-06-01"),
    }
    assert (
        plain_time("2026-01-01T01:00+01:00")
        == reload_start("2026-01-01")
        == parse_datetime("2026-01-01")
    )
    assert delivery_limits("brand_profiles:TAP=48,96") == (
        ("brand_profiles", "TAP"),
        Limits(48, 96),
    )


def test_cli_reports_failed_build_and_recovery(run, places, tmp_path):
    warehouse_option = f"--warehouse {tmp_path}/warehouse"
    (tmp_path / "sources.csv").write_text(
        ",".join(REGISTRY_SCHEMA.names) + "\n1,,,,,,true,"
    )
    exit_code, stdout = run(
        f"build {places} --sources daily --registry-csv {tmp_path}/sources.csv --invocation-id first"
    )
    assert exit_code == 1 and "target_source_registered 1 offending rows" in stdout
    assert (
        run(f"status {warehouse_option}")[0],
        run(f"check {warehouse_option}")[0],
    ) == (1, 1)

    land(
        tmp_path / "PRD",
        DNC_PHONES,
        make_dnc_entry("D1", "2905550100", "2026-06-30", start_date="2025-02-01"),
    )
    assert run(f"build {places} --sources 2 --reload-from 2026-01-01")[0] == 0
    assert run(f"status {warehouse_option}")[0] == 0
    assert (
        "<td>fail</td>" in run(f"summary {warehouse_option} --invocation-id first")[1]
    )
    assert "<td>fail</td>" not in run(f"summary {warehouse_option}")[1]

    assert run(f"purge 2 {warehouse_option}")[0] == 0
    unused_dirs_output = run(f"unused {warehouse_option} --keep-versions 1")[1]
    assert (
        "/history/data/0000000002" in unused_dirs_output
        and "/target/data/0000000001" in unused_dirs_output
    )
    assert (
        "/target/data/0000000002" not in unused_dirs_output
    ), "readers still see the published target"


def test_stream_processes_landed_files_and_reports_read_the_result(
    run, spark, places, tmp_path
):
    assert run(f"stream {places}")[0] == 0
    assert values(
        Warehouse(spark, f"{tmp_path}/warehouse").serving.read(), "object_key"
    ) == ["2905550100"]
    assert run(f"job two_tier_counts {places} --to {tmp_path}/counts")[0] == 0
    assert values(
        spark.read.parquet(f"{tmp_path}/counts"), "source_system_id", "clean_rows"
    ) == [(2, 1)]


def test_build_uses_input_path_overrides_and_skips_missing_delivery(
    run, spark, places, tmp_path
):
    telecoms = LOAN_CONTACTS.delivery("TELECOMS")
    land(
        tmp_path / "loans_PRD",
        telecoms,
        {"phone": 2905550101, "last_update_date": "2026-06-01"},
    )
    land(tmp_path / "PRD", SOURCE_REGISTRY, *make_registry_rows(6))
    assert (
        run(
            f"build {places} --input {telecoms.name}={tmp_path}/loans_{{env}}/{telecoms.name}.parquet"
        )[0]
        == 0
    )

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert set(values(warehouse.serving.read(), "consumer_group")) == {
        "DNC_STATE",
        "OFSLL TELECOMS",
    }
    assert (
        not warehouse.run_log.read()
        .filter("message LIKE '%loan_contacts_address is absent%'")
        .isEmpty()
    )
    with pytest.raises(SystemExit):
        run(f"build {places} --input loan_contacts_fax=/nowhere")


def test_jobs_read_warehouse_tables_after_cutover(run, spark, places, tmp_path):
    def run_and_collect(command: str, *columns: str) -> list:
        output_dir = tmp_path / "results" / str(abs(hash(command)))
        assert run(f"{command} --to {output_dir}")[0] == 0
        return values(spark.read.parquet(str(output_dir)), "object_key", *columns)

    legacy_phone = "2905550109"
    new_phone = "2905550100"
    land(
        tmp_path / "PRD",
        LEGACY_CONSENTS,
        make_consent_row(object_key=legacy_phone, source_system_id=2),
        make_consent_row(source_system_id=42),
    )
    assert (
        run(f"adopt {places} --now 2027-01-01")[0]
        == run(f"build {places} --now 2027-01-02")[0]
        == 0
    )
    assert values(
        Warehouse(spark, f"{tmp_path}/warehouse").not_adopted.read(), "reason"
    ) == ["unregistered_source"]
    assert run_and_collect(f"job changed_business_keys {places}", "changed_at") == [
        (new_phone, parse_datetime("2027-01-02"))
    ]
    assert (
        run_and_collect(f"job stale_active_keys {places}")
        == run_and_collect(f"job served_as_of {places} --now 2026-12-01")
        == [legacy_phone]
    )
    assert run_and_collect(
        f"changes --warehouse {tmp_path}/warehouse", "change_type"
    ) == [(new_phone, "added"), (legacy_phone, "added")]


@pytest.mark.parametrize("job", ["contact_identity_clusters", "marketing_audience"])
def test_job_cleans_up_intermediate_files(run, sample, configure, tmp_path, job):
    checkpoint_dir = tmp_path / "shared"
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": str(checkpoint_dir),
        }
    )
    assert run(f"job {job} --landing {sample} --to {tmp_path}/result")[0] == 0
    assert list(checkpoint_dir.iterdir()) == []


def test_validate_reports_missing_inputs(run, sample, tmp_path):
    assert run(f"validate --landing {sample}") == (0, "all sources are in order\n")
    exit_code, stdout = run(f"validate --landing {tmp_path}")
    assert exit_code == 1 and "sms_messages" in stdout


def test_freshness_fails_only_above_error_threshold(run, sample, tmp_path):
    deliveries = [
        f"{feed.name}:{name}" for feed in FEEDS for name in feed.deliveries or ["ALL"]
    ]
    lenient_limits = " ".join(f"--limit {delivery}=1,9999" for delivery in deliveries)
    command = f"freshness --landing {sample} --warehouse {tmp_path} --now 2026-07-09"
    assert run(command)[0] == 1
    exit_code, stdout = run(f"{command} {lenient_limits}")
    assert exit_code == 0 and stdout.count("warn") == 9


def test_runs_job_by_name(run, spark, sample, tmp_path):
    assert (
        run(
            f"job source_freshness --landing {sample} --to {tmp_path}/result --now 2025-01-01"
        )[0]
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/result"), "status") == ["pass"] * 9


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.split("jobs:\n")[1].splitlines()
    )
    assert descriptions.keys() == JOBS.keys()


def test_docs_list_every_job():
    guide = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE)) == JOBS.keys()
