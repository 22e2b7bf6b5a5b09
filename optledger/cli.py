"""Commands for schedulers and operators. The exit status is 0 on success and non-zero otherwise."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from optledger.audits import jobs as audit_jobs
from optledger.compliance import jobs as compliance_jobs
from optledger.monitoring import jobs as monitoring_jobs
from optledger.monitoring.freshness import Limits, check_freshness, to_freshness_steps
from optledger.monitoring.run_log import HEALTHY_STATUSES, Run
from optledger.monitoring.summary import build_summary_email, get_run_summary
from optledger.normalize import jobs as normalize_jobs
from optledger.normalize.catalog import SOURCES
from optledger.plans import build_jobs, table_jobs
from optledger.plans.build import build, check_tables
from optledger.plans.cutover import migrate_legacy
from optledger.plans.settings import (
    SOURCE_PRESETS,
    BuildSettings,
    Reload,
    SourceSelection,
)
from optledger.plans.staging import validate_sources
from optledger.plans.warehouse import Warehouse
from optledger.profiling import jobs as profiling_jobs
from optledger.quality import jobs as quality_jobs
from optledger.session import create_session
from optledger.sources.feeds import FEEDS
from optledger.sources.landing import DEFAULT_ENVIRONMENT, CatalogLanding, Landing
from optledger.sources.registry import read_registry_csv
from optledger.sources.tables import (
    LEGACY_CONSENTS,
    OFFER_DATES,
    PROFILE_SEGMENTS,
    RUN_LOG,
    SOURCE_REGISTRY,
)
from optledger.storage.lock import DEFAULT_LOCK_TIMEOUT
from optledger.storage.scratch import working_folder
from optledger.streaming import jobs as streaming_jobs
from optledger.streaming.backlog import start_stream
from optledger.streaming.continuous_build import continuous_build

_JOB_MODULES = (
    normalize_jobs,
    build_jobs,
    table_jobs,
    quality_jobs,
    monitoring_jobs,
    audit_jobs,
    compliance_jobs,
    profiling_jobs,
    streaming_jobs,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("optledger").setLevel(logging.INFO)
    return 0 if options.command(create_session(), options) else 1


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Pull new rows, advance history and target, check each layer and publish the views."""
    settings = BuildSettings(
        options.now,
        options.sources,
        Reload(options.reload_from, options.reload_sources),
        full_refresh=options.full_refresh,
        load_new_sources=options.load_new_sources,
        skip_broken_sources=options.skip_broken_sources,
        store_failures=options.store_failures,
        invocation_id=options.invocation_id,
    )
    registry = (
        read_registry_csv(spark, options.registry_csv) if options.registry_csv else None
    )
    return _report_run(
        build(
            _create_landing(spark, options),
            _warehouse(spark, options),
            settings,
            registry=registry,
        )
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check all sources in the stored layers, without loading or publishing anything."""
    settings = BuildSettings(options.now, store_failures=options.store_failures)
    return _report_run(check_tables(_warehouse(spark, options), settings))


def _validate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Confirm, without storing anything, that all inputs are there and all sources keep the staging contract."""
    absent = validate_sources(_create_landing(spark, options))
    print(f"absent: {', '.join(absent)}" if absent else "all sources are in order")
    return not absent


def _stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run the build on each batch of newly landed files."""
    landing = _create_landing(spark, options)
    warehouse = _warehouse(spark, options)
    feeds = {
        source: landing.stream(source.feed, options.max_files) for source in SOURCES
    }
    writer = continuous_build(feeds, landing, warehouse)
    start_stream(
        writer, f"{warehouse.path}/stream_checkpoint", options.every
    ).awaitTermination()
    return warehouse.serving.is_current()


def _freshness(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Grade how stale each delivery is, and log the grades. Fails if any has reached its error limit."""
    with _warehouse(spark, options).run_log.recording(options.now) as run:
        run.steps += to_freshness_steps(
            check_freshness(
                _create_landing(spark, options), options.now, dict(options.limit)
            )
        )
    return _report_run(run)


def _purge(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Take a source out of staging, history and target. Build with --load-new-sources to load it again."""
    _warehouse(spark, options).purge_source(options.source, options.now)
    return True


def _adopt(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Start a new warehouse's history from the older loader's table. Build on top of it from the next midnight on."""
    landing = _create_landing(spark, options)
    legacy = landing.read(LEGACY_CONSENTS)
    registry = landing.read(SOURCE_REGISTRY)
    return _report_run(
        migrate_legacy(legacy, registry, _warehouse(spark, options), options.now)
    )


def _changes(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Write the rows that were added, changed and removed between two publications to a new Parquet folder."""
    serving = _warehouse(spark, options).serving
    new = serving.last_number() if options.new is None else options.new
    serving.changes(options.old, new).write.parquet(options.to)
    print(f"up to publication {new}")
    return True


def _status(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show each step's health and how far each layer has got. Fails while the serving view is held."""
    warehouse = _warehouse(spark, options)
    for report in (
        warehouse.health(options.now),
        warehouse.layer_sizes().orderBy("source_system_id", "layer"),
    ):
        report.show(1000, truncate=60)
    return warehouse.serving.is_current()


def _summary(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Print a run's HTML summary or, given recipients, a whole mail for the scheduler to send."""
    summary = get_run_summary(
        _warehouse(spark, options).run_log.read(), options.invocation_id
    )
    if summary is None:
        print("no such run")
    elif options.recipients is None:
        print(summary.html)
    elif mail := build_summary_email(
        summary, spark.read.parquet(options.recipients), options.env
    ):
        print(mail)
    return summary is not None


def _unused(spark: SparkSession, options: argparse.Namespace) -> bool:
    """List the data folders that recent table versions and the published view no longer need."""
    print(*_warehouse(spark, options).unused_folders(options.keep_versions), sep="\n")
    return True


def _job(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a ready-made job and write its result to a new Parquet folder."""
    job = JOBS[options.name]
    landing = _create_landing(spark, options)
    wanted = inspect.signature(job).parameters
    warehouse = options.warehouse and Warehouse(
        spark, options.warehouse.replace("{env}", options.env)
    )
    if warehouse and "warehouse" not in wanted:
        landing = warehouse.as_inputs(landing)
    with working_folder(spark) as folder:
        offered = {"now": options.now, "warehouse": warehouse, "output": folder}
        job(
            spark, landing, **{name: offered[name] for name in offered.keys() & wanted}
        ).write.parquet(options.to)
    return True


def _report_run(run: Run) -> bool:
    for step in run.steps:
        if step.status not in HEALTHY_STATUSES:
            print(f"{step.status:8}{step.name} {step.message}".rstrip())
    print(f"run {run.invocation_id} {'succeeded' if run.succeeded else 'failed'}")
    return run.succeeded


def _create_landing(spark: SparkSession, options: argparse.Namespace) -> Landing:
    kind = CatalogLanding if options.landing_schema else Landing
    return kind(
        spark,
        options.landing_schema or options.landing,
        options.env,
        dict(options.input),
    )


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        options.warehouse.replace("{env}", options.env),
        options.view_schema,
        options.lock_timeout,
    )


def source_choice(text: str) -> SourceSelection:
    """A preset's name, or ids such as `1,4`."""
    return (
        SOURCE_PRESETS[text]
        if text in SOURCE_PRESETS
        else [int(source) for source in text.split(",")]
    )


def reload_start(text: str) -> datetime | dict[int, datetime]:
    """One time, or one per source such as `1=2026-01-01,5=2025-06-01`."""
    if "=" not in text:
        return plain_time(text)
    return {
        int(source): plain_time(start)
        for source, start in (pair.split("=") for pair in text.split(","))
    }


def input_location(text: str) -> tuple[str, str]:
    """A table or a delivery and where it lies, such as `loan_contacts_address=/loans/{env}/address`."""
    name, location = text.split("=", 1)
    tables = [
        *FEEDS,
        OFFER_DATES,
        PROFILE_SEGMENTS,
        SOURCE_REGISTRY,
        LEGACY_CONSENTS,
        RUN_LOG,
    ]
    if all(
        name != own.name
        for table in tables
        for own in (table, *map(table.delivery, table.deliveries))
    ):
        raise ValueError(f"unknown input {name}")
    return name, location


def delivery_limits(text: str) -> tuple[tuple[str, str], Limits]:
    """A delivery and its hours, such as `brand_profiles:TAP=48,96`."""
    name, limits = text.split("=")
    table, delivery = name.split(":")
    warn, error = limits.split(",")
    return (table, delivery), Limits(float(warn), float(error))


def plain_time(text: str) -> datetime:
    """An ISO day or time. Stored times have no zone, so one that has is converted to UTC."""
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--env", default=DEFAULT_ENVIRONMENT, help="what {env} stands for in paths"
    )
    common.add_argument(
        "--now",
        type=plain_time,
        default=datetime.now(UTC).isoformat(),
        help="the run's time",
    )
    landing = argparse.ArgumentParser(add_help=False)
    place = landing.add_mutually_exclusive_group(required=True)
    place.add_argument("--landing", help="the folder of the input tables")
    place.add_argument(
        "--landing-schema", help="the catalog schema of the input tables"
    )
    landing.add_argument(
        "--input",
        type=input_location,
        action="append",
        default=[],
        help="NAME=LOCATION of an input that lies apart",
    )
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    warehouse.add_argument(
        "--view-schema", help="a catalog schema in which to keep the views"
    )
    warehouse.add_argument(
        "--lock-timeout",
        type=hours,
        default=DEFAULT_LOCK_TIMEOUT,
        help="hours after which a lock counts as abandoned",
    )

    parser = argparse.ArgumentParser(prog="optledger", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable[..., bool], *parents: argparse.ArgumentParser, **more: Any
    ) -> Callable[..., object]:
        name = action.__name__.lstrip("_")
        text = action.__doc__
        own = commands.add_parser(
            name, help=text, description=text, parents=[*parents, common], **more
        )
        own.set_defaults(command=action)
        return own.add_argument

    option = command(_build, landing, warehouse)
    option(
        "--sources", type=source_choice, help="all, daily, hourly, or ids such as 1,4"
    )
    option(
        "--reload-from",
        type=reload_start,
        help="a time, or one per source such as 1=2026-01-01,5=2025-06-01",
    )
    option(
        "--reload-sources",
        type=source_choice,
        help="the sources that a single reload time applies to",
    )
    option(
        "--full-refresh",
        action="store_true",
        help="restage the sources and rebuild the target; history stays",
    )
    option(
        "--load-new-sources",
        action="store_true",
        help="pull all rows of sources that have no watermark",
    )
    option(
        "--skip-broken-sources",
        action="store_true",
        help="go on without a source whose input has lost a column",
    )
    option(
        "--store-failures",
        action="store_true",
        help="keep the target rows that break a check",
    )
    option(
        "--registry-csv",
        help="the hand-kept registry, in place of the landing area's table",
    )
    option("--invocation-id", help="the run's name in the log")

    option = command(_stream, landing, warehouse)
    option(
        "--every",
        help="keep running, with a batch at this interval, such as '10 minutes'",
    )
    option("--max-files", type=int, help="the most files per feed and batch")

    option = command(_freshness, landing, warehouse)
    option(
        "--limit",
        type=delivery_limits,
        action="append",
        default=[],
        help="hours, such as sms_messages:ALL=2,6",
    )

    listing = "\n".join(
        f"  {name:31}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    option = command(
        _job,
        landing,
        epilog=f"jobs:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    option("name", choices=JOBS, metavar="name", help="one of the jobs below")
    option(
        "--warehouse",
        help="read its tables and run log in place of the older loader's or a rehearsal's",
    )
    option("--to", required=True, help="a folder that doesn't exist yet")

    option = command(_changes, warehouse)
    option(
        "--old",
        type=int,
        help="the publication that the reader has, 0 for none; else the one before the new",
    )
    option("--new", type=int, help="the publication to go to; the last if not given")
    option("--to", required=True, help="a folder that doesn't exist yet")

    option = command(_summary, warehouse)
    option("--invocation-id", help="the run; the latest if not given")
    option(
        "--recipients", help="a Parquet table of notification_id, address and active"
    )

    command(_check, warehouse)(
        "--store-failures",
        action="store_true",
        help="keep the target rows that break a check",
    )
    command(_validate, landing)
    command(_adopt, landing, warehouse)
    command(_purge, warehouse)("source", type=int)
    command(_status, warehouse)
    command(_unused, warehouse)("--keep-versions", type=int, default=2)
    return parser
