"""Data quality jobs that use the legacy consents table as both the staging and target layers."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from optledger.monitoring.run_log import RunLog
from optledger.operators.frames import create_small_df
from optledger.period import PERIOD_END
from optledger.plans.table_jobs import build_legacy_serving_view
from optledger.plans.warehouse import Warehouse
from optledger.quality import rules
from optledger.quality.catalog import (
    ALL_CHECKS,
    ALLOWED_VALUES,
    STAGING_CHECKS,
    STAGING_LAYER,
    TARGET_CHECKS,
    TARGET_LAYER,
    VIEW_LAYER,
)
from optledger.quality.suite import (
    CHECK_RESULT_SCHEMA,
    find_target_violations,
    explode_violations,
    run_checks,
)
from optledger.sources.landing import Location, read_table
from optledger.sources.tables import LEGACY_CONSENTS, SOURCE_REGISTRY
from optledger.storage.scratch import resolve_output_dir, scratch_scope

__all__ = [
    "check_accepted_values",
    "check_end_before_start",
    "check_group_present",
    "check_invalid_contact_keys",
    "check_not_null",
    "check_one_active_per_key",
    "check_phone_key_format",
    "check_source_coverage",
    "check_source_registered",
    "check_view_duplicates",
    "quality_check_suite",
    "store_check_failures",
]

log = logging.getLogger(__name__)


def quality_check_suite(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    now: datetime = PERIOD_END,
) -> DataFrame:
    """Run every check, even if some fail, and log each result and the overall status."""
    consents_df = _read_legacy_consents(spark, location)
    layers = {
        STAGING_LAYER: consents_df,
        TARGET_LAYER: consents_df,
        VIEW_LAYER: build_legacy_serving_view(spark, location, now),
    }
    with RunLog(spark, f"{resolve_output_dir(spark, output)}/run_log").recording(
        now
    ) as run:
        results = run_checks(run, ALL_CHECKS, layers, _registry(spark, location))
    log.log(
        logging.INFO if run.succeeded else logging.WARNING,
        "checks %s",
        "passed" if run.succeeded else "failed",
    )
    return create_small_df(
        spark, [result.as_row() for result in results], CHECK_RESULT_SCHEMA
    )


def store_check_failures(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Overwrite the failures table with one row per record and violated target check, and return it."""
    table = Warehouse(spark, resolve_output_dir(spark, output)).check_failures
    with scratch_scope():
        table.overwrite(
            find_target_violations(
                _read_legacy_consents(spark, location), _registry(spark, location)
            )
        )
    return table.read()


def check_not_null(spark: SparkSession, location: Location) -> DataFrame:
    """Return each row once per null in a column required by staging or the target."""
    checks_by_column = {
        check.column: check
        for check in (*STAGING_CHECKS, *TARGET_CHECKS)
        if check.name == "not_null"
    }
    conditions = {check: check.offends() for check in checks_by_column.values()}
    return explode_violations(_read_legacy_consents(spark, location), conditions).drop(
        "check_name"
    )


def check_accepted_values(spark: SparkSession, location: Location) -> DataFrame:
    """Return invalid channel, communication type and decision values with their row counts."""
    return rules.find_invalid_values(
        _read_legacy_consents(spark, location), ALLOWED_VALUES
    )


def check_source_registered(spark: SparkSession, location: Location) -> DataFrame:
    """Return rows whose source is not in the registry."""
    return rules.unregistered(
        _read_legacy_consents(spark, location), _registry(spark, location)
    )


def check_one_active_per_key(spark: SparkSession, location: Location) -> DataFrame:
    """Return business keys with more than one active row."""
    return rules.find_duplicate_active_keys(_read_legacy_consents(spark, location))


def check_invalid_contact_keys(spark: SparkSession, location: Location) -> DataFrame:
    """Return serving view rows with a malformed phone number or email address."""
    return build_legacy_serving_view(spark, location).filter(
        rules.is_malformed_contact()
    )


def check_end_before_start(spark: SparkSession, location: Location) -> DataFrame:
    """Return serving view rows whose consent end date precedes the start date."""
    return build_legacy_serving_view(spark, location).filter(rules.ends_before_start())


def check_view_duplicates(spark: SparkSession, location: Location) -> DataFrame:
    """Return contacts duplicated in the serving view for the same channel, source and start date."""
    return rules.find_served_duplicates(build_legacy_serving_view(spark, location))


def check_source_coverage(spark: SparkSession, location: Location) -> DataFrame:
    """Return active registered sources that have no rows."""
    return rules.silent_sources(
        _read_legacy_consents(spark, location), _registry(spark, location)
    )


def check_group_present(spark: SparkSession, location: Location) -> DataFrame:
    """Return the keys of active rows that have no consumer group."""
    missing_group_df = _read_legacy_consents(spark, location).filter(
        rules.lacks_group()
    )
    return missing_group_df.select(
        "source_system_id", "object_key", "channel", "communication_type"
    )


def check_phone_key_format(spark: SparkSession, location: Location) -> DataFrame:
    """Return phone keys that are not 10 or 11 digits, most of which the view would silently drop."""
    malformed_df = _read_legacy_consents(spark, location).filter(
        rules.is_malformed_phone()
    )
    return malformed_df.select(
        "source_system_id",
        "channel",
        "communication_type",
        "object_key",
        length("object_key").alias("key_length"),
    )


def _read_legacy_consents(spark: SparkSession, location: Location) -> DataFrame:
    return read_table(spark, location, LEGACY_CONSENTS)


def _registry(spark: SparkSession, location: Location) -> DataFrame:
    return read_table(spark, location, SOURCE_REGISTRY)
