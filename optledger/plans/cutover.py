"""Migration of the legacy loader's table into a new warehouse, preserving its history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from optledger.functions.text import is_blank
from optledger.functions.times import timestamp_literal
from optledger.model import CHANNELS, COMMUNICATION_TYPES, DECISIONS, PHONE_CHANNELS
from optledger.monitoring.run_log import MODEL, SNAPSHOT, Run
from optledger.plans.history import backfill_daily
from optledger.plans.warehouse import Warehouse
from optledger.quality.rules import flag_unregistered


def add_rejection_reason(
    legacy: DataFrame, registry: DataFrame, cutover_time: datetime
) -> DataFrame:
    """Add a `reason` column with the first validation rule that a row fails, or null if it can be migrated.

    The history is never rewritten, so one migrated row that fails a check would block every later build.
    """
    is_phone = col("channel").isin(*PHONE_CHANNELS)
    rules = {
        "not_loaded_before_cutover": col("etl_timestamp")
        < timestamp_literal(cutover_time),
        "unregistered_source": isnotnull("source_system_id") & ~col("_unregistered"),
        "unlisted_channel": col("channel").isin(*CHANNELS),
        "unlisted_communication_type": col("communication_type").isin(
            *COMMUNICATION_TYPES
        ),
        "unlisted_decision": is_blank("decision") | col("decision").isin(*DECISIONS),
        "malformed_contact": isnotnull("object_key")
        & ~(is_phone & col("object_key").rlike("[^0-9]")),
    }
    reason = coalesce(
        *(when(~is_valid.eqNullSafe(True), name) for name, is_valid in rules.items())
    )
    return flag_unregistered(legacy, registry, "_unregistered").select(
        *legacy.columns, reason.alias("reason")
    )


def migrate_legacy(
    legacy: DataFrame, registry: DataFrame, warehouse: Warehouse, cutover_time: datetime
) -> Run:
    """Backfill the history with daily snapshots of the valid legacy rows, and quarantine the rejected rows.

    Regular builds continue from there. Raises `ValueError` if the warehouse already has a history.
    """
    if warehouse.history.exists():
        raise ValueError(f"{warehouse.path} already holds a history")
    validated_df = add_rejection_reason(legacy, registry, cutover_time)
    with warehouse.run(cutover_time) as run:
        run.step(
            MODEL,
            "not_adopted",
            lambda: warehouse.not_adopted.overwrite(
                validated_df.filter("reason IS NOT NULL")
            ),
        )
        run.step(
            SNAPSHOT,
            "history",
            lambda: backfill_daily(
                warehouse.history, validated_df.filter("reason IS NULL")
            ),
        )
    return run
