"""Ingestion of data prepared outside the build, subject to the same schema contracts and quality checks."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import IntegerType

from optledger.model import BUSINESS_KEY, BOOLEAN, TEXT, LONG, shape
from optledger.monitoring.run_log import MODEL
from optledger.operators.contract import ContractError
from optledger.operators.frames import create_small_df, union_all
from optledger.operators.merge import replace_keys
from optledger.plans.build import BuildSteps
from optledger.plans.settings import BuildSettings
from optledger.plans.target import store_candidate
from optledger.plans.warehouse import Warehouse
from optledger.quality.suite import count_violations
from optledger.storage.scratch import scratch_scope
from optledger.storage.table import Table

_BATCH_RESULT_SCHEMA = shape(
    version=LONG,
    batch=IntegerType(),
    accepted=BOOLEAN,
    missing_columns=TEXT,
    extra_columns=TEXT,
    mistyped_columns=TEXT,
)


def append_batches(table: Table, batches: Iterable[DataFrame]) -> DataFrame:
    """Append each batch that matches the table's schema contract; rejected batches are skipped entirely.

    Returns one row per batch: whether it was accepted, the mismatched columns, and the table's size afterwards.
    """
    results = []
    for batch_number, batch in enumerate(batches, start=1):
        try:
            table.append(batch)
            mismatches = ["", "", ""]
        except ContractError as error:
            mismatches = [
                ",".join(names)
                for names in (error.missing, error.extra, error.mistyped)
            ]
        results.append(
            (table.version().number, batch_number, not any(mismatches), *mismatches)
        )

    counts = union_all(
        table.read(number=version).agg(
            lit(version).alias("version"),
            count("*").alias("stored_rows"),
            count_distinct("object_key").alias("stored_keys"),
        )
        for version in {table.version().number, *(version for version, *_ in results)}
    )
    return (
        create_small_df(table.spark, results, _BATCH_RESULT_SCHEMA)
        .join(counts, "version")
        .drop("version")
    )


def replace_consents(target: Table, batch: DataFrame) -> int:
    """Upsert the batch by business key (delete and insert). New columns in the batch are added to the table."""
    with scratch_scope():
        return target.overwrite(replace_keys(target.read(), batch, BUSINESS_KEY))


def write_audit_publish(
    warehouse: Warehouse, candidate: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the target with `candidate`, and publish it unless it fails an error-level target check.

    A rejected candidate stays readable in the target while the view serves the last good version. Returns
    one row: the candidate's total and failing row counts, whether it was published, and the view's final row count.
    """
    with warehouse.run(run_time) as run:
        steps = BuildSteps(warehouse, BuildSettings(run_time), run)
        run.step(MODEL, "target", lambda: store_candidate(warehouse.target, candidate))
        steps.check_target()
        steps.serving_view()
    served_rows = warehouse.serving.read().select(count("*")).scalar()
    counts = count_violations(warehouse.target.read(), warehouse.registry.read())
    return counts.withColumns(
        {"published": lit(run.succeeded), "served_rows": served_rows}
    )
