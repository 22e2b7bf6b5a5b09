"""Run a suite of checks and report either per-check counts and statuses or the failing rows."""

import time
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    regexp_extract,
    struct,
    when,
)

from optledger.model import TEXT, LONG, shape
from optledger.monitoring.run_log import ERROR, FAIL, PASS, TEST, WARN, Run, StepResult
from optledger.quality import rules
from optledger.quality.catalog import (
    ONE_ACTIVE_PER_KEY,
    SOURCE_REGISTERED,
    TARGET_CHECKS,
    Check,
    RowCheck,
    TableCheck,
)
from optledger.session import run_concurrently
from optledger.storage.scratch import scratch_scope

CHECK_RESULT_SCHEMA = shape(
    layer=TEXT,
    check_name=TEXT,
    column_name=TEXT,
    severity=TEXT,
    failing_rows=LONG,
    status=TEXT,
)


class CheckResult(NamedTuple):
    """The result and duration of one check."""

    check: Check
    failing_rows: int
    seconds: float

    @property
    def status(self) -> str:
        if self.failing_rows == 0:
            return PASS
        return FAIL if self.check.severity == ERROR else WARN

    def as_row(self) -> tuple:
        """Convert the result to a tuple matching `CHECK_RESULT_SCHEMA`."""
        check = self.check
        return (
            check.layer,
            check.name,
            check.column,
            check.severity,
            self.failing_rows,
            self.status,
        )

    def as_step(self) -> StepResult:
        """Convert the result to a run log entry."""
        message = f"{self.failing_rows} offending rows" if self.failing_rows else ""
        return StepResult(
            TEST, self.check.step_name, self.status, self.seconds, message=message
        )


def logged_failing_rows() -> Column:
    """Parse the failing row count from a run log entry; null unless the entry is an evaluated check."""
    is_evaluated = (col("resource_type") == TEST) & col("status").isin(PASS, WARN, FAIL)
    return when(
        is_evaluated,
        coalesce(
            regexp_extract("message", r"^(\d+) offending", 1).try_cast("long"), lit(0)
        ),
    )


def evaluate_checks(
    checks: Sequence[Check], layers: Mapping[str, DataFrame], registry: DataFrame
) -> list[CheckResult]:
    """Run all checks concurrently on their full layers. A layer's row checks share one scan and split its duration."""

    def run_timed_query(
        build_query: Callable[[], DataFrame],
    ) -> dict[str, tuple[int, float]]:
        start_time = time.perf_counter()
        with scratch_scope():
            ((names, counts),) = build_query().collect()
        seconds = (time.perf_counter() - start_time) / len(names)
        return {name: (count, seconds) for name, count in zip(names, counts)}

    query_builders = [
        build_query
        for layer, rows in layers.items()
        for build_query in _plan_failure_counts(
            [check for check in checks if check.layer == layer], rows, registry
        )
    ]
    metrics_by_step = ChainMap(
        *run_concurrently(registry.sparkSession, run_timed_query, query_builders)
    )
    return [CheckResult(check, *metrics_by_step[check.step_name]) for check in checks]


def run_checks(
    run: Run,
    checks: Sequence[Check],
    layers: Mapping[str, DataFrame],
    registry: DataFrame,
) -> list[CheckResult]:
    """Evaluate checks as steps of a run. If the run has already failed, skip them and return no results."""
    results: list[CheckResult] = []

    def evaluate_steps() -> list[StepResult]:
        results.extend(evaluate_checks(checks, layers, registry))
        return [result.as_step() for result in results]

    run.steps_together(TEST, [check.step_name for check in checks], evaluate_steps)
    return results


def explode_violations(
    rows: DataFrame, conditions: Mapping[Check, Column]
) -> DataFrame:
    """Return each row once per violated check, with `check_name`, `column_name` and `severity` prepended."""
    violation_structs = (
        when(
            is_violated,
            struct(
                lit(check.label).alias("check_name"),
                lit(check.column).cast("string").alias("column_name"),
                lit(check.severity).alias("severity"),
            ),
        )
        for check, is_violated in conditions.items()
    )
    failing_df = rows.filter(_any_true(list(conditions.values())))
    return failing_df.select(inline(array(*violation_structs)), "*").filter(
        "check_name IS NOT NULL"
    )


def flag_target_violations(
    target: DataFrame, registry: DataFrame
) -> tuple[DataFrame, dict[Check, Column]]:
    """Return the target with helper flags, and a predicate on it for each check that identifies individual rows."""
    flagged_df = rules.flag_unregistered(
        rules.flag_duplicate_active_keys(target, "_one_of_several"),
        registry,
        "_unregistered",
    )
    conditions = {
        check: check.offends() for check in TARGET_CHECKS if isinstance(check, RowCheck)
    }
    conditions |= {
        ONE_ACTIVE_PER_KEY: col("_one_of_several"),
        SOURCE_REGISTERED: col("_unregistered"),
    }
    return flagged_df, conditions


def has_violation(conditions: Mapping[Check, Column], severity: str) -> Column:
    """Return whether a row violates any check of the given severity; never null."""
    return _any_true(
        [
            is_violated
            for check, is_violated in conditions.items()
            if check.severity == severity
        ]
    )


def find_target_violations(target: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each target row once per violated check."""
    return explode_violations(*flag_target_violations(target, registry)).select(
        "check_name", "severity", *target.columns
    )


def count_violations(target: DataFrame, registry: DataFrame) -> DataFrame:
    """Return a single row with the target's total, error and warning row counts."""
    flagged_df, conditions = flag_target_violations(target, registry)
    return flagged_df.agg(
        F.count("*").alias("target_rows"),
        count_if(has_violation(conditions, ERROR)).alias("error_rows"),
        count_if(has_violation(conditions, WARN)).alias("warn_rows"),
    )


def _plan_failure_counts(
    checks: Sequence[Check], rows: DataFrame, registry: DataFrame
) -> list[Callable[[], DataFrame]]:
    """Return deferred count queries, since building a table check may trigger jobs that count toward its duration."""

    def count_table_failures(check: TableCheck) -> DataFrame:
        return _aggregate_failure_counts(
            check.findings(rows, registry), {check: F.count("*")}
        )

    row_check_counts = {
        check: count_if(check.offends())
        for check in checks
        if isinstance(check, RowCheck)
    }
    table_queries = [
        partial(count_table_failures, check)
        for check in checks
        if isinstance(check, TableCheck)
    ]
    return (
        [partial(_aggregate_failure_counts, rows, row_check_counts), *table_queries]
        if row_check_counts
        else table_queries
    )


def _aggregate_failure_counts(
    rows: DataFrame, counts: Mapping[Check, Column]
) -> DataFrame:
    names = lit([check.step_name for check in counts])
    return rows.agg(
        names.alias("checks"), array(*counts.values()).alias("failing_rows")
    )


def _any_true(conditions: Sequence[Column]) -> Column:
    return greatest(*conditions, lit(False))
