"""Data quality check definitions and severities for each layer."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull

from optledger.model import BUSINESS_KEY, CHANNELS, COMMUNICATION_TYPES, DECISIONS
from optledger.monitoring.run_log import ERROR, WARN
from optledger.quality import rules

STAGING_LAYER = "staging"
TARGET_LAYER = "target"
VIEW_LAYER = "view"

ALLOWED_VALUES = {
    "channel": CHANNELS,
    "communication_type": COMMUNICATION_TYPES,
    "decision": DECISIONS,
}


@dataclass(frozen=True)
class Check:
    """A data quality check on one layer."""

    layer: str
    name: str
    severity: str
    column: str | None = None

    @property
    def label(self) -> str:
        """The check's name within its layer."""
        return f"{self.name}_{self.column}" if self.column else self.name

    @property
    def step_name(self) -> str:
        """The check's name in the run log."""
        return f"{self.layer}_{self.label}"


@dataclass(frozen=True, kw_only=True)
class RowCheck(Check):
    """A row-level check defined by a violation predicate. All row checks on a layer share one scan."""

    offends: Callable[[], Column]


@dataclass(frozen=True, kw_only=True)
class TableCheck(Check):
    """A table-level check that queries the layer and the registry, and passes if the result is empty."""

    findings: Callable[[DataFrame, DataFrame], DataFrame]


def not_null(layer: str, *columns: str, severity: str = ERROR) -> list[RowCheck]:
    """Build a not-null check for each column."""
    return [
        RowCheck(layer, "not_null", severity, name, offends=partial(isnull, name))
        for name in columns
    ]


def accepted_values(layer: str, *columns: str) -> list[RowCheck]:
    """Build an accepted-values check for each column."""
    return [
        RowCheck(
            layer,
            "accepted_values",
            ERROR,
            name,
            offends=partial(rules.is_unlisted, name, ALLOWED_VALUES[name]),
        )
        for name in columns
    ]


def _required_column_checks(layer: str) -> list[RowCheck]:
    """Build the shared not-null checks. A null `source_identifier` only warns, as many privacy requests have no ID."""
    return [
        *not_null(layer, *BUSINESS_KEY, "etl_timestamp"),
        *not_null(layer, "source_identifier", severity=WARN),
    ]


STAGING_CHECKS = (
    *_required_column_checks(STAGING_LAYER),
    *not_null(STAGING_LAYER, "decision"),
    *accepted_values(STAGING_LAYER, "channel", "communication_type", "decision"),
    RowCheck(STAGING_LAYER, "phone_key_format", WARN, offends=rules.is_malformed_phone),
)

SOURCE_REGISTERED = TableCheck(
    TARGET_LAYER, "source_registered", ERROR, findings=rules.unregistered
)
ONE_ACTIVE_PER_KEY = TableCheck(
    TARGET_LAYER,
    "one_active_per_key",
    ERROR,
    findings=lambda target, _: rules.find_duplicate_active_keys(target),
)

# The target stores raw records and may hold any decision; decisions must be valid in the view instead.
TARGET_CHECKS = (
    *_required_column_checks(TARGET_LAYER),
    *not_null(TARGET_LAYER, "active"),
    *accepted_values(TARGET_LAYER, "channel", "communication_type"),
    SOURCE_REGISTERED,
    ONE_ACTIVE_PER_KEY,
    TableCheck(TARGET_LAYER, "source_coverage", WARN, findings=rules.silent_sources),
    RowCheck(TARGET_LAYER, "group_present", WARN, offends=rules.lacks_group),
)

VIEW_CHECKS = (
    *not_null(VIEW_LAYER, "object_key", "decision", "consent_end_date"),
    *accepted_values(VIEW_LAYER, "channel", "decision"),
    RowCheck(
        VIEW_LAYER, "invalid_contact_keys", ERROR, offends=rules.is_malformed_contact
    ),
    RowCheck(VIEW_LAYER, "end_before_start", WARN, offends=rules.ends_before_start),
    TableCheck(
        VIEW_LAYER,
        "view_duplicates",
        WARN,
        findings=lambda view, _: rules.find_served_duplicates(view),
    ),
)

ALL_CHECKS = (*STAGING_CHECKS, *TARGET_CHECKS, *VIEW_CHECKS)
