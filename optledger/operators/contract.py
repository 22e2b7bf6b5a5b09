"""Column contracts. They look at schemas only, so a breach is found before any job starts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


class ContractError(ValueError):
    """A frame's column names or types are not the agreed ones."""

    def __init__(self, missing: list[str], extra: list[str], mistyped: list[str]):
        self.missing = sorted(missing)
        self.extra = sorted(extra)
        self.mistyped = sorted(mistyped)
        findings = {
            "missing": self.missing,
            "extra": self.extra,
            "mistyped": self.mistyped,
        }
        super().__init__(
            "; ".join(
                f"{kind} columns: {', '.join(names)}"
                for kind, names in findings.items()
                if names
            )
        )


def enforce_contract(rows: DataFrame, contract: StructType) -> DataFrame:
    """The rows in the contract's column order, or a `ContractError`. Nothing is cast."""
    names = rows.columns
    missing = [name for name in contract.names if name not in names]
    extra = [
        name
        for at, name in enumerate(names)
        if name not in contract.names or name in names[:at]
    ]
    mistyped = _find_type_mismatches(rows.schema, contract)
    if missing or extra or mistyped:
        raise ContractError(missing, extra, mistyped)
    return rows if names == contract.names else rows.select(*contract.names)


def extend(rows: DataFrame, stored: StructType) -> DataFrame:
    """Fit rows to a stored table that may gain columns but never drops or retypes one.

    Stored columns come first, null where the rows lack them; new columns follow.
    """
    if mistyped := _find_type_mismatches(rows.schema, stored):
        raise ContractError([], [], mistyped)
    names = rows.columns
    if names[: len(stored)] == stored.names:
        return rows
    absent = {
        field.name: lit(None).cast(field.dataType)
        for field in stored
        if field.name not in names
    }
    added = [name for name in names if name not in stored.names]
    return rows.withColumns(absent).select(*stored.names, *added)


def _find_type_mismatches(actual: StructType, expected: StructType) -> list[str]:
    return [
        field.name
        for field in actual
        if field.name in expected.names
        and field.dataType.simpleString()
        != expected[field.name].dataType.simpleString()
    ]
