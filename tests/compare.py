"""Helpers for comparing a job's output with its reference SQL query."""

import io
import math
import re
from collections import Counter
from collections.abc import Callable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(location: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the landing area."""
    connection = duckdb.connect()
    for table_path in Path(location).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def query(statement: str, location: str | Path) -> list[tuple]:
    """Run a SQL statement against a landing area and return its rows."""
    with connect(location) as connection:
        return connection.sql(statement).fetchall()


def parametrize_jobs(statements: Mapping[Callable, str]) -> pytest.MarkDecorator:
    """Run a test once for each `job` and its SQL `statement`."""
    return pytest.mark.parametrize(
        ("job", "statement"),
        statements.items(),
        ids=[job.__name__ for job in statements],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if `df` has already been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns shuffled in the physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", output.getvalue(), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples, counting duplicates and ignoring order."""
    return Counter(map(tuple, df.collect()))


def assert_matches_sql(df: DataFrame, statement: str, location: str | Path) -> None:
    """Assert that column names, types and rows match the SQL result. Only doubles are compared with a tolerance."""
    with connect(location) as connection:
        result = connection.sql(statement)
        assert df.dtypes == [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(result.columns, result.types)
        ]
        expected = Counter(result.fetchall())
    actual = to_multiset(df)
    extra = sorted((actual - expected).elements(), key=_exact_part)
    missing = sorted((expected - actual).elements(), key=_exact_part)
    assert len(extra) == len(
        missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} lacking {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def _exact_part(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
