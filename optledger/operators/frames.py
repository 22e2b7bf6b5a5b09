"""Small helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    least,
    lit,
    sequence,
)
from pyspark.sql.types import StructType

_COPIES_PER_ARRAY = 10_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema. The optimizer eliminates joins and unions with it."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*nulls).filter("false")


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of settings or results, using Arrow to avoid starting a Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    columns = [list(values) for values in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters.

    Predicate pushdown would inline the expression into every filter on the column. The optimizer
    cannot do that with generator output, even if the generator yields a single value.
    """
    return df.withColumn(name, explode(array(value)))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, exploding in chunks to bound array size."""
    num_copies = col(count_col)
    max_chunk_size = lit(_COPIES_PER_ARRAY)
    chunk_size = least(num_copies - col("_made"), max_chunk_size).cast("int")
    return (
        df.filter(num_copies > 0)
        .withColumn("_made", explode(sequence(lit(0), num_copies - 1, max_chunk_size)))
        .withColumn("_copy", explode(array_repeat(lit(0), chunk_size)))
        .drop(count_col, "_made", "_copy")
    )
