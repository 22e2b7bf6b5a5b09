"""Helpers for reading a corpus and joining operator results back to its rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json

from optledger.operators.keyed import first_per_key
from optledger.storage.files import Folder

_SMALL_TASK_BYTES = 4 << 20


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read the `documents` table, repartitioning across all cores if it is too small for Spark to split."""
    path = f"{location}/documents.parquet"
    documents = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(parallelism)
        if Folder(spark, path).size() < parallelism * _SMALL_TASK_BYTES
        else documents
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def optional_column(documents: DataFrame, name: str) -> Column:
    """Return the named column cast to string, or a null column if it is missing."""
    return (
        (col(name) if name in documents.columns else lit(None))
        .cast("string")
        .alias(name)
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and `text` with nulls replaced by empty strings."""
    return documents.select(col("doc_id").cast("long"), text_or_empty())


def row_key() -> Column:
    """Build the document join key. Unlike `doc_id`, it is never null and distinguishes texts that share an ID."""
    doc_id = col("doc_id").cast("long")
    text_hash = F.hash(text_or_empty())
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias("row_key")


def nest_rows_with_key(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `row_key` and nest all original columns in a `row` struct to avoid name collisions."""
    return documents.select(row_key(), struct("*").alias("row"), *extra_columns)


def select_unique_rows_by_key(
    documents: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return the documents whose `row_key` is in `selected_keys`, deduplicated by ID and text."""
    deduplicated = first_per_key(
        nest_rows_with_key(documents),
        ["row_key"],
        [to_json(col("row").dropFields("text"))],
    )
    return deduplicated.join(
        selected_keys.select("row_key"), "row_key", "left_semi"
    ).select("row.*")
