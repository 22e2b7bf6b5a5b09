"""Load the source registry from a manually maintained CSV file."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, format_string, raise_error, when

from optledger.model import REGISTRY_SCHEMA
from optledger.storage.table import Table

# Spreadsheet-style CSV: a header row, quotes escaped by doubling, and no whitespace trimming.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry CSV with its declared schema, treating empty fields as null.

    The read fails on a type mismatch, a header that doesn't match the schema, or a missing or
    duplicate id. A duplicate id would duplicate the source's rows in the serving view.
    """
    strict_options = {"mode": "FAILFAST", "enforceSchema": "false", "multiLine": "true"}
    registry_df = (
        spark.read.schema(REGISTRY_SCHEMA)
        .options(**CSV_OPTIONS, **strict_options)
        .csv(path)
    )
    is_unique = (
        count("source_system_id").over(Window.partitionBy("source_system_id")) == 1
    )
    id_error = raise_error(
        format_string("source id %s must be listed exactly once", "source_system_id")
    )
    return registry_df.withColumn(
        "source_system_id", when(is_unique, col("source_system_id")).otherwise(id_error)
    )


def load_registry_csv(table: Table, path: str) -> int:
    """Overwrite the registry table from the CSV. The table is unchanged if any row is invalid."""
    return table.overwrite(read_registry_csv(table.spark, path))
