"""Readers for the landing area, the directory or catalog schema that holds the input tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import DataStreamReader

from optledger.functions.times import timestamp_literal
from optledger.operators.contract import ContractError, extend
from optledger.operators.frames import create_empty_df, union_all
from optledger.sources.feeds import Feed
from optledger.sources.tables import InputTable
from optledger.storage.files import Folder

DEFAULT_ENVIRONMENT = "DEV"


@dataclass(frozen=True)
class Landing:
    """Reader for input tables at `<location>/<name>.parquet`, each a Parquet file or directory.

    `elsewhere` overrides the paths of individual tables. `{env}` in any path is replaced with the
    `environment` prefix, so one definition serves development and production. `stand_ins` maps
    table names to DataFrames that are read instead. `landed_before` filters feeds to the rows
    that arrived before that time; other tables are not filtered.

    If `elsewhere` includes a delivery, such as `loan_contacts_address`, every delivery of that table
    is read as a separate table, and any of them may be missing.
    """

    spark: SparkSession
    location: str
    environment: str = DEFAULT_ENVIRONMENT
    elsewhere: Mapping[str, str] = field(default_factory=dict)
    stand_ins: Mapping[str, DataFrame] = field(default_factory=dict)
    landed_before: datetime | None = None

    def as_of(self, cutoff: datetime) -> "Landing":
        """Return a copy that reads only the feed rows that landed before `cutoff`."""
        return replace(self, landed_before=cutoff)

    def path(self, table: InputTable) -> str:
        """Resolve the table's path for this environment."""
        return self.elsewhere.get(table.name, self._usual_path(table)).replace(
            "{env}", self.environment
        )

    def has(self, table: InputTable) -> bool:
        """Return whether the table currently exists."""
        if self._is_split(table):
            available = self._present_deliveries(table)
            return (
                table.main_delivery in available
                if table.main_delivery
                else bool(available)
            )
        return table.name in self.stand_ins or self._exists(table)

    def can_stream(self, table: InputTable) -> bool:
        """Return whether the table can be read as a stream of new files."""
        if self._is_split(table):
            return all(
                self.can_stream(table.delivery(name))
                for name in self._present_deliveries(table)
            )
        return table.name not in self.stand_ins and self._is_folder(table)

    def read(self, table: InputTable) -> DataFrame:
        """Read the table with its declared schema."""
        if self._is_split(table):
            df = self._joined(table, self.read)
        else:
            df = (
                self.stand_ins[table.name]
                if table.name in self.stand_ins
                else self._as_declared(table)
            )
        if self.landed_before is not None and isinstance(table, Feed):
            df = df.filter(col("landed_at") < timestamp_literal(self.landed_before))
        return df.selectExpr(*table.schema.names)

    def read_or_empty(self, table: InputTable) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing."""
        return (
            self.read(table)
            if self.has(table)
            else create_empty_df(self.spark, table.schema)
        )

    def stream(
        self, table: InputTable, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream of the files that arrive in its directory."""
        if self._is_split(table):
            return self._joined(
                table, lambda delivery: self.stream(delivery, max_files_per_batch)
            )
        # By default Spark ignores files over a week older than the newest one, which could skip late copies.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return self._as_stream(table, reader).selectExpr(*table.schema.names)

    def inspect(self, table: InputTable) -> list[str]:
        """Return the names of the missing table or deliveries, and raise `ContractError` on missing columns.

        Reading with a declared schema returns null for a renamed column, and a null flag can mean
        an opt-in, so a missing column must fail the build.
        """
        if not self.has(table):
            return [table.name]
        if self._is_split(table):
            return [
                missing
                for name in table.deliveries
                for missing in self.inspect(table.delivery(name))
            ]
        actual_df = (
            self.stand_ins[table.name]
            if table.name in self.stand_ins
            else self._as_last_delivered(table)
        )
        actual_columns = {name.lower() for name in actual_df.columns}
        if missing_columns := [
            f"{table.name}.{name}"
            for name in table.schema.names
            if name.lower() not in actual_columns
        ]:
            raise ContractError(missing_columns, [], [])
        deliveries = table.deliveries if isinstance(table, Feed) else ()
        missing = [
            name
            for name in deliveries
            if self.read(table).filter(col("feed") == name).isEmpty()
        ]
        return [f"{table.name} {name}" for name in missing]

    def _is_split(self, table: InputTable) -> bool:
        has_delivery_path = any(
            table.delivery(name).name in self.elsewhere for name in table.deliveries
        )
        return has_delivery_path and table.name not in self.stand_ins

    def _present_deliveries(self, table: InputTable) -> list[str]:
        return [name for name in table.deliveries if self.has(table.delivery(name))]

    def _joined(
        self, table: InputTable, read_fn: Callable[[InputTable], DataFrame]
    ) -> DataFrame:
        """Union the available deliveries. If there are none, the read fails as for any missing table."""
        names = self._present_deliveries(table) or table.deliveries
        delivery_dfs = (
            read_fn(table.delivery(name)).withColumn("feed", lit(name))
            for name in names
        )
        return union_all(extend(df, table.schema) for df in delivery_dfs)

    def _usual_path(self, table: InputTable) -> str:
        return f"{self.location}/{table.name}.parquet"

    def _exists(self, table: InputTable) -> bool:
        return Folder(self.spark, self.path(table)).exists()

    def _is_folder(self, table: InputTable) -> bool:
        return Folder(self.spark, self.path(table)).is_folder()

    def _as_last_delivered(self, table: InputTable) -> DataFrame:
        """Read the most recently modified file, where schema drift appears first."""
        path = self.path(table)
        if not self._is_folder(table):
            return self.spark.read.parquet(path)
        files_df = self.spark.read.format("binaryFile").load(path)
        (latest_file,) = files_df.agg(max_by("path", "modificationTime")).first()
        return (
            self.spark.read.option("basePath", path).parquet(latest_file)
            if latest_file
            else self._as_declared(table)
        )

    def _as_declared(self, table: InputTable) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def _as_stream(self, table: InputTable, reader: DataStreamReader) -> DataFrame:
        return reader.schema(table.schema).parquet(self.path(table))


class CatalogLanding(Landing):
    """Reader for tables or views in the catalog schema `location`; `elsewhere` holds fully qualified names."""

    def _usual_path(self, table: InputTable) -> str:
        return f"{self.location}.{table.name}"

    def _exists(self, table: InputTable) -> bool:
        return self.spark.catalog.tableExists(self.path(table))

    def _is_folder(self, table: InputTable) -> bool:
        return self.spark.catalog.getTable(self.path(table)).tableType != "VIEW"

    def _as_last_delivered(self, table: InputTable) -> DataFrame:
        return self.spark.table(self.path(table))

    def _as_declared(self, table: InputTable) -> DataFrame:
        return self._as_last_delivered(table).to(table.schema)

    def _as_stream(self, table: InputTable, reader: DataStreamReader) -> DataFrame:
        return reader.table(self.path(table)).to(table.schema)


# A job's input location: a directory path or a configured `Landing`.
Location = str | Landing


def get_landing(spark: SparkSession, location: Location) -> Landing:
    """Return the `Landing` for `location`."""
    return location if isinstance(location, Landing) else Landing(spark, location)


def read_table(spark: SparkSession, location: Location, table: InputTable) -> DataFrame:
    """Read a table from the landing area at `location`."""
    return get_landing(spark, location).read(table)
