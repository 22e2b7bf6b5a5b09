"""A versioned Parquet table with atomic commits and snapshot isolation.

Plain Parquet has no transactions, so files are never modified in place. Spark writes to a new directory
under `data/`, partitioned by source and bucket, and a small manifest under `versions/` then lists the
directories that make up the table. An interrupted write leaves only orphan files. Concurrency control
is optimistic: a write based on a stale version is rejected.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from optledger.operators.contract import enforce_contract, extend
from optledger.operators.frames import create_empty_df
from optledger.storage.files import Folder, Journal

# A source id, or None for rows without one and for all rows of a table not partitioned by source.
PartitionId = int | None

# The bucket for immutable rows.
FINAL_PARTITION = -1
# Bucket by write task. This avoids a shuffle, creates no extra files and colocates the rows
# of each load, so updating recent rows doesn't rewrite older ones.
TASK_PARTITION_EXPR = "spark_partition_id() % 256"


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the empty table before its first write."""

    number: int
    schema: StructType
    folders: Mapping[str, PartitionId] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def sources(self) -> set[PartitionId]:
        return set(self.folders.values())

    def sources_changed_since(self, earlier: "Version") -> set[PartitionId]:
        return {source for _, source in self.folders.items() ^ earlier.folders.items()}


def bucket_of(folder: str) -> int:
    """Parse the bucket number from a partition directory path."""
    return int(folder.partition("/bucket=")[2] or 0)


class Table:
    """A versioned Parquet table at `path`.

    With a `contract`, every write must include its columns, and any extra columns must already be in the
    table. A contract may add columns, which are null in older rows. With `by_source`, the table is
    partitioned by `source_system_id`. The SQL expression `bucket` defines subpartitions, which are the
    unit of rewrite. The `notes` passed to a write are metadata committed with the rows. They persist
    until a later write changes them, and steps use them to track progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        contract: StructType | None = None,
        *,
        by_source: bool = False,
        bucket: str = TASK_PARTITION_EXPR,
    ):
        self.spark = spark
        self.contract = contract
        self.by_source = by_source
        self.bucket = bucket
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, self._folder / "versions")
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._journal.last_number() > 0

    def version(self, number: int | None = None) -> Version:
        """Return version `number`, or the current version by default."""
        number = self._journal.last_number() if number is None else number
        if number == 0:
            return Version(0, self.contract or StructType())
        manifest = self._journal.read(number)
        stored_schema = StructType.fromJson(manifest["schema"])
        added_columns = [
            column
            for column in self.contract or ()
            if column.name not in stored_schema.names
        ]
        return Version(
            number,
            StructType([*stored_schema, *added_columns]),
            manifest["folders"],
            manifest["notes"],
        )

    def folders(
        self, version: Version, sources: Collection[PartitionId] | None = None
    ) -> list[str]:
        """List a version's partition directories, optionally filtered by source."""
        return [
            name
            for name, source in version.folders.items()
            if self._covers(sources, source)
        ]

    def read(
        self,
        sources: Collection[PartitionId] | None = None,
        *,
        number: int | None = None,
    ) -> DataFrame:
        """Read a snapshot, optionally filtered by source. Later writes don't affect the DataFrame."""
        version = self.version(number)
        return self.read_folders(version, self.folders(version, sources))

    def read_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets, pruning all other files."""
        version = self.version()
        return self.read_folders(
            version, (name for name in version.folders if bucket_of(name) in buckets)
        )

    def read_folders(self, version: Version, folders: Iterable[str]) -> DataFrame:
        """Read the given partition directories with the version's schema."""
        paths = [self._folder / name for name in folders]
        if not paths:
            return create_empty_df(self.spark, version.schema)
        return self.spark.read.schema(version.schema).parquet(*paths)

    def count(self, sources: Collection[PartitionId] | None = None) -> int:
        """Count the rows in `read(sources)`. This uses Parquet metadata and scans no columns."""
        return self.read(sources).count() if self.version().folders else 0

    def size(self) -> int:
        """Return the total size in bytes of the current version's files."""
        return sum(map(self._folder.size, self.version().folders))

    def as_sql(self, number: int | None = None) -> str:
        """Return a SQL relation that reads a version, e.g. for use in a view definition."""
        version = self.version(number)
        if not version.folders:
            return f"(SELECT inline(CAST(array() AS array<{version.schema.simpleString()}>)))"
        return f"parquet.`{self.path}/{{{','.join(version.folders)}}}`"

    def overwrite(
        self,
        rows: DataFrame,
        sources: Collection[PartitionId] | None = None,
        *,
        base: Version | None = None,
        **notes: Any,
    ) -> int:
        """Overwrite the rows that `read(sources)` returns at version `base`, by default the current one.

        Returns the number of rows written.
        """
        base = base or self.version()
        schema, new_folders, row_count = self._write(base, rows)
        if unexpected_sources := {
            source
            for source in new_folders.values()
            if not self._covers(sources, source)
        }:
            raise ValueError(
                f"rows of sources {unexpected_sources} were written in place of sources {set(sources)}"
            )
        self._commit(base, schema, self.folders(base, sources), new_folders, notes)
        return row_count

    def append(
        self, rows: DataFrame, *, base: Version | None = None, **notes: Any
    ) -> int:
        """Append rows and return the number written."""
        return self.exchange(base or self.version(), (), rows, **notes)

    def exchange(
        self,
        base: Version,
        folders: Collection[str],
        rows: DataFrame,
        retained_df: DataFrame | None = None,
        **notes: Any,
    ) -> int:
        """Replace `folders` with the new `rows` plus the existing rows in `retained_df`; return the new row count."""
        schema, new_folders, row_count = self._write(base, rows, retained_df)
        self._commit(base, schema, folders, new_folders, notes)
        return row_count

    def drop_sources(self, sources: Collection[PartitionId]) -> None:
        """Drop the partitions of the given sources. This is a metadata-only operation."""
        if not self.by_source:
            raise ValueError(f"{self.path} is not split by source")
        base = self.version()
        if dropped_folders := self.folders(base, sources):
            self._commit(base, base.schema, dropped_folders, {}, {})

    def unused_folders(self, keep: Collection[int]) -> list[str]:
        """List the partition directories not referenced by any version number in `keep`."""
        referenced_folders = {
            name for number in keep for name in self.version(number).folders
        }
        all_folders = [
            name
            for write_dir in self._folder.names("data/*")
            for name in self._parts_of(f"data/{write_dir}")
        ]
        return [
            self._folder / name
            for name in all_folders
            if name not in referenced_folders
        ]

    def _covers(
        self, sources: Collection[PartitionId] | None, source: PartitionId
    ) -> bool:
        if sources is None:
            return True
        return source in sources if self.by_source else len(sources) > 0

    def _write(
        self, base: Version, rows: DataFrame, retained_df: DataFrame | None = None
    ) -> tuple[StructType, dict[str, PartitionId], int]:
        if self.contract is not None:
            enforce_contract(
                rows.drop(*set(base.schema.names) - set(self.contract.names)),
                self.contract,
            )
        rows = extend(rows, base.schema)
        flagged_df = rows.selectExpr("*", "true AS _is_new")
        if retained_df is not None:
            flagged_df = flagged_df.unionByName(retained_df, allowMissingColumns=True)
        write_dir = f"data/{base.number + 1:010d}-{uuid4().hex[:12]}"
        observation = Observation()
        # Partition by a copy of the id so it stays in the files and each directory can be read on its own.
        partition_exprs = (
            f"{'source_system_id' if self.by_source else repr('all')} AS source",
            f"{self.bucket} AS bucket",
        )
        output_df = (
            flagged_df.observe(observation, F.count("_is_new").alias("new"))
            .drop("_is_new")
            .selectExpr("*", *partition_exprs)
        )
        output_df.write.partitionBy("source", "bucket").parquet(
            self._folder / write_dir
        )
        return rows.schema, self._parts_of(write_dir), observation.get["new"]

    def _parts_of(self, write_dir: str) -> dict[str, PartitionId]:
        paths = self._folder.paths(f"{write_dir}/source=*/bucket=*")
        partition_values = (
            path.split("/")[-2].removeprefix("source=") for path in paths
        )
        return {
            path: int(value) if value[-1].isdigit() else None
            for path, value in zip(paths, partition_values)
        }

    def _commit(
        self,
        base: Version,
        schema: StructType,
        dropped_folders: Collection[str],
        new_folders: Mapping[str, PartitionId],
        notes: Mapping[str, Any],
    ) -> None:
        retained_folders = {
            name: base.folders[name]
            for name in sorted(base.folders.keys() - dropped_folders)
        }
        manifest = {
            "folders": {**retained_folders, **new_folders},
            "notes": {**base.notes, **notes},
            "schema": schema.jsonValue(),
        }
        self._journal.add(base.number + 1, manifest)
