"""Hadoop file system operations that Spark's reader and writer don't provide."""

import json
from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another run is modifying, or has just modified, the same tables."""


class Folder:
    """A directory on the cluster's file system, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def is_folder(self) -> bool:
        """Return whether the path is a directory. The path must exist."""
        return self._files.getFileStatus(self._at("")).isDirectory()

    def uri(self) -> str:
        """Return the fully qualified URI, for clients that don't know the cluster's default file system."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        )

    def size(self, name: str = "") -> int:
        """Return the recursive size in bytes of this path or its child `name`, which must exist."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def modified_times(self, pattern: str) -> dict[str, float]:
        """Map the base name of each glob match to its modification time in epoch seconds."""
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in self._glob(pattern)
        }

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob."""
        return [entry.getPath().getName() for entry in self._glob(pattern)]

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the entries that match a glob."""
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in self._glob(pattern)
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last item of `names(pattern)`, or None, without fetching the others from the JVM."""
        entries = self._glob(pattern)
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Write a new file, failing if it already exists."""
        self._write(name, text, overwrite=False)

    def make(self, name: str) -> None:
        """Create a subdirectory and any missing parents."""
        self._files.mkdirs(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if the destination exists or the rename fails."""
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"cannot rename {self / name} to {new_name}")

    def reserve(self, prefix: str) -> "OwnEntry":
        """Return a handle to a new, unique path in this directory."""
        return OwnEntry(self, prefix)

    def _write(self, name: str, text: str, *, overwrite: bool) -> None:
        stream = self._files.create(self._at(name), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._at(pattern)) or []


class OwnEntry:
    """A uniquely named file or directory owned by this run. The library never deletes any other path."""

    def __init__(self, parent: Folder, prefix: str):
        self._parent = parent
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = parent / self.name

    def write(self, text: str) -> None:
        """Create or overwrite the file with `text`."""
        self._parent._write(self.name, text, overwrite=True)

    def remove(self) -> None:
        self._parent._files.delete(self._parent._at(self.name), True)


class Journal:
    """An append-only log of numbered JSON files. Records are immutable and written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest record number, or 0 if the log is empty."""
        name = self._folder.last_name("*.json")
        return int(name.removesuffix(".json")) if name else 0

    def read(self, number: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(self._name(number)))

    def add(self, number: int, record: Mapping[str, Any]) -> None:
        temp_file = self._folder.reserve("_draft")
        self._folder.create(temp_file.name, json.dumps(record, indent=1))
        try:
            self._folder.rename(temp_file.name, self._name(number))
        except FileExistsError as error:
            temp_file.remove()
            raise ConcurrentWriteError(
                f"another run has written record {number} in {self._folder.path}"
            ) from error

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
