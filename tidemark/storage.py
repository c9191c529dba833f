"""Utilities for listings, marker files and small text files on any file system configured in Spark."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


class Storage:
    """Wraps the Hadoop file system that contains `root`. Never overwrites existing files."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last path of `glob(pattern)` without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().toString() if statuses else None

    def count_matches(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def rename(self, source: str, destination: str) -> None:
        """Move a completed file or directory to its final path, which must not already exist."""
        if self.exists(destination):
            raise FileExistsError(destination)
        target = self._path(destination)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._path(source), target):
            raise OSError(f"could not rename {source} to {destination}")

    def remove(self, path: str) -> None:
        """Delete a file or directory. Callers must only pass paths they wrote during the current run."""
        self._fs.delete(self._path(path), True)

    def _matches(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._path(pattern)) or []
