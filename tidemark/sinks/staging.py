"""Staging area where each batch is persisted as CSV files before it is loaded."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split_part
from pyspark.sql.types import StructType

from tidemark.operators.merge import union_all
from tidemark.operators.schema import create_empty_df
from tidemark.sources.csv_files import (
    DATA_FILE_PREFIX,
    SUCCESS_MARKER,
    LOADER_FILE_GLOB,
    read_csv,
    write_csv,
    write_loader_csv,
)
from tidemark.storage import Storage

# Spark ignores folders that start with `_` or `.`, and treats other punctuation in paths as special characters.
_FOLDER_NAME_PATTERN = re.compile(r"[^\W_][\w.-]*|-\d+")


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:6]}"


def validate_folder_name(name: str) -> str:
    if not _FOLDER_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} cannot be used as the name of a folder")
    return name


class LoaderFiles(NamedTuple):
    """A run's data file `paths` and their common `prefix`, which excludes marker files and failed task output."""

    prefix: str
    paths: Sequence[str]


class StagingArea:
    """Stores each run in a write-once folder, `<root>/<table>/<run id>`, that is retained after the load."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("the staging area needs a folder")
        self.spark = spark
        self.root = root.rstrip("/")
        self._storage = Storage(spark, root)
        self._written: set[str] = set()
        self._own_replaced: set[str] = set()

    def folder(self, table: str, run_id: str) -> str:
        return f"{self._table_folder(table)}/{validate_folder_name(run_id)}"

    def write(
        self, df: DataFrame, table: str, run_id: str, for_loader: bool = False
    ) -> int:
        """Stage a run and return its row count. Fails if the run is already staged."""
        row_count = (write_loader_csv if for_loader else write_csv)(
            df, self.folder(table, run_id)
        )
        self._written.add(self.folder(table, run_id))
        return row_count

    def read(self, table: str, run_id: str, schema: StructType) -> DataFrame:
        """Read a single run, which must be fully staged."""
        return self._read([self._finished(table, run_id)], schema)

    def loader_files(self, table: str, run_id: str) -> LoaderFiles | None:
        """Return the files of a completed run, or None if it was not staged in bulk loader format."""
        paths = self._storage.glob(
            f"{self._finished(table, run_id)}/{LOADER_FILE_GLOB}"
        )
        return (
            LoaderFiles(f"{paths[0].rpartition('/')[0]}/{DATA_FILE_PREFIX}", paths)
            if paths
            else None
        )

    def write_runs(self, df: DataFrame, table: str, run_column: str) -> None:
        """Stage multiple runs in one pass. If any of them is already staged, none are added."""
        incoming_path = f"{self._table_folder(table)}/_incoming-{new_run_id()}"
        write_csv(
            df.hint("rebalance", run_column), incoming_path, folder_per=run_column
        )

        partition_folders = self._storage.glob(f"{incoming_path}/{run_column}=*")
        destinations = [
            self.folder(table, folder.rpartition("=")[2])
            for folder in partition_folders
        ]
        if existing := [
            folder for folder in destinations if self._storage.exists(folder)
        ]:
            raise FileExistsError(
                f"{len(existing)} of the runs are already staged, such as {existing[0]}"
            )
        for folder, destination in zip(partition_folders, destinations):
            self._storage.write_text(f"{folder}/{SUCCESS_MARKER}", "")
            self._storage.rename(folder, destination)
        self._written.update(destinations)

    def replace_runs(self, df: DataFrame, table: str, run_column: str) -> None:
        """Overwrite the staged runs that appear in `df`. If interrupted, call `finish_replacing` to recover."""
        replacement_path = f"{self._table_folder(table)}/_replacing-{new_run_id()}"
        write_csv(
            df.hint("rebalance", run_column), replacement_path, folder_per=run_column
        )
        self.finish_replacing(table)

    def finish_replacing(self, table: str) -> None:
        """Swap in all fully written replacements, moving the runs they replace to backup folders."""
        for marker in self._storage.glob(
            f"{self._table_folder(table)}/_replacing-*/{SUCCESS_MARKER}"
        ):
            for folder in self._storage.glob(f"{marker.rpartition('/')[0]}/*=*"):
                destination = self.folder(table, folder.rpartition("=")[2])
                if not self._storage.exists(f"{folder}/{SUCCESS_MARKER}"):
                    self._storage.write_text(f"{folder}/{SUCCESS_MARKER}", "")
                if self._storage.exists(destination):
                    backup_path = (
                        f"{self._table_folder(table)}/_replaced-{new_run_id()}"
                    )
                    self._storage.rename(destination, backup_path)
                    if destination in self._written:
                        self._own_replaced.add(backup_path)
                self._storage.rename(folder, destination)

    def retire_replaced_runs(self, table: str) -> list[str]:
        """Delete backups of runs staged by this instance. Return the other backups, which are left to their owners."""
        while self._own_replaced:
            self._storage.remove(self._own_replaced.pop())
        return self._storage.glob(f"{self._table_folder(table)}/_replaced-*")

    def finished_runs(self, table: str) -> list[str]:
        markers = self._storage.glob(
            f"{self._table_folder(table)}/[^_]*/{SUCCESS_MARKER}"
        )
        return [marker.split("/")[-2] for marker in markers]

    def read_runs(self, table: str, schema: StructType) -> DataFrame:
        """Read all completed runs, adding a `run_id` column derived from the folder name."""
        folders = [self.folder(table, run_id) for run_id in self.finished_runs(table)]
        if not folders:
            return create_empty_df(self.spark, schema).withColumn(
                "run_id", lit(None).cast("string")
            )
        df = self._read(folders, schema, path_column="run_id")
        return df.withColumn("run_id", split_part("run_id", lit("/"), lit(-2)))

    def _finished(self, table: str, run_id: str) -> str:
        folder = self.folder(table, run_id)
        if not self._storage.exists(f"{folder}/{SUCCESS_MARKER}"):
            raise FileNotFoundError(f"{folder} holds no finished run")
        return folder

    def _read(
        self, folders: Sequence[str], schema: StructType, path_column: str | None = None
    ) -> DataFrame:
        by_format: dict[bool, list[str]] = {}
        for folder in folders:
            by_format.setdefault(
                self._storage.count_matches(f"{folder}/{LOADER_FILE_GLOB}") > 0, []
            ).append(folder)
        return union_all(
            read_csv(self.spark, paths, schema, path_column, for_loader)
            for for_loader, paths in by_format.items()
        )

    def _table_folder(self, table: str) -> str:
        return f"{self.root}/{validate_folder_name(table)}"
