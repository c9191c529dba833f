"""Warehouse tables backed by Parquet files.

Spark cannot update Parquet files in place, and overwriting a directory while reading it loses data. Each load
therefore writes its own directory, with one chunk per task, then commits a version listing the table's directories:

    <table>/data/[<partition column>=<value>/]_load=<id>/_piece=<number>/part-*.parquet
    <table>/versions/<number>.json

Readers always see a consistent snapshot, and an interrupted load leaves the table unchanged. Spark handles the
rest: file discovery, partition pruning of replaced chunks, and row group skipping based on statistics.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    size,
    sort_array,
    spark_partition_id,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from tidemark.operators.joins import KeySet, key_statistics
from tidemark.operators.marks import HighWaterMark
from tidemark.operators.schema import (
    TEXT,
    conform_to_schema,
    extend_schema,
    named,
    create_empty_df,
    get_column_types,
)
from tidemark.sinks.base import TableLayout, LoadCounts
from tidemark.sinks.staging import validate_folder_name
from tidemark.sinks.versions import BatchId, Version, VersionLog
from tidemark.sources.footers import read_max_values
from tidemark.storage import Storage

# At tens of bytes per row, a range of this size produces one file of roughly 100 MB.
ROWS_PER_RANGE = 2_000_000

# Maximum ratio of chunks to required key ranges before a load is worth compacting.
SPARE_CHUNKS = 16

_LOAD, _PIECE = "_load", "_piece"
_CHUNK_NAME_SQL = f"concat({_LOAD}, '/', {_PIECE})"


class _Load(NamedTuple):
    """The output of one Spark write job. It is not part of the table until a version references it."""

    id: str
    pieces: int
    rows: int
    key_range: tuple

    @property
    def folder(self) -> dict[str, int]:
        return {self.id: self.pieces}


class ParquetTable:
    """A versioned Parquet table at `path`, optionally partitioned by `partition_by`.

    If `key` is set, files are sorted by it, and loads larger than `rows_per_range` are split into key ranges of
    roughly that many rows, regardless of key density. Each partition has its own ranges. An upsert rewrites only
    the chunks that contain a matching key. The key cannot change once the table has been loaded with one. Loads
    with a `BatchId` are idempotent: a batch that was already committed is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        key: str | None = None,
        rows_per_range: int = ROWS_PER_RANGE,
    ):
        if unknown_columns := {partition_by, key} - {None, *schema.names}:
            raise ValueError(
                f"{path} cannot be stored by {unknown_columns.pop()!r}, which is not one of its columns"
            )
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.key = key
        self.rows_per_range = rows_per_range
        # All files use the first file's column order because statistics are looked up by position.
        self._file_schema = schema
        self._own_loads: set[str] = set()
        self._data = f"{self.path}/data"
        self._storage = Storage(spark, path)
        self._versions = VersionLog(self._storage, f"{self.path}/versions")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ParquetTable:
        """Open an existing table using its stored schema and layout."""
        latest = VersionLog(Storage(spark, path), f"{path}/versions").latest()
        if not latest.number:
            raise FileNotFoundError(f"{path} holds no table")
        return cls(
            spark,
            path,
            StructType.fromJson(latest.schema),
            latest.partition_by,
            latest.key,
        )

    def written_layout(self) -> TableLayout | None:
        latest = self._versions.latest()
        return (
            TableLayout(StructType.fromJson(latest.schema), latest.key)
            if latest.number
            else None
        )

    def version(self) -> Version:
        """Return the current version, raising if its layout differs from the requested one."""
        version = self._latest()
        if version.number:
            self._file_schema = StructType.fromJson(version.schema)
        if get_column_types(self._file_schema) != get_column_types(self.schema):
            raise ValueError(
                f"{self.path} is stored as {self._file_schema.simpleString()}"
            )
        return version

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later loads do not affect the result."""
        return self._read(self.version())

    def has_repeats(self, column: str) -> bool:
        values_df = (
            ParquetTable.open(self.spark, self.path)
            .read()
            .select(named(column).alias("value"))
            .dropna()
        )
        return not values_df.groupBy("value").count().filter("count > 1").isEmpty()

    def changes(self, version_number: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows added and the rows removed by a version, reading only the affected chunks.

        Unless the version came from an upsert, rows that were only rewritten to another chunk appear in both.
        """
        before = self._versions.get(version_number - 1)
        after = self._versions.get(version_number)
        removed_df = self._read(
            before,
            ~_is_in(_LOAD, after.loads) | _is_in(_CHUNK_NAME_SQL, after.replaced),
        )
        if not after.upserted:
            return self._read(after, ~_is_in(_LOAD, before.loads)), removed_df
        load_id, key = after.upserted
        upserted_df = self._read(after, col(_LOAD) == load_id)
        return upserted_df, KeySet.of(upserted_df, key).matching(removed_df)

    def high_water_mark(
        self, key: str, updated_column: str | None = None, clock_fallback: bool = False
    ) -> HighWaterMark:
        """Compute the high-water mark from Parquet footer statistics using aggregate pushdown."""
        version = self.version()
        if not version.loads:
            return HighWaterMark()
        scan = partial(self._scan, version)
        columns = [key, updated_column] if updated_column else [key]
        partition_columns = [
            name for name in (self.partition_by, _LOAD, _PIECE) if name
        ]
        mark = HighWaterMark(
            *read_max_values(
                self.spark, self._file_schema, scan, partition_columns, columns
            )
        )
        return mark.or_clock(self.spark) if clock_fallback else mark

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> LoadCounts:
        def apply_append(base: Version) -> tuple[Version, LoadCounts]:
            load = self._write(df)
            return base.changed(load.folder), LoadCounts(load.rows)

        return self._commit(apply_append, batch_id)

    def upsert(
        self, df: DataFrame, key: str, batch_id: BatchId | None = None
    ) -> LoadCounts:
        def apply_upsert(base: Version) -> tuple[Version, LoadCounts]:
            self.key = self.key or key
            # Read the keys back from the written files so that `df` is evaluated only once.
            load, deleted_count = self._write(df, key), 0
            if base.loads:
                base, deleted_count = self._without(
                    base, KeySet(self._rows_of(load), key, load.rows, *load.key_range)
                )
            return replace(
                base.changed(load.folder), upserted=(load.id, key)
            ), LoadCounts(load.rows, deleted_count)

        return self._commit(apply_upsert, batch_id)

    def delete(self, keys_df: DataFrame, key: str) -> LoadCounts:
        def apply_delete(base: Version) -> tuple[Version, LoadCounts]:
            version, deleted_count = (
                self._without(base, KeySet.of(keys_df, key))
                if base.loads
                else (base, 0)
            )
            return version, LoadCounts(0, deleted_count)

        return self._commit(apply_delete, None)

    def overwrite(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Replace all rows. `df` may safely be derived from this table."""
        self._commit(
            lambda base: (self._holding_only(base, df), LoadCounts()), batch_id
        )

    def migrate(
        self, backfill_df: DataFrame | None, defaults: Mapping[str, str]
    ) -> None:
        base = self._latest()
        df = ParquetTable.open(self.spark, self.path).read()
        self._file_schema = self.schema
        if backfill_df is not None:
            df = df.join(backfill_df, self.key, "left")
        migrated_df = df.withColumns(
            {
                name: coalesce(named(name), lit(default))
                for name, default in defaults.items()
            }
        )
        self.publish(
            replace(
                self._holding_only(base, migrated_df),
                number=base.number + 1,
                upserted=None,
            )
        )

    def unused_folders(self) -> list[str]:
        """List directories of replaced data and interrupted loads. Loads keep them because readers may still use them."""
        version = self.version()
        load_paths = [
            path
            for path in self._storage.glob(self._folders("*"))
            if _parse_load_id(path) not in version.loads
        ]
        chunk_patterns = (
            self._folders(*chunk.split("/")) for chunk in version.replaced
        )
        return sorted(
            load_paths
            + [
                path
                for pattern in chunk_patterns
                for path in self._storage.glob(pattern)
            ]
        )

    def retire_replaced_files(self) -> list[str]:
        """Delete the `unused_folders` written by this instance and return the remaining ones."""
        unused_paths = self.unused_folders()
        for path in unused_paths:
            if _parse_load_id(path) in self._own_loads:
                self._storage.remove(path)
        return [
            path for path in unused_paths if _parse_load_id(path) not in self._own_loads
        ]

    def publish(self, version: Version) -> None:
        """Commit `version` to the log. This is the last step of every load and the only one visible to readers."""
        layout = {
            "schema": self._file_schema.jsonValue(),
            "key": self.key,
            "partition_by": self.partition_by,
        }
        self._versions.add(replace(version, **layout))

    def _latest(self) -> Version:
        version = self._versions.latest()
        self.key = self.key or version.key
        if version.number and (version.key or self.key, version.partition_by) != (
            self.key,
            self.partition_by,
        ):
            raise ValueError(
                f"{self.path} is stored with key {version.key!r}, partitioned by {version.partition_by!r}"
            )
        return version

    def _commit(
        self,
        apply_change: Callable[[Version], tuple[Version, LoadCounts]],
        batch_id: BatchId | None,
    ) -> LoadCounts:
        base = self.version()
        if base.has(batch_id):
            return LoadCounts()
        progress = (
            {**base.progress, batch_id.writer: batch_id.number}
            if batch_id
            else base.progress
        )
        version, counts = apply_change(
            replace(base, number=base.number + 1, upserted=None, progress=progress)
        )
        if (
            batch_id
            or not base.number
            or (version.loads, version.replaced) != (base.loads, base.replaced)
        ):
            self.publish(version)
        return counts

    def _holding_only(self, base: Version, df: DataFrame) -> Version:
        return replace(base, loads={}).changed(self._write(df).folder)

    def _without(self, base: Version, keys: KeySet) -> tuple[Version, int]:
        """Rewrite affected chunks without the rows matching `keys`. Return the new version and deleted row count."""
        if keys.is_empty:
            return base, 0
        existing_df = self._scan(base)
        match_counts = dict(
            keys.matching(existing_df).groupBy(expr(_CHUNK_NAME_SQL)).count().collect()
        )
        if not match_counts:
            return base, 0
        # A broadcast join preserves the order of the remaining rows, but a shuffle join does not.
        rewritten_load = self._write(
            keys.others(existing_df.filter(_is_in(_CHUNK_NAME_SQL, match_counts))),
            in_ranges=keys.is_small,
        )
        return base.changed(rewritten_load.folder, match_counts), sum(
            match_counts.values()
        )

    def _write(
        self, df: DataFrame, stats_column: str | None = None, in_ranges: bool = False
    ) -> _Load:
        """Write `df` as is or rebalanced by partition, then range-partition the output only if it is poorly clustered.

        Extracts are already range-partitioned by key. For other inputs, the initial write provides an exact row
        count and avoids evaluating `df` a second time for the range partitioner's sampling pass.
        """
        if self.partition_by and not in_ranges:
            df = conform_to_schema(df, self._file_schema).hint(
                "rebalance", self.partition_by
            )
        initial_load = self._write_pieces(df, stats_column)
        if not self.key:
            return initial_load
        num_ranges = math.ceil(initial_load.rows / self.rows_per_range)
        is_compact = (
            self.partition_by or initial_load.pieces <= num_ranges * SPARE_CHUNKS
        )
        if is_compact and (
            num_ranges <= 1 or in_ranges or self._is_in_ranges(initial_load)
        ):
            return initial_load
        # Use the file row index as a tiebreaker so that a hot key can span multiple ranges.
        range_columns = *map(named, filter(None, [self.partition_by, self.key])), col(
            "_metadata.row_index"
        )
        load = self._write_pieces(
            self._scan(Version(loads=initial_load.folder)).repartitionByRange(
                num_ranges, *range_columns
            ),
            stats_column,
        )
        for path in self._storage.glob(self._folders(initial_load.id)):
            self._storage.remove(path)
        return load

    def _is_in_ranges(self, load: _Load) -> bool:
        """Check that no chunk is oversized and that only a few chunks in a partition overlap at any key.

        Some overlap is allowed because Spark packs small files into one task regardless of their key ranges.
        """
        max_overlap = max(1, int(math.log2(load.pieces)))
        partition_col = (
            named(self.partition_by) if self.partition_by else lit("")
        ).alias("partition")
        chunk_stats_df = (
            self._scan(Version(loads=load.folder))
            .groupBy(partition_col, _PIECE)
            .agg(*key_statistics(self.key))
        )
        min_keys, max_keys = (
            sort_array(collect_list(bound)) for bound in ("low", "high")
        )
        overlaps = zip_with(
            F.slice(min_keys, max_overlap + 1, load.pieces),
            max_keys,
            lambda low, high: low < high,
        )
        within_overlap_limit = size(F.filter(overlaps, lambda overlap: overlap)) == 0
        in_ranges = (
            within_overlap_limit & (F.max("count") <= 2 * self.rows_per_range)
        ).alias("in_ranges")
        return (
            chunk_stats_df.groupBy("partition")
            .agg(in_ranges)
            .filter(~col("in_ranges"))
            .isEmpty()
        )

    def _write_pieces(self, df: DataFrame, stats_column: str | None) -> _Load:
        load_id = uuid.uuid4().hex
        observation = Observation()
        self._own_loads.add(load_id)
        df = conform_to_schema(df, self._file_schema)
        chunk_id = spark_partition_id()
        partition_columns = {_PIECE: chunk_id}
        path = self._folders(load_id)
        if self.partition_by:
            partition_col = named(self.partition_by)
            chunk_id = concat_ws("-", chunk_id, F.hex(xxhash64(partition_col)))
            partition_columns = {
                self.partition_by: partition_col,
                _LOAD: lit(load_id),
                _PIECE: chunk_id,
            }
            path = self._data

        df = df.observe(
            observation,
            *(
                key_statistics(stats_column)
                if stats_column
                else [count("*").alias("count")]
            ),
        )
        df = df.withColumns(partition_columns).sortWithinPartitions(
            *map(named, filter(None, [*partition_columns, self.key]))
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.partitionBy(*partition_columns).mode("append").parquet(path)
        metrics = observation.get
        num_chunks = self._storage.count_matches(self._folders(load_id, "*"))
        if not num_chunks and not self.partition_by:
            self._storage.remove(path)
        return _Load(
            load_id,
            num_chunks,
            metrics["count"],
            (metrics.get("low"), metrics.get("high")),
        )

    def _rows_of(self, load: _Load) -> DataFrame:
        return self._read(Version().changed(load.folder))

    def _read(self, version: Version, chunk_filter: Column | None = None) -> DataFrame:
        if not version.loads:
            return create_empty_df(self.spark, self.schema)
        df = self._scan(version)
        return conform_to_schema(
            df if chunk_filter is None else df.filter(chunk_filter), self.schema
        )

    def _scan(
        self,
        version: Version,
        spark: SparkSession | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a version's rows, including the `_load` and `_piece` partition columns."""
        reader = (spark or self.spark).read.schema(
            extend_schema(schema or self.schema, **{_LOAD: TEXT, _PIECE: TEXT})
        )
        df = reader.option("basePath", self._data).parquet(
            *map(self._folders, version.loads)
        )
        return (
            df.filter(~_is_in(_CHUNK_NAME_SQL, version.replaced))
            if version.replaced
            else df
        )

    def _folders(self, load_id: str, chunk_id: str | None = None) -> str:
        """Return the glob pattern for a load's directories, or for one of its chunks."""
        load_pattern = (
            f"{self._data}/{'*/' if self.partition_by else ''}{_LOAD}={load_id}"
        )
        return f"{load_pattern}/{_PIECE}={chunk_id}" if chunk_id else load_pattern


def _is_in(expression: str, values: Collection[str]) -> Column:
    return (
        expr(f"{expression} IN ({', '.join(map(repr, values))})")
        if values
        else lit(False)
    )


def _parse_load_id(path: str) -> str:
    return path.rpartition(f"{_LOAD}=")[2].partition("/")[0]


@dataclass(frozen=True)
class ParquetWarehouse:
    """A directory of Parquet tables. `partition_by` maps each partitioned table's name to its partition column."""

    spark: SparkSession
    root: str
    partition_by: Mapping[str, str] = field(default_factory=dict)
    rows_per_range: int = ROWS_PER_RANGE

    def table(
        self,
        name: str,
        schema: StructType,
        key: str | None = None,
        run_id: str | None = None,
    ) -> ParquetTable:
        path = f"{self.root}/{validate_folder_name(name)}"
        return ParquetTable(
            self.spark,
            path,
            schema,
            self.partition_by.get(name),
            key,
            self.rows_per_range,
        )
