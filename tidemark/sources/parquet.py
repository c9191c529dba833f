"""Source for tables stored as Parquet files, such as a database dump.

Spark prunes row groups by key but not by `TIMESTAMP_NTZ`, so a plain "new or changed" filter would cause a full scan.
Extracts therefore push the timestamp filter down to the Parquet reader, or first locate candidate rows cheaply.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from tidemark.functions.times import truncate_to_date
from tidemark.operators.marks import ChangeFilter
from tidemark.operators.narrowing import find_covering_spans, in_spans, is_large
from tidemark.operators.schema import DATE, extend_schema, named
from tidemark.sources.base import Source
from tidemark.sources.time_pushdown import get_time_pushdown_options


@dataclass(frozen=True)
class ParquetSource(Source):
    """Reads table `t` from `<folder>/t.parquet`, unless `file_names` overrides the file name.

    Tables listed in `schemas` use that schema; all others infer it from their files. For tables partitioned by
    change date (see `write_by_change_date`), `change_dates` gives the partition column. A run then reads only
    the partitions that contain rows past its high-water mark.

    With `skip_by_time`, other large tables are pruned to the row groups and pages whose statistics show a new key or
    a later change. The change timestamp column must then have the same case-sensitive name in all of a table's files.
    """

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    schemas: Mapping[str, StructType] = field(default_factory=dict)
    change_dates: Mapping[str, str] = field(default_factory=dict)
    skip_by_time: bool = False

    def table(self, name: str) -> DataFrame:
        return self._read(name, {})

    def extract(self, name: str, changes: ChangeFilter) -> DataFrame:
        df = self.table(name)
        delta_df = df.filter(changes.takes)
        if changes.changed is None or changes.mark.last_id is None:
            return delta_df
        if name in self.change_dates:
            return delta_df.filter(
                _incremental_partition_filter(
                    df, named(self.change_dates[name]).cast(DATE), changes
                )
            )
        if not is_large(df):
            return delta_df
        if (
            self.skip_by_time
            and (recent_df := self._changed_since_mark(name, changes)) is not None
        ):
            # `coalesce` prevents pushdown of the key predicates, which would override the timestamp filter.
            is_update = coalesce(
                changes.takes & ~coalesce(changes.is_new, lit(False)), lit(False)
            )
            return recent_df.filter(is_update).unionByName(
                delta_df.filter(changes.is_new)
            )
        # Scan only the key and change timestamp first, to avoid reading the other columns for unchanged key ranges.
        return delta_df.filter(
            in_spans(changes.key, find_covering_spans(delta_df, changes.key))
            | named(changes.key).isNull()
        )

    def _changed_since_mark(self, name: str, changes: ChangeFilter) -> DataFrame | None:
        """Return a superset of the changed rows, or None if timestamp pushdown is not possible."""
        if (since := changes.mark.last_updated) is None:
            return None
        start_time = (
            since
            if changes.inclusive or since == datetime.max
            else since + timedelta(microseconds=1)
        )
        options = get_time_pushdown_options(
            self.spark, self._path(name), changes.changed, start_time
        )
        return self._read(name, options) if options else None

    def _read(self, name: str, options: Mapping[str, str]) -> DataFrame:
        reader = self.spark.read.options(**options)
        if name in self.schemas:
            partition_cols = {self.change_dates.get(name)} - {
                None,
                *self.schemas[name].names,
            }
            reader = reader.schema(
                extend_schema(self.schemas[name], **dict.fromkeys(partition_cols, DATE))
            )
        return reader.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{self.file_names.get(name, name)}.parquet"


def write_by_change_date(
    df: DataFrame, path: str, timestamp_col: str, partition_col: str = "change_date"
) -> None:
    """Write `df` to a new directory `path`, partitioned by the date of `timestamp_col`, with a partition for nulls."""
    df.withColumn(partition_col, truncate_to_date(named(timestamp_col))).hint(
        "rebalance", partition_col
    ).write.partitionBy(partition_col).parquet(path)


def _incremental_partition_filter(
    df: DataFrame, date_col: Column, changes: ChangeFilter
) -> Column:
    """Build a filter for partitions from the high-water mark onward, plus older or null ones that contain a new key.

    A new row can have any change timestamp, including null. The lookup for these rows uses the files' key statistics.
    """
    since = changes.mark.last_updated
    is_recent = date_col.isNotNull()
    if since:
        # The same instant may fall on the previous day in the time zone used to partition the dump.
        is_recent &= date_col >= since.date() - timedelta(days=1 if since.tzinfo else 0)
    late_dates = [
        date
        for (date,) in df.filter(~is_recent & changes.is_new)
        .select(date_col)
        .distinct()
        .collect()
    ]
    return (
        is_recent
        | date_col.isin([date for date in late_dates if date])
        | (date_col.isNull() & (None in late_dates))
    )
