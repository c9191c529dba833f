"""Working directory for the tables and files written by a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.plans.sync import Sync, SyncOptions
from tidemark.session import new_shared_path
from tidemark.sinks.parquet import ParquetTable, ParquetWarehouse
from tidemark.sinks.staging import StagingArea
from tidemark.sources.base import Source
from tidemark.storage import Storage


class Workspace:
    """Stores tables in `<path>/warehouse`, batches in `<path>/staging` and streaming files in `<path>/stream`.

    The path must not exist yet, since every job creates its own tables. It defaults to
    a new directory under the session's shared directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if path and Storage(spark, path).exists(path):
            raise FileExistsError(f"{path} exists; a job needs a new folder to work in")
        self.spark = spark
        self.path = path.rstrip("/") if path else new_shared_path(spark, "job")
        self.warehouse = ParquetWarehouse(spark, f"{self.path}/warehouse")
        self.staging = StagingArea(spark, f"{self.path}/staging")
        self.stream_folder = f"{self.path}/stream"

    def sync(self, source: Source, options: SyncOptions = SyncOptions()) -> Sync:
        return Sync(source, self.warehouse, self.staging, options)

    def table(
        self, name: str, schema: StructType, key: str | None = None
    ) -> ParquetTable:
        return self.warehouse.table(name, schema, key)

    def store(self, name: str, df: DataFrame, key: str | None = None) -> ParquetTable:
        """Write `df` to a new table, range-partitioned by `key` if given, and return the table."""
        table = self.table(name, df.schema, key)
        table.append(df)
        return table
