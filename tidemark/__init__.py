"""Incrementally sync warehouse tables from an operational database using Spark."""

from tidemark.operators.marks import HighWaterMark
from tidemark.operators.schema import schema_of
from tidemark.plans.spec import Lookup, Match, SpecError, TableSpec
from tidemark.plans.sync import Sync, SyncOptions, SyncResult
from tidemark.sinks.database import DatabaseTable, DatabaseWarehouse
from tidemark.sinks.parquet import ParquetTable, ParquetWarehouse
from tidemark.sinks.staging import StagingArea
from tidemark.sources.database import Database
from tidemark.sources.parquet import ParquetSource

__all__ = [
    "Database",
    "DatabaseTable",
    "DatabaseWarehouse",
    "HighWaterMark",
    "Lookup",
    "Match",
    "ParquetSource",
    "ParquetTable",
    "ParquetWarehouse",
    "SpecError",
    "StagingArea",
    "Sync",
    "SyncOptions",
    "SyncResult",
    "TableSpec",
    "schema_of",
]
