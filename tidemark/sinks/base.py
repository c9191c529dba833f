"""Common interfaces for warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.operators.marks import HighWaterMark


class LoadCounts(NamedTuple):
    added: int = 0
    removed: int = 0


class TableLayout(NamedTuple):
    """A table's stored schema and its key, if one was recorded."""

    schema: StructType
    key: str | None


class Target(Protocol):
    """A table with atomic loads, so its high-water mark never reflects a partial batch.

    A missing table is treated as empty and created on the first load.
    """

    schema: StructType

    def read(self) -> DataFrame: ...

    def written_layout(self) -> TableLayout | None:
        """Return the stored layout, which may differ from the requested one, or None if the table does not exist."""

    def has_repeats(self, column: str) -> bool:
        """Return whether `column` contains duplicate non-null values."""

    def high_water_mark(
        self, key: str, updated_column: str | None = None, clock_fallback: bool = False
    ) -> HighWaterMark: ...

    def append(self, df: DataFrame) -> LoadCounts:
        """Append `df` without checking for existing keys."""

    def upsert(self, df: DataFrame, key: str) -> LoadCounts:
        """Delete existing rows whose key appears in `df`, then insert all rows of `df`."""

    def delete(self, keys_df: DataFrame, key: str) -> LoadCounts:
        """Delete rows whose key appears in `keys_df`."""

    def migrate(
        self, backfill_df: DataFrame | None, defaults: Mapping[str, str]
    ) -> None:
        """Migrate the table to `schema`, which may only add or widen columns. Readers never see a partial backfill.

        `backfill_df` holds unique keys and the new columns. Nulls in those columns are filled from `defaults`.
        """


class Warehouse(Protocol):
    def table(
        self, name: str, schema: StructType, key: str, run_id: str | None = None
    ) -> Target: ...
