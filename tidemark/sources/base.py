"""Common interface for all data sources."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import DataFrame

from tidemark.operators.marks import ChangeFilter
from tidemark.operators.narrowing import find_covering_spans, in_spans
from tidemark.operators.ranks import nth_smallest_with_found_flag
from tidemark.operators.schema import select_columns


class LookupFilter(NamedTuple):
    """Selects the rows of a table whose integer `key` appears in the column of the same name in `batch`.

    `scattered` means the keys are spread across the whole table, so range filters would prune nothing. Selected
    rows must also match a row of each DataFrame in `also` on the columns with the same names.
    """

    key: str
    batch: DataFrame
    scattered: bool = False
    also: Sequence[DataFrame] = ()

    @property
    def tables(self) -> list[DataFrame]:
        """The DataFrames in which every selected row must have a match. The first contains `key`."""
        other_dfs = [df for df in self.also if df is not self.batch]
        return [
            (
                self.batch
                if len(other_dfs) < len(self.also)
                else select_columns(self.batch, [self.key])
            ),
            *other_dfs,
        ]


class Source(Protocol):
    """A data source. File-based sources only need to implement `table` and `extract`.

    If the data can change between reads (`stands_still` is False), rows are materialized before they are reused.
    """

    stands_still: ClassVar[bool] = True

    def table(self, name: str) -> DataFrame:
        """Return the full table. The read is lazy, so this can also be used to check the schema."""

    def extract(self, name: str, change_filter: ChangeFilter) -> DataFrame:
        """Read the rows that match `change_filter` in parallel. An empty watermark selects all rows."""

    def lookup(self, name: str, lookup_filter: LookupFilter) -> DataFrame:
        """Return the rows that match `lookup_filter`, or a superset if further filtering has no benefit."""
        df = self.table(name)
        return (
            df
            if lookup_filter.scattered
            else df.filter(
                in_spans(
                    lookup_filter.key,
                    find_covering_spans(lookup_filter.batch, lookup_filter.key),
                )
            )
        )

    def looking_up(
        self, name: str, lookup_filter: LookupFilter
    ) -> AbstractContextManager[DataFrame]:
        """Run `lookup` as a context manager. Unless `stands_still` is set, the result is only valid in the block."""
        return nullcontext(self.lookup(name, lookup_filter))

    def nth_new_key(self, name: str, change_filter: ChangeFilter, n: int) -> int | None:
        """Return the `n`-th smallest key above the watermark without fetching rows, or None if there are fewer."""
        key, found = nth_smallest_with_found_flag(
            self.table(name).filter(change_filter.is_new), change_filter.key, n
        )
        return key if found else None
