"""Summary tables maintained incrementally from the changes in each load of a base table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidemark.sinks.parquet import ParquetTable
from tidemark.sinks.versions import BatchId


@dataclass(frozen=True)
class SummaryTable:
    """A materialized aggregate: `table` stores the result of `summarize` over all rows of `base`.

    `summarize` groups by `keys`, and all its other columns must be integer sums, so that they can be
    added and subtracted without drift. `count` names the one that holds the row count.
    """

    base: ParquetTable
    table: ParquetTable
    summarize: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    count: str

    def refresh(self) -> None:
        """Update the aggregates with the rows added to and removed from `base` since the last refresh.

        The summary is committed together with the last base table version it reflects, so each load
        is applied exactly once, even if a job is interrupted.
        """
        applied_version = self.table.version().progress.get(self.base.path, 0)
        latest_version = self.base.version().number
        if applied_version == latest_version:
            return
        measures = [name for name in self.table.schema.names if name not in self.keys]
        partials_df = self.table.read()
        for version in range(applied_version + 1, latest_version + 1):
            added_df, removed_df = map(self.summarize, self.base.changes(version))
            partials_df = partials_df.unionByName(added_df).unionByName(
                removed_df.withColumns({name: -col(name) for name in measures})
            )
        totals_df = partials_df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in measures]
        )
        self.table.overwrite(
            totals_df.filter(col(self.count) != 0),
            BatchId(self.base.path, latest_version),
        )
