"""Quarantine rows that violate a table's constraints in a held-rows table, and retry them on every later run.

The high-water mark soon advances past a rejected row, and the source may fix the row without updating its change
timestamp, so held rows are refetched by key. They are written before the target load and released only after it,
so an interruption at any point loses no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tidemark.operators.joins import join_grouped, anti_join
from tidemark.operators.marks import ChangeFilter, HighWaterMark
from tidemark.operators.merge import upsert
from tidemark.operators.schema import TEXT, extend_schema, named
from tidemark.plans.limits import first_violation_reason
from tidemark.plans.spec import Keep, TableSpec
from tidemark.sinks.base import Target
from tidemark.sources.base import Source

# Columns for the rejection reason and the ID of the first run that rejected the key.
HELD_REASON = "held_reason"
HELD_SINCE = "held_since"


def build_held_rows_schema(spec: TableSpec) -> StructType:
    return extend_schema(spec.schema, **{HELD_REASON: TEXT, HELD_SINCE: TEXT})


class HeldRowsHandler:
    """Manages the held-rows table for a single run.

    Held rows are refetched from the source on construction, before the batch is read. A later read could return a
    change timestamp that advances the high-water mark past changes missing from the batch.
    """

    def __init__(self, spec: TableSpec, held_table: Target, source: Source, keep: Keep):
        self._spec = spec
        self._held = held_table
        self._keep = keep
        self._key = spec.target_key
        self._waiting = keep(held_table.read().select(named(self._key), HELD_SINCE))
        self._retried = spec.rows_with_keys(source, self._waiting, keep)

    def count_beyond(self, mark: HighWaterMark) -> int:
        """Count the held rows that still qualify as new under the high-water mark."""
        return self._waiting.filter(ChangeFilter(mark, self._key).is_new).count()

    def sift(self, batch_df: DataFrame, run_id: str) -> tuple[DataFrame, DataFrame]:
        """Validate the batch and the retried rows, quarantine the failures, and return (accepted, rejected)."""
        checked_df = upsert(self._retried, self._keep(batch_df), self._key)
        checked_df = checked_df.withColumn(
            HELD_REASON, first_violation_reason(self._spec.limits)
        )
        held_since_df = self._waiting.groupBy(named(self._key)).agg(
            F.min(HELD_SINCE).alias(HELD_SINCE)
        )
        rejected_df = join_grouped(
            checked_df.filter(col(HELD_REASON).isNotNull()),
            held_since_df,
            self._key,
            "left",
        )
        rejected_df = self._keep(rejected_df.fillna({HELD_SINCE: run_id}))
        self._held.upsert(rejected_df, self._key)
        return (
            checked_df.filter(col(HELD_REASON).isNull()).drop(HELD_REASON),
            rejected_df,
        )

    def release_all_but(self, rejected_df: DataFrame) -> None:
        """Delete the held rows that have now been loaded or no longer exist in the source."""
        self._held.delete(anti_join(self._waiting, rejected_df, self._key), self._key)
