"""High-water marks and the filters that select new and changed rows for incremental loads."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import or_
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, localtimestamp, when

from tidemark.functions.times import time_literal
from tidemark.operators.ranks import nth_smallest
from tidemark.operators.schema import named

KeySpans = tuple[tuple[int, int], ...]

MIN_KEY = -(2**63)


@dataclass(frozen=True)
class HighWaterMark:
    """The maximum key and update timestamp loaded into a target. The two values may come from different rows.

    Both are None for an empty target, and `last_updated` is None for a target without update timestamps.
    """

    last_id: int | None = None
    last_updated: datetime | None = None

    def or_clock(self, spark: SparkSession) -> HighWaterMark:
        """Return the mark with a missing `last_updated` defaulted to the session's current time."""
        if self.last_updated is not None:
            return self
        return replace(
            self, last_updated=spark.range(1).select(localtimestamp()).first()[0]
        )

    def as_instant(self, time_zone: str) -> HighWaterMark:
        """Convert a naive `last_updated` from `time_zone` to UTC. An ambiguous time resolves to the earlier instant."""
        if self.last_updated is None or self.last_updated.tzinfo:
            return self
        return replace(
            self,
            last_updated=self.last_updated.replace(
                tzinfo=ZoneInfo(time_zone), fold=0
            ).astimezone(UTC),
        )

    def rewound(self, lookback: timedelta) -> HighWaterMark:
        """Return the mark with `lookback` subtracted from its timestamp, so that recent changes are read again."""
        if self.last_updated is None:
            return self
        return replace(self, last_updated=self.last_updated - lookback)


def high_water_mark_aggregates(
    key: str, updated_at_column: str | None = None
) -> list[Column]:
    """Return the `last_id` and `last_updated` aggregates used to build a `HighWaterMark`."""
    last_updated = (
        F.max(named(updated_at_column)) if updated_at_column else time_literal(None)
    )
    return [F.max(named(key)).alias("last_id"), last_updated.alias("last_updated")]


def read_high_water_mark(
    target_df: DataFrame, key: str, updated_at_column: str | None = None
) -> HighWaterMark:
    """Collect the mark to the driver, so that filters can use it as literals and be pushed down to the source."""
    return HighWaterMark(
        *target_df.agg(*high_water_mark_aggregates(key, updated_at_column)).first()
    )


@dataclass(frozen=True)
class ChangeFilter:
    """Predicates that select the source rows beyond a high-water mark.

    A table without a `changed` column is insert-only and is filtered by key alone. `inclusive` also
    selects rows whose timestamp equals the mark's. If `key_spans` is set, the selection is limited
    to rows within those inclusive (min, max) key ranges and rows with a null key.
    """

    mark: HighWaterMark
    key: str
    changed: str | None = None
    inclusive: bool = False
    key_spans: KeySpans | None = None

    @property
    def is_new(self) -> Column:
        if self.mark.last_id is None:
            return lit(True)
        return named(self.key) > self.mark.last_id

    @property
    def is_changed(self) -> Column:
        if self.changed is None:
            return lit(False)
        updated_at = named(self.changed)
        last_updated = time_literal(self.mark.last_updated)
        if self.mark.last_updated is None:
            return updated_at.isNotNull()
        return (
            updated_at >= last_updated if self.inclusive else updated_at > last_updated
        )

    @property
    def takes(self) -> Column:
        """A predicate that is true for new and changed rows, and false or null otherwise."""
        is_new_or_changed = self.is_new | self.is_changed
        key_col = named(self.key)
        if self.key_spans is None:
            return is_new_or_changed
        return is_new_or_changed & reduce(
            or_, (key_col.between(*span) for span in self.key_spans), key_col.isNull()
        )

    @property
    def reason(self) -> Column:
        """The change type: `new` or `changed` for a row beyond the mark, and null otherwise."""
        return when(self.is_new, "new").when(self.is_changed, "changed")


def cap_new_rows(
    batch_df: DataFrame, key: str, mark: HighWaterMark, limit: int
) -> DataFrame:
    """Keep all changed rows of a batch, and only the `limit` new rows with the smallest keys.

    Excluded new rows will still be beyond the next high-water mark. Changed rows might not be, so
    they are never capped. Rows that share a key are never split across batches, so the result
    can exceed the limit.
    """
    cutoff = nth_smallest(batch_df.filter(ChangeFilter(mark, key).is_new), key, limit)
    if cutoff is None:
        cutoff = mark.last_id
    return batch_df.filter(named(key).isNull() | (named(key) <= cutoff))
