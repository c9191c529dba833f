"""Joins that co-partition lookup tables with a large table's key ranges to avoid reshuffling it for each lookup.

Regular joins shuffle the table once per lookup, wider each time, and leave it unclustered, so writing it by key
takes another copy and shuffle. Here it is shuffled once, into ranges of its own key. Each range receives the lookup
rows for the distinct join keys it references, so a hot key is spread across the ranges like any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tidemark.operators.narrowing import is_large
from tidemark.operators.schema import named

# Each range is joined by one task, which needs about a hundred megabytes to sort this many rows.
ROWS_PER_TASK = 1_000_000

# Fewer ranges would limit parallelism to one or two tasks.
_MIN_RANGES = 3

_RANGE, _PLACE = "_range", "_place"


@dataclass(frozen=True)
class KeyRanges:
    """A range partitioning of the numeric column `key` at ascending `bounds`. Null keys go to the first range."""

    key: str
    bounds: Sequence[float]

    def join(
        self, df: DataFrame, *lookups: tuple[DataFrame, list[str]], how: str = "inner"
    ) -> DataFrame:
        """Inner or left join `df` to each (lookup table, join keys) pair, using one partition per range.

        The bounds do not affect the result. `df` is read again for each lookup and must not change between reads.
        """
        bucketed_df = self._with_range(df)
        joined_df = self._gathered(bucketed_df)
        for lookup_df, join_keys in lookups:
            range_lookup_df = (
                bucketed_df.select(_RANGE, *join_keys)
                .distinct()
                .join(lookup_df, join_keys)
            )
            # Both sides are already partitioned by range, so this join needs no further shuffle.
            joined_df = joined_df.join(
                self._gathered(range_lookup_df), [_RANGE, *join_keys], how
            )
        return joined_df.drop(_RANGE)

    def _with_range(self, df: DataFrame) -> DataFrame:
        input_df = df.withColumn(
            _PLACE, coalesce(named(self.key).cast("double"), lit(-math.inf))
        )
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.bounds, math.inf],
            inputCol=_PLACE,
            outputCol=_RANGE,
        )
        return (
            bucketizer.transform(input_df)
            .withColumn(_RANGE, col(_RANGE).cast("int"))
            .drop(_PLACE)
        )

    def _gathered(self, bucketed_df: DataFrame) -> DataFrame:
        return bucketed_df.repartitionById(len(self.bounds) + 1, _RANGE)


def find_key_ranges(df: DataFrame, key: str) -> KeyRanges | None:
    """Return ranges of about `ROWS_PER_TASK` rows each, even for sparse keys, or None if there are too few ranges."""
    num_ranges = math.ceil(df.count() / ROWS_PER_TASK) if is_large(df) else 0
    if num_ranges < _MIN_RANGES:
        return None
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    bounds = sorted(
        set(
            df.select(named(key).alias("key")).approxQuantile(
                "key", probabilities, 0.05 / num_ranges
            )
        )
    )
    return KeyRanges(key, bounds) if len(bounds) + 1 >= _MIN_RANGES else None
