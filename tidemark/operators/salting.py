"""Salted joins that spread the rows of a hot key across many tasks.

Adaptive query execution only splits partitions of hundreds of megabytes, and the rows of one key
compress so well that it can miss the skew. Here the keys with a large share of a table's rows are detected
in one pass. Their rows are salted, and their few lookup rows are replicated for every salt value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tidemark.operators.narrowing import is_large

# A key is hot if it has at least this share of the rows, so a table has at most a hundred hot keys.
HOT_SHARE = 0.01
NUM_SALTS = 64

_SALT_COLUMN = "_salt"
_MAX_TRACKED_KEYS = 4_096


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot values of the join columns `on`. `row_id` names the row identifier used for salting.

    Without a `row_id` column, the salt is derived from each row's position in its partition.
    """

    on: list[str]
    row_id: str | None
    hashes: Sequence[int] = ()

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join on `on`. The result does not depend on which keys are hot."""
        if not self.hashes:
            return df.join(lookup_df, self.on, how)
        # Cast first, because equal values only have the same hash if they have the same type.
        is_hot = xxhash64(
            *[col(name).try_cast(df.schema[name].dataType) for name in self.on]
        ).isin(self.hashes)
        row_id = col(self.row_id) if self.row_id else monotonically_increasing_id()
        salt = when(is_hot, pmod(F.hash(row_id), lit(NUM_SALTS))).otherwise(0)
        all_salts = explode(sequence(lit(0), when(is_hot, NUM_SALTS - 1).otherwise(0)))
        joined_df = df.withColumn(_SALT_COLUMN, salt).join(
            lookup_df.withColumn(_SALT_COLUMN, all_salts), [*self.on, _SALT_COLUMN], how
        )
        return joined_df.drop(_SALT_COLUMN)


def find_hot_keys(df: DataFrame, *keys: list[str], row_id: str | None) -> list[HotKeys]:
    """Find the hot values of each of `keys`, including null, in one pass with a frequent-items sketch.

    The pass is skipped only for a table that is known to be small enough to broadcast. It scans `df`
    an extra time, so data from a live database should be snapshotted first.
    """
    if not is_large(df):
        return [HotKeys(join_keys, row_id) for join_keys in keys]

    def approx_top_hashes(join_keys: list[str]) -> Column:
        return call_function(
            "approx_top_k",
            xxhash64(*join_keys),
            lit(round(1 / HOT_SHARE)),
            lit(_MAX_TRACKED_KEYS),
        )

    total_rows, *top_hashes_per_key = df.agg(
        F.count("*"), *map(approx_top_hashes, keys)
    ).first()
    min_count = max(HOT_SHARE * total_rows, NUM_SALTS)
    return [
        HotKeys(
            join_keys,
            row_id,
            [key_hash for key_hash, count in top_hashes if count >= min_count],
        )
        for join_keys, top_hashes in zip(keys, top_hashes_per_key)
    ]
