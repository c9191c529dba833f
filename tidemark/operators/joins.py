"""Skew-aware joins that adaptive query execution (AQE) can split when one key has a large share of the rows.

AQE splits a skewed partition of a shuffle join across many tasks, but only if
both sides come directly from the join's own shuffles and the next step does not group by the same
key. A join of two scans or of two earlier joins already has that plan shape. The functions here
preserve it when one side has just been aggregated.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
)

from tidemark.functions.times import time_literal
from tidemark.operators.narrowing import (
    find_covering_spans,
    in_spans,
    is_large,
    might_match,
)
from tidemark.operators.schema import select_columns, named, quoted
from tidemark.session import ScratchSpace

# A hash table of this many fixed-width keys takes a few tens of megabytes.
BROADCAST_KEYS = 1_000_000

_WORD_BITS = 64


def prepare_for_skew_join(grouped_df: DataFrame, key: str) -> DataFrame:
    """Prepare a DataFrame that was just grouped by `key` for a join with one that may be skewed on that key.

    Spark would otherwise reuse the aggregation's shuffle for the join and be unable to split the skewed partition.
    Wrapping the key in a no-op expression forces a new shuffle of the grouped side, which is the smaller one.
    """
    return grouped_df.withColumn(
        key, expr(f"IF({quoted(key)} IS NULL, NULL, {quoted(key)})")
    )


def join_grouped(
    df: DataFrame, grouped_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be skewed on `key`, to a DataFrame that was just grouped by that key."""
    return df.join(
        prepare_for_skew_join(grouped_df, key if isinstance(key, str) else key[0]),
        key,
        how,
    )


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key exists in `other_df`. Null keys never match."""
    return select_columns(
        join_grouped(df, select_columns(other_df, [key]).distinct(), key, "left_semi"),
        df.columns,
    )


def anti_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key is not in `other_df`. Null keys never match, so those rows are kept."""
    return select_columns(
        join_grouped(df, select_columns(other_df, [key]).distinct(), key, "left_anti"),
        df.columns,
    )


def find_missing_keys(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of the integer `key` that are in `df` but not in `other_df`.

    Adjacent keys are packed into 64-bit bitmaps on the map side, so only the bitmaps are shuffled.
    """
    key_col, zero = named(key), lit(0).cast("long")
    bit_offset = pmod(key_col, lit(_WORD_BITS))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_offset.cast("int"))

    def to_bitmaps(input_df: DataFrame, wanted: Column, found: Column) -> DataFrame:
        non_null_df = input_df.filter(key_col.isNotNull())
        return non_null_df.select(
            (key_col - bit_offset).alias("first"),
            wanted.alias("wanted"),
            found.alias("found"),
        )

    bitmaps = (
        to_bitmaps(df, bit_mask, zero)
        .union(to_bitmaps(other_df, zero, bit_mask))
        .groupBy("first")
    )
    missing_df = bitmaps.agg(
        bit_or("wanted").bitwiseAND(bitwise_not(bit_or("found"))).alias("bits")
    ).filter("bits != 0")
    missing_offsets = F.filter(
        sequence(lit(0), lit(_WORD_BITS - 1)), lambda i: getbit("bits", i) == 1
    )
    missing_key = (col("first") + col("place")).cast(df.schema[key].dataType)
    return missing_df.withColumn("place", explode(missing_offsets)).select(
        missing_key.alias(key)
    )


def bitmap_anti_join(
    df: DataFrame, other_df: DataFrame, key: str, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Like `anti_join`, for integer keys that mostly exist in `other_df`. Shuffles little more than the unmatched rows.

    The missing keys are used twice. If `df` is cached, Spark also computes them twice unless `scratch` stores them.
    """
    if not is_large(df):
        return select_columns(
            df.join(select_columns(other_df, [key]), key, "left_anti"), df.columns
        )
    missing_keys_df = find_missing_keys(df, other_df, key)
    if scratch:
        missing_keys_df = scratch.keep(missing_keys_df)
    # Force a sort-merge join: Spark estimates the keys' size from their bitmaps and might broadcast far too many.
    unmatched_df = might_match(df, missing_keys_df).join(
        missing_keys_df.hint("merge"), key, "left_semi"
    )
    return df.filter(named(key).isNull()).unionByName(unmatched_df)


def key_statistics(key: str) -> list[Column]:
    """Return the count, min and max aggregates used to build a `KeySet`."""
    return [
        F.count("*").alias("count"),
        F.min(quoted(key)).alias("low"),
        F.max(quoted(key)).alias("high"),
    ]


@dataclass(frozen=True)
class KeySet:
    """The keys of a batch, with statistics for efficient lookups in a much larger table.

    The min/max range, or the covering spans for a large table, is pushed down to the scan to skip other row groups.
    Up to `BROADCAST_KEYS` keys are broadcast to avoid shuffling the table. Larger key sets use a shuffle join.
    """

    batch: DataFrame
    key: str
    count: int
    low: Any
    high: Any

    @classmethod
    def of(cls, batch_df: DataFrame, key: str) -> KeySet:
        return cls(batch_df, key, *batch_df.agg(*key_statistics(key)).first())

    @property
    def is_empty(self) -> bool:
        return self.low is None

    @property
    def is_small(self) -> bool:
        return (
            isinstance(self._key_type, NumericType | DateType)
            and self.count <= BROADCAST_KEYS
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` without shuffling it. The result has every matching row and may include false positives."""
        # A plain literal would interpret a naive timestamp in the time zone of the Python process.
        to_literal = (
            time_literal if isinstance(self._key_type, TimestampNTZType) else lit
        )
        in_range_df = df.filter(
            named(self.key).between(to_literal(self.low), to_literal(self.high))
        )
        if isinstance(self._key_type, IntegralType) and is_large(df):
            in_range_df = df.filter(
                in_spans(self.key, find_covering_spans(self.batch, self.key))
            )
        return (
            self._broadcast_join(in_range_df, "left_semi")
            if self.is_small
            else in_range_df
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is in this set."""
        candidates_df = self.candidates(df)
        return (
            candidates_df
            if self.is_small
            else semi_join(candidates_df, self.batch, self.key)
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in this set."""
        if self.is_small:
            return self._broadcast_join(df, "left_anti")
        return anti_join(df, self.batch, self.key)

    @property
    def _key_type(self) -> DataType:
        return self.batch.schema[self.key].dataType

    def _broadcast_join(self, df: DataFrame, how: str) -> DataFrame:
        return select_columns(
            df.join(broadcast(select_columns(self.batch, [self.key])), self.key, how),
            df.columns,
        )
