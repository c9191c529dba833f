"""Prefilters that reduce a large table to roughly the rows a batch references, before any shuffle.

Clustered keys, such as those of recent orders, are covered by a few spans (key ranges) that are pushed down for data
skipping. Scattered keys use a Bloom filter. Both keep every matching row and may return false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    floor,
    lit,
    log1p,
    shiftright,
    shiftrightunsigned,
    signum,
    xxhash64,
)

from tidemark.operators.schema import named, quoted

MAX_SPANS = 32

# A scan skips whole pages of rows, so a narrower gap between two spans would save nothing.
MIN_GAP = 1_000

# Histogram bucket width as a fraction of key magnitude, so 64-bit keys need fewer than 18,000 buckets.
_BAND_WIDTH = 0.005

# A bucket that spans more than this many keys per row is sparse and may contain a gap, so it is subdivided.
_DENSE_KEYS = 4
_FINE_BANDS = 4_096

# The Bloom filter has 2 ** 20 words of 64 bits. With five million keys, its false positive rate is about 1%.
BLOOM_WORD_BITS = 20
_BITS_PER_KEY = 5


def is_large(rows: DataFrame) -> bool:
    """Check if the optimizer's size estimate exceeds the broadcast threshold. Sources of unknown size count as large."""
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) > max(broadcast_threshold, 0)


def find_covering_spans(rows: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return at most `MAX_SPANS` ascending (min, max) ranges that cover the integer values of `key`.

    The widest gaps are excluded, so a few outliers do not stretch a span over the whole table. This takes one
    aggregation, unless the keys are close together relative to their magnitude, like time-based or prefixed ids. Then
    the spans are split into equal-width buckets and aggregated again, which repeats only if they shrink substantially.
    """
    keys_df = rows.select(named(key).alias("key")).dropna()
    key_col = col("key")
    key_as_double = key_col.cast("double")
    bucket = floor(signum(key_as_double) * log1p(F.abs(key_as_double)) / _BAND_WIDTH)
    while True:
        bucket_stats_df = keys_df.groupBy(bucket).agg(
            F.min(key_col), F.max(key_col), F.count("*")
        )
        buckets = {
            (int(low), int(high)): count
            for _, low, high, count in bucket_stats_df.collect()
        }
        spans = _split_at_widest_gaps(sorted(buckets))
        total_width = sum(high - low for low, high in spans)
        sparse_widths = (
            high - low
            for (low, high), count in buckets.items()
            if high - low > MIN_GAP + _DENSE_KEYS * count
        )
        if max(sparse_widths, default=0) * MAX_SPANS <= total_width:
            return spans
        bucket = key_col - key_col % (total_width // _FINE_BANDS + 1)


def _split_at_widest_gaps(buckets: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    gaps = [
        (high, low) for (_, high), (low, _) in pairwise(buckets) if low - high > MIN_GAP
    ]
    gap_edges = sorted(
        edge
        for gap in nlargest(MAX_SPANS - 1, gaps, key=lambda gap: gap[1] - gap[0])
        for edge in gap
    )
    edges = [buckets[0][0], *gap_edges, buckets[-1][1]] if buckets else []
    return list(zip(edges[::2], edges[1::2]))


def in_spans(key: str, spans: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate for `key` being within any of `spans`, which Spark pushes down to Parquet and JDBC scans."""
    return expr(spans_to_sql(quoted(key), spans))


def spans_to_sql(key: str, spans: Sequence[tuple[int, int]]) -> str:
    """Render the `in_spans` predicate as standard SQL. `key` must already be quoted."""
    return (
        " OR ".join(f"({key} >= {low:d} AND {key} <= {high:d})" for low, high in spans)
        or "1 = 0"
    )


def might_match(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys` on all columns of `keys` using a Bloom filter, allowing false positives.

    Each key sets a few bits of one word. The table of words has a bounded size regardless of the number of keys,
    so it is broadcast and rows are filtered on the map side. Too many keys only raise the false positive rate.
    """
    return _bloom_join(rows, keys, "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that `might_match` drops, which are guaranteed to have no match in `keys`."""
    return _bloom_join(rows, keys, "left_anti")


def _bloom_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    # Cast first, because equal values only have the same hash if they have the same type.
    key_hash = xxhash64(
        *(
            named(name).try_cast(rows.schema[name].dataType.simpleString())
            for name in keys.columns
        )
    )
    word_index = shiftrightunsigned(key_hash, 64 - BLOOM_WORD_BITS)
    bit_offsets = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)

    bloom_filter_df = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return rows.join(broadcast(bloom_filter_df), might_contain, how)
