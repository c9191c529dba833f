"""Partition a database table into key ranges with roughly equal row counts.

Equal-width ranges leave most connections idle when keys are skewed. Instead, the database builds a histogram of
rows per key band, and oversized bands are subdivided and recounted in batches. Only the histogram is fetched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import batched
from typing import NamedTuple

# The number of sub-bands per oversized band, and the maximum number of bands split in one query.
BANDS_PER_SPLIT = 256
SPLITS_PER_QUERY = 32

# Stop splitting a band once it contains at most this fraction of the target rows per range.
BALANCE_TOLERANCE = 0.1


class Band(NamedTuple):
    low: int
    high: int
    rows: int


def find_balanced_upper_bounds(
    run_query: Callable[[str], Iterable[Sequence]],
    query: str,
    key: str,
    num_ranges: int,
) -> list[int]:
    """Return the inclusive upper bound of each key range, in ascending order.

    Returns fewer than `num_ranges` bounds if there are too few distinct keys, and none if there are no keys.
    `query` is a SELECT statement, `key` is one of its columns, already quoted, and `run_query` executes SQL.
    """

    def count_rows_by_band(band_expr: str, condition: str) -> list[Band]:
        keys_query = f"SELECT {key} AS k, {band_expr} AS band FROM ({query}) selected WHERE {condition}"
        counts = run_query(
            f"SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n FROM ({keys_query}) banded GROUP BY band"
        )
        return [Band(*map(int, row)) for row in counts]

    # Start with separate bands for negative and non-negative keys, so that subtracting two keys cannot overflow.
    pending = count_rows_by_band(
        f"CASE WHEN {key} < 0 THEN 0 ELSE 1 END", f"{key} IS NOT NULL"
    )
    rows_per_range = sum(band.rows for band in pending) / num_ranges
    bands = []

    def is_oversized(band: Band) -> bool:
        return (
            num_ranges > 1
            and band.rows > max(1, rows_per_range * BALANCE_TOLERANCE)
            and band.low < band.high
        )

    while pending:
        bands += [band for band in pending if not is_oversized(band)]
        batches = batched(sorted(filter(is_oversized, pending)), SPLITS_PER_QUERY)
        pending = [
            sub_band
            for batch in batches
            for sub_band in count_rows_by_band(*_build_band_split_sql(key, batch))
        ]

    bands.sort()
    upper_bounds: list[int] = []
    cumulative_rows = 0
    for band in bands[:-1]:
        cumulative_rows += band.rows
        if (
            cumulative_rows >= rows_per_range * (len(upper_bounds) + 1)
            and len(upper_bounds) < num_ranges - 1
        ):
            upper_bounds.append(band.high)
    return upper_bounds + [band.high for band in bands[-1:]]


def _build_band_split_sql(key: str, bands: Sequence[Band]) -> tuple[str, str]:
    """Build SQL for a key's sub-band index and a predicate matching `bands`, which must be in ascending order."""
    cases, predicates = [], []
    for index, band in enumerate(bands):
        width = (band.high - band.low) // BANDS_PER_SPLIT + 1
        # Databases that use floating-point division can round the highest keys up into an extra band.
        offset = index * (BANDS_PER_SPLIT + 1)
        cases.append(
            f"WHEN {key} <= {band.high} THEN {offset} + FLOOR(({key} - ({band.low})) / {width})"
        )
        predicates.append(f"({key} >= {band.low} AND {key} <= {band.high})")
    # The outer bounds let the database use an index on the key even if it cannot use one for OR predicates.
    outer_bounds = f"{key} >= {bands[0].low} AND {key} <= {bands[-1].high}"
    return (
        f"CASE {' '.join(cases)} ELSE -1 END",
        f"{outer_bounds} AND ({' OR '.join(predicates)})",
    )
