"""Detection of periodic word runs, such as repetition loops in generated text, by sparse dynamic programming.

Two equal words a given lag apart are a match on that lag's diagonal. Each text is scanned once. For each word, its
earlier occurrences are looked up and the match streak on each of their diagonals is extended, so only matches are
visited. A streak as long as its lag is a run with that period, and is emitted when it ends. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, explode
from pyspark.sql.pandas.types import from_arrow_type

from tidemark.llm.columns import expand_struct
from tidemark.llm.spans import merge_spans, remove_word_spans
from tidemark.llm.word_hashes import GOLDEN, mix64, compute_ngram_hashes


class Run(NamedTuple):
    start: int
    length: int
    period: int


_RUNS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))
_COLLAPSE_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("runs", _RUNS_TYPE), ("n_dropped", pa.int64())]
)


def collapse_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Collapse each run in `text` to its first period, and add `runs` and `n_dropped` (the number of words removed).

    A run is a maximal periodic span of at least `min_length` words and two periods. Its `period` is the smallest
    distance at which all its words repeat. All runs are found, including overlapping and nested ones, and are sorted
    by `start` (a 0-based word offset) and then by period. Words are compared exactly, and each dropped word is
    removed together with its trailing whitespace.

    Null and empty texts have no runs and are unchanged. Rows are processed independently, regardless of id. Memory is
    linear in the text length. Each word's lookback is limited to about twice the length of the repeated span around
    it, so a long table with few distinct words takes roughly linear time, as does a run with many repeats. The
    remaining cost is one step per pair of equal words within a few periods of a run.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    min_streak = (min_length + 1) // 2

    @arrow_udf(from_arrow_type(_COLLAPSE_RESULT_TYPE))
    def collapse_udf(texts: pa.Array) -> pa.Array:
        results = (
            (
                _collapse_runs(text.as_py(), min_length)
                if _has_duplicates(ngram_hashes)
                else (text.as_py(), [], 0)
            )
            for text, (_, ngram_hashes) in zip(
                texts, compute_ngram_hashes(texts, min_streak)
            )
        )
        return pa.array(results, _COLLAPSE_RESULT_TYPE)

    # Spark cannot call a Python UDF on an expression with lambdas, so explode prevents inlining a derived text column.
    return expand_struct(
        docs.withColumn("text", explode(array("text"))), collapse_udf("text")
    )


def find_runs(words: np.ndarray, min_length: int) -> Iterator[Run]:
    """Yield each periodic run in an integer sequence as soon as it ends."""
    active_lags = _ActiveLags(words, min_length)
    open_runs = {}
    for pos, earlier_positions in _iter_earlier_occurrences(
        words, _compute_period_bounds(words, min_length)
    ):
        for start, period in list(open_runs.items()):
            if words[pos] != words[pos - period]:
                yield Run(start, pos - start, open_runs.pop(start))
        for start, lag in active_lags.advance(
            pos, earlier_positions, min(open_runs.items(), default=None)
        ):
            # Multiples of a period cover the same span and never reach the required length before the period does.
            open_runs.setdefault(start, lag)
    for start, period in open_runs.items():
        yield Run(start, len(words) - start, period)


class _ActiveLags:
    """Tracks the lags at which the previous word matched, and the match streak length for each."""

    def __init__(self, words: np.ndarray, min_length: int):
        lags = np.arange(len(words))
        self._words = words
        self._needed = np.maximum(lags, min_length - lags)
        self._active = lags[:0]
        self._streak = np.zeros_like(lags)
        self._inside: tuple[int, int] | None = None

    def advance(
        self,
        pos: int,
        earlier_positions: np.ndarray,
        current_run: tuple[int, int] | None,
    ) -> list[tuple[int, int]]:
        """Record a word's matches and return (start, lag) for each span that just reached the required length.

        `current_run` is the (start, period) of a run that the word continues. Matches in its middle periods are
        skipped: while the run lasts, their streaks either duplicate it or are shorter than its period.
        """
        if current_run:
            start, period = current_run
            low, high = earlier_positions.searchsorted((start + period, pos - period))
            earlier_positions = np.concatenate(
                (earlier_positions[:low], earlier_positions[high:])
            )
        lags = pos - earlier_positions
        streaks = self._streak[lags] + 1
        if self._inside and self._inside != current_run:
            self._count_back(pos, lags, streaks)
        self._streak[self._active] = 0
        self._streak[lags], self._active, self._inside = streaks, lags, current_run
        qualifying_lags = lags[streaks == self._needed[lags]].tolist()
        return [
            (pos + 1 - int(self._needed[lag]) - lag, lag)
            for lag in reversed(qualifying_lags)
        ]

    def _count_back(self, pos: int, lags: np.ndarray, streaks: np.ndarray) -> None:
        """Backfill skipped matches into the streaks that appear to start at `pos`."""
        pending = np.flatnonzero(streaks == 1)
        scan_pos = pos - 1
        while len(pending):
            pending = pending[
                (lags[pending] <= scan_pos)
                & (self._words[scan_pos - lags[pending]] == self._words[scan_pos])
            ]
            streaks[pending] += 1
            scan_pos -= 1


def _iter_earlier_occurrences(
    words: np.ndarray, max_lags: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (position, earlier occurrences within `max_lags`) for each word that has any, and for the word after it."""
    sort_order = np.argsort(words, kind="stable")
    positions = np.arange(len(words))
    sort_keys = np.searchsorted(words[sort_order], words) * len(words) + positions
    window_starts, window_ends = np.searchsorted(
        sort_keys[sort_order], (sort_keys - np.minimum(max_lags, positions), sort_keys)
    )
    should_visit = window_ends > window_starts
    should_visit[1:] |= should_visit[:-1].copy()
    for pos, low, high in zip(
        positions[should_visit].tolist(),
        window_starts[should_visit].tolist(),
        window_ends[should_visit].tolist(),
    ):
        yield pos, sort_order[low:high]


def _compute_period_bounds(words: np.ndarray, min_length: int) -> np.ndarray:
    """Compute, per word, an upper bound on the period of any run in which it is a repeat. Longer lags can be skipped.

    A run's streak is at least as long as its period and half of `min_length`. So each word in the streak lies in an
    n-gram of power-of-two width that also occurs less than twice that width earlier. N-grams are compared by hash,
    and a collision only loosens the bound.
    """
    max_lags, ngram_hashes, width = (
        np.zeros(len(words), np.int64),
        mix64(words.astype(np.uint64)),
        1,
    )
    while _has_duplicates(ngram_hashes):
        if 4 * width > min_length:
            sort_order = np.argsort(ngram_hashes, kind="stable")
            starts = sort_order[1:][
                (np.diff(ngram_hashes[sort_order]) == 0)
                & (np.diff(sort_order) < 2 * width)
            ]
            start_counts, end_counts = (
                np.bincount(boundaries, minlength=len(words) + 1)
                for boundaries in (starts, starts + width)
            )
            max_lags[np.cumsum(start_counts - end_counts)[:-1] > 0] = 2 * width - 1
        ngram_hashes, width = (
            mix64(ngram_hashes[:-width] * GOLDEN + ngram_hashes[width:]),
            2 * width,
        )
    return max_lags


def _has_duplicates(hashes: np.ndarray) -> bool:
    sorted_hashes = np.sort(hashes)
    return bool((sorted_hashes[1:] == sorted_hashes[:-1]).any())


def _collapse_runs(text: str, min_length: int) -> tuple[str, list[Run], int]:
    vocab: dict[bytes, int] = {}
    word_ids = np.array(
        [vocab.setdefault(word, len(vocab)) for word in text.encode().split()]
    )
    runs = sorted(
        find_runs(word_ids, min_length), key=lambda run: (run.start, run.period)
    )
    dropped_spans = merge_spans(
        sorted((run.start + run.period, run.start + run.length) for run in runs)
    )
    return (
        remove_word_spans(text, dropped_spans),
        runs,
        sum(end - start for start, end in dropped_spans),
    )
