from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, generate_text
from tidemark.llm import periodic_runs
from tidemark.llm.periodic_runs import collapse_periodic_runs, find_runs


def repeated(parts: list[list[int]], tenths: int) -> list[int]:
    sequence = sum(parts, []) * 6
    return sequence[: min(1 + len(sequence) * tenths // 10, 150)]


# Recursively repeated sequences, truncated at arbitrary points so that runs nest and overlap.
NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=4),
    lambda parts: st.builds(
        repeated, st.lists(parts, min_size=1, max_size=3), st.integers(1, 10)
    ),
    max_leaves=8,
)


def brute_force_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            count = len(list(group))
            if is_match and count + period >= max(min_length, 2 * period):
                periods.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(NESTED_REPEATS, max_size=3).map(lambda parts: sum(parts, [])),
    st.integers(2, 13),
)
def test_finds_all_runs_ordered_by_end_position(words, min_length):
    runs = list(find_runs(np.array(words, int), min_length))
    assert sorted(runs) == sorted(brute_force_runs(words, min_length))
    assert [run.start + run.length for run in runs] == sorted(
        run.start + run.length for run in runs
    )


def test_finds_densely_overlapping_runs_in_fibonacci_word():
    previous, current = [0], [0, 1]
    while len(current) < 900:
        previous, current = current, current + previous
    assert sorted(find_runs(np.array(current), 2)) == sorted(
        brute_force_runs(current, 2)
    )


@pytest.mark.parametrize("min_length", [3, 12])
def test_matches_brute_force_on_small_vocabulary(spark, min_length):
    rng = random.Random(min_length)

    def generate_periodic_words() -> list[str]:
        return (rng.choices(["a", "A", "é", "a\u00a0a"], k=rng.randint(1, 9)) * 9)[
            : rng.randrange(40)
        ]

    sequences = [
        [word for _ in range(rng.randrange(5)) for word in generate_periodic_words()]
        * rng.randint(1, 2)
        for _ in range(300)
    ]
    texts = [
        "".join(word + rng.choice([" ", "\n", "\t\x0b "]) for word in words)
        for words in sequences
    ]
    for words, row in zip(
        sequences,
        sorted(collapse_periodic_runs(documents(spark, texts), min_length).collect()),
    ):
        runs = brute_force_runs(words, min_length)
        expected_words = brute_force_collapse(words, runs)
        assert list(map(tuple, row.runs)) == runs
        assert (
            [word.decode() for word in row.text.encode().split()],
            row.n_dropped,
        ) == (expected_words, len(words) - len(expected_words))


def test_collapses_run_to_one_period_and_preserves_whitespace(spark):
    paragraph = generate_text(1, 700)
    texts = [
        f"Title\n\n{'and so on ' * 5}and so\nends.",
        f"{paragraph}\n{paragraph}\nend",
        "ha " * 11,
    ]
    rows = sorted(collapse_periodic_runs(documents(spark, texts)).collect())
    assert [row.text for row in rows] == [
        "Title\n\nand so on ends.",
        f"{paragraph}\nend",
        texts[2],
    ]
    assert [list(map(tuple, row.runs)) for row in rows] == [
        [(1, 17, 3)],
        [(0, 1400, 700)],
        [],
    ]


@pytest.fixture
def visited(monkeypatch) -> list[int]:
    """Record the number of matches visited at each word."""
    counts = []
    original_advance = periodic_runs._ActiveLags.advance

    def advance_and_count(active_lags, *args):
        result = original_advance(active_lags, *args)
        counts.append(len(active_lags._active))
        return result

    monkeypatch.setattr(periodic_runs._ActiveLags, "advance", advance_and_count)
    return counts


def test_visited_matches_scale_linearly_on_long_periodic_run(visited):
    assert list(find_runs(np.tile([1, 2, 1, 3], 5_000), 12)) == [(0, 20_000, 4)]
    assert sum(visited) < 4 * 20_000


def test_visited_matches_scale_linearly_on_random_binary_sequence(visited):
    words = np.random.default_rng(0).integers(0, 2, 30_000)
    all_runs = list(find_runs(words, 12))
    assert sum(visited) < 5 * len(words)
    actual, expected = (
        sorted(run for run in runs if run[0] + run[1] < 1_000)
        for runs in (all_runs, brute_force_runs(words[:1_000].tolist()))
    )
    assert actual == expected != []


@pytest.mark.parametrize("period", [6, 7, 8, 15, 16, 17, 127, 128, 1_023])
def test_finds_run_of_exactly_two_repeats_for_any_period(period):
    words = np.concatenate([[period], np.tile(np.arange(period), 2), [period + 1]])
    assert list(find_runs(words, 12)) == [(1, 2 * period, period)]
    assert list(find_runs(words[:-2], 12)) == []
