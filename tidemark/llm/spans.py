"""Helpers for removing word spans from text. A span's first two values are the word indices [start, end)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from tidemark.llm.columns import WORD_PATTERN


def merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, ...]]:
    """Merge overlapping or adjacent spans in sorted input, keeping any extra values from the first of each group."""
    merged: list[list[int]] = []
    for span in spans:
        if merged and span[0] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span[1])
        else:
            merged.append(list(span))
    return list(map(tuple, merged))


def remove_word_spans(text: str, spans: Sequence[Sequence[int]]) -> str:
    """Remove the words in `spans` and their trailing whitespace from `text`. Spans must be sorted and disjoint."""
    if not spans:
        return text
    offsets = [*(word.start() for word in re.finditer(WORD_PATTERN, text)), len(text)]
    boundaries = [
        0,
        *(offsets[word_index] for span in spans for word_index in span[:2]),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
