from __future__ import annotations

import random

import pytest

from tests.llm.support import documents, generate_text
from tests.support import settings
from tidemark.llm.substrings import factorize_greedily, remove_repeated_substrings


def brute_force_deduplicate(texts: list[str], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(str.split, texts):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return deduplicated


@pytest.mark.parametrize(
    ("window", "anchor_words", "block_phrases"), [(8, 3, 256), (8, 3, 6), (5, 8, 1)]
)
def test_matches_brute_force_on_small_vocabulary(
    spark, window, anchor_words, block_phrases
):
    rng = random.Random(window + block_phrases)
    texts = [
        " ".join(rng.choices(["a", "b", "A", "é"], [5, 4, 1, 1], k=rng.randrange(60)))
        for _ in range(150)
    ]
    texts += ["a " * 40, "a b " * 30, texts[3].replace(" ", "\t\n")]
    shuffled = rng.sample(list(enumerate(texts)), len(texts))
    rows = sorted(
        remove_repeated_substrings(
            documents(spark, shuffled), window, anchor_words, block_phrases
        ).collect()
    )
    assert [row.text.split() for row in rows] == brute_force_deduplicate(texts, window)
    for row in rows:
        words = texts[row.doc_id].split()
        assert row.n_removed == len(words) - len(row.text.split())
        for start, _, source_id, source_start in row.spans:
            assert (source_id, source_start) < (row.doc_id, start)
            assert (
                words[start : start + window]
                == texts[source_id].split()[source_start : source_start + window]
            )


def test_keeps_first_occurrence_of_shared_passage_and_preserves_whitespace(spark):
    passage = generate_text(0, 55)
    texts = [f"first{n}\n\n{passage} last{n}\n" for n in range(400)]
    rows = sorted(remove_repeated_substrings(documents(spark, texts)).collect())
    assert rows[0].text == texts[0]
    assert all(
        row.text == f"first{row.doc_id}\n\nlast{row.doc_id}\n" for row in rows[1:]
    )


def test_finds_repeat_across_factor_boundary():
    reference = list("abc|bcd|")
    first_seen = {tuple("abc"): 0, tuple("bcd"): 4}
    assert list(factorize_greedily(reference + list("abcd"), 8, first_seen, 3)) == [
        (8, 3, 0),
        (9, 3, 4),
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_treats_duplicate_rows_across_files_as_one_document(
    spark, tmp_path, broadcast_bytes
):
    text = generate_text(1, 60)
    for _ in range(2):
        documents(spark, [(1, text), (2, f"own {text}")]).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        rows = (
            remove_repeated_substrings(spark.read.parquet(str(tmp_path)))
            .select("doc_id", "text")
            .collect()
        )
    assert sorted(map(tuple, rows)) == [(1, text), (1, text), (2, "own "), (2, "own ")]
