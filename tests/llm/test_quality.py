from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tests.llm.support import documents, generate_text
from tidemark.llm.columns import WORD_PATTERN
from tidemark.llm.decision_lists import learn_rules
from tidemark.llm.jobs import read_table
from tidemark.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    add_text_statistics,
)


def statistics_by_brute_force(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "ab ", "\n", "\r\n", "#", "<é> ", "😀 ", "\x0b"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)
    ] + [generate_text(1, 49), generate_text(1, 50)]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    rows = sorted(
        add_text_statistics(documents(spark, texts))
        .select("doc_id", *columns)
        .collect()
    )
    assert [row[1:] for row in rows] == list(map(statistics_by_brute_force, texts))


def test_recovers_known_decision_list_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "xyz"}
    true_labels = (features["x"] > 0.8) | (
        (features["y"] <= 0.3) & (features["z"] > 0.6)
    )
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.02))
    predicted = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predicted == true_labels).mean() > 0.99
    assert len(rules) <= 5


def test_rules_generalize_to_held_out_documents(spark, medium_data):
    docs = read_table(spark, medium_data, "documents")
    labels = read_table(spark, medium_data, "labels")
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    held_out_df = apply_quality_rules(docs, rules).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    rows = held_out_df.filter("NOT base_failed").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.95 * len(rows)
    assert {row.rejected_by for row in rows} - {None}


def test_edge_case_labels_produce_no_rules(spark):
    docs = documents(spark, [generate_text(n, 60) for n in range(5)] + [None])
    for labels in ([], [(0, 1), (0, 1), (1, None), (None, 0), (5, 0), (99, 0)]):
        assert (
            learn_quality_rules(
                docs, spark.createDataFrame(labels, "doc_id long, quality int")
            )
            == []
        )
