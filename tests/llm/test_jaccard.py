from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import collect_by_id, documents, generate_text
from tests.support import assert_rows_equal, sum_plan_metric, settings
from tidemark.llm import jaccard
from tidemark.llm.partenum import PartEnum
from tidemark.operators import narrowing
from tidemark.session import ScratchSpace


def brute_force_components(
    texts: list[str], width: int, threshold: Fraction
) -> dict[int, int]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
        }
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if tokenized[i] and len(shingles[i] & shingles[j]) >= threshold * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, vocab_size: int = 10**9
) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"w{rng.randrange(vocab_size)}"
        ] * rng.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize("parts", [2, 3, 5])
@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.85", "1"])
def test_sets_at_threshold_have_guaranteed_signature_overlap(threshold, parts):
    scheme = PartEnum(Fraction(threshold), parts)
    rng = np.random.default_rng(0)
    for num_shared in range(1, 400):
        num_unshared = int(num_shared / scheme.threshold) - num_shared
        features = rng.integers(0, 2**64, num_shared + num_unshared, np.uint64)
        split = rng.choice([0, rng.integers(num_unshared + 1)])
        sets = features[: num_shared + split], np.concatenate(
            (features[:num_shared], features[num_shared + split :])
        )
        left, right = (list(scheme.signatures(np.sort(members))) for members in sets)
        assert any(
            len(set(a) & set(b)) >= max(m, n) and min(m, n) >= 1
            for m, a in left
            for n, b in right
        )


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (2, "0.7"), (5, "0.8")])
def test_matches_brute_force_on_clusters_chains_and_boilerplate(
    spark, width, threshold
):
    rng = random.Random(width)
    texts = [
        apply_random_edits(generate_text(cluster, 70), rng.randrange(9), rng, 3)
        for cluster in range(3)
        for _ in range(50)
    ]
    texts += [
        f"{generate_text(9, 60)} {generate_text(seed, rng.randrange(1, 25))}"
        for seed in range(100, 160)
    ]
    words = generate_text(10, 40).split()
    for pos in (0, 5, 6, 20):
        texts += [
            " ".join([*words[:pos], *[f"v{n}"] * (1 + n % 3), *words[pos + 1 :]])
            for n in range(6)
        ]
    texts += ["one", "ONE", "one two", "one two three", "", "", generate_text(20, 100)]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rng.shuffle(texts)
    actual = collect_by_id(
        jaccard.near_duplicate_groups(documents(spark, texts), width, float(threshold)),
        "component_id",
    )
    assert actual == brute_force_components(texts, width, Fraction(threshold))


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    deduped_rows = jaccard.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(map(tuple, deduped_rows), key=str) == [
        (3, f"{text} more"),
        (7, other_text),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]


def test_shuffles_signatures_once_and_never_shuffles_unmatched_texts(
    spark, monkeypatch
):
    # Long words make these synthetic texts much larger than their signatures.
    rng = random.Random(0)
    shuffle_metrics = Counter()
    original_keep = ScratchSpace.keep
    texts = [" ".join(rng.randbytes(30).hex() for _ in range(304)) for _ in range(200)]
    signatures_per_doc = sum(
        len(sigs)
        for _, sigs in PartEnum(Fraction("0.8")).signatures(
            np.arange(300, dtype=np.uint64)
        )
    )

    def keep_with_metrics(scratch, df):
        # Metrics accumulate across executions of a plan, so read each metric from a fresh plan.
        shuffle_metrics["bytes"] += sum_plan_metric(
            df.select("*"), "Exchange", "shuffleBytesWritten"
        )
        shuffle_metrics["rows"] += sum_plan_metric(
            df.select("*"), "Exchange", "shuffleRecordsWritten"
        )
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchSpace, "keep", keep_with_metrics)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups = jaccard.near_duplicate_groups(
            documents(spark, [*texts, texts[0], f"{texts[1]} more"])
        )
    assert collect_by_id(groups, "component_id") == {
        doc_id: doc_id % 200 for doc_id in range(202)
    }
    assert shuffle_metrics["rows"] < 1.5 * signatures_per_doc * len(texts)
    assert shuffle_metrics["bytes"] < sum(map(len, texts)) / 2


def test_salts_all_but_two_rows_of_frequent_signature_per_batch():
    salts = jaccard._compute_salts(np.array([7, 1, 7, 2, 7, 2, 7, 7]), np.arange(8))
    assert salts.to_pylist() == [None, None, None, None, 4, None, 6, 7]
    assert jaccard._compute_salts(np.array([7]), np.arange(1)).to_pylist() == [None]


def test_groups_edge_case_rows_with_saturated_bloom_filters(spark, monkeypatch):
    monkeypatch.setattr(narrowing, "BLOOM_WORD_BITS", 1)
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    edge_cases = [
        (5, text, 3),
        (None, text, 3),
        (3, f"{text} more", 3),
        (5, other_text, 5),
        (5, other_text, 5),
        (None, "alone", None),
    ]
    blank_rows = [(8, None, 8), (9, "", 9), (10, " ", 10), (None, None, None)]
    rows = [
        *edge_cases,
        *blank_rows,
        *((100 + n, generate_text(100 + n % 80, 20), 100 + n % 80) for n in range(130)),
    ]
    groups = jaccard.near_duplicate_groups(documents(spark, [row[:2] for row in rows]))
    assert_rows_equal(groups.select("doc_id", "text", "component_id"), rows)
