from __future__ import annotations

import random
from itertools import groupby

import pytest

from tests.llm.support import collect_by_id, documents, generate_text
from tidemark.llm import decontamination

# Synthetic questions written for this test.
QUESTION_TEMPLATE = "{0} walks {1} {2} to the market and {3} walks {4} {2} to the lake, so how much farther does {5} walk than {6}?"
ITEM = QUESTION_TEMPLATE.format(
    "Anna", "12", "miles", "Boris", "three", "Anna", "Boris"
)
SHORT_ITEM = "which river runs through the capital"


@pytest.mark.parametrize("broadcast_windows", [decontamination.BROADCAST_WINDOWS, 0])
def test_detects_copies_and_consistent_variants(spark, monkeypatch, broadcast_windows):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    benchmark = spark.createDataFrame(
        [(1, ITEM), (2, SHORT_ITEM), (3, "Add 2 and 3")], "item_id long, text string"
    )
    passages = [
        ITEM,
        ITEM.upper().replace(" ", "!! "),
        QUESTION_TEMPLATE.format("Carla", "4,500.5", "km", "Dev", "7", "Carla", "Dev"),
        SHORT_ITEM,
        QUESTION_TEMPLATE.format("Carla", "4", "km", "Dev", "7", "Eli", "Fay"),
        " ".join(ITEM.split()[:9]),
        "Add 2 and 3",
    ]
    texts = [
        f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}"
        for n, passage in enumerate(passages)
    ]
    leaks = collect_by_id(
        decontamination.find_contamination(documents(spark, texts), benchmark), "leaks"
    )
    expected = [
        [(1, 1.0, 0)],
        [(1, 1.0, 0)],
        [(1, 1.0, 8)],
        [(2, 1.0, 0)],
        [],
        [],
        [(3, 1.0, 0)],
    ]
    assert [list(map(tuple, leaks[n])) for n in range(len(texts))] == expected


def test_detects_items_with_mostly_numbers_names_and_units(spark):
    # Synthetic questions written for this test.
    race_template = (
        "{} drives {} miles in 2 hours, Mary drives 90 miles in 3 hours. Who is faster?"
    )
    train_template = "A train travels {} km in 2 hours and {} minutes. Find its speed."
    items = [
        race_template.format("John", 60),
        train_template.format(120, 30),
        "2 3 5 7 11 13 17 19 23 29",
        "Add 2 and 3",
        "?!",
        None,
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    cases = [
        *((item, [(n, 1.0, 0)]) for n, item in enumerate(items[:4])),
        (items[1].title(), [(1, 1.0, 0)]),
        (race_template.format("Omar", 75), [(0, 1.0, 2)]),
        (train_template.format(300, 45), [(1, 1.0, 2)]),
        ("2 3 5 7 11 13 17 19 21 22", []),
        ("Add 4 and 5", []),
    ]
    texts = [
        f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}"
        for n, (passage, _) in enumerate(cases)
    ]
    texts += [items[0].split(" ", 2)[2], items[0].rsplit(" ", 3)[0]]
    leaks = collect_by_id(
        decontamination.find_contamination(documents(spark, texts), benchmark), "leaks"
    )
    expected = [case_leaks for _, case_leaks in cases] + [
        [(0, 15 / 17, 0)],
        [(0, 14 / 17, 0)],
    ]
    assert [list(map(tuple, leaks[n])) for n in range(len(texts))] == expected


def test_empty_benchmark_flags_no_documents(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert collect_by_id(
        decontamination.find_contamination(documents(spark, [ITEM]), benchmark),
        "contaminated",
    ) == {0: False}


def test_handles_unsegmented_scripts_and_trivial_items(spark):
    # Synthetic questions written for this test.
    chinese = "小明有{}个苹果他吃了其中的三个请问还剩下多少个"
    thai = "แม่น้ำสายใดที่ยาวที่สุดในประเทศไทยและไหลผ่านจังหวัดใดบ้าง"
    benchmark = spark.createDataFrame(
        list(enumerate([chinese.format(8), thai, "Yes"])), "item_id long, text string"
    )
    texts = [f"老师说{chinese.format(n)}大家想一想" for n in (8, 15)] + [
        f"ถามว่า{thai}ครับ",
        thai[:20],
        "Yes, we have some.",
    ]
    rows = sorted(
        decontamination.find_contamination(documents(spark, texts), benchmark).collect()
    )
    expected = [[(0, 1.0, 0)], [(0, 1.0, 1)], [(1, 1.0, 0)], [], [(2, 1.0, 0)]]
    assert [list(map(tuple, row.leaks)) for row in rows] == expected
    assert [row.contaminated for row in rows] == [True, True, True, False, False]


def get_slot_type(token: str) -> str | None:
    return (
        "number"
        if token.isdigit()
        else "unit" if token in ("km", "kg") else "name" if token.istitle() else None
    )


def brute_force_coverage(item: list[str], text: list[str]) -> int:
    """Count the item's tokens covered by exact or consistently substituted matches, trying every offset in the text."""

    def find_spans(aligned: dict[int, str], is_match) -> list[list[int]]:
        spans = [
            list(group)
            for matched, group in groupby(
                aligned, lambda pos: is_match(item[pos], aligned[pos])
            )
            if matched
        ]
        return [span for span in spans if len(span) >= 8]

    def is_literal_match(left: str, right: str) -> bool:
        return left.lower() == right.lower()

    def is_template_match(left: str, right: str) -> bool:
        return (
            is_literal_match(left, right)
            or get_slot_type(left) == get_slot_type(right) is not None
        )

    covered = set()
    for offset in range(-len(item), len(text)):
        aligned = {
            pos: text[pos + offset]
            for pos in range(len(item))
            if 0 <= pos + offset < len(text)
        }
        covered.update(*find_spans(aligned, is_literal_match))
        template_spans = [
            span
            for span in find_spans(aligned, is_template_match)
            if sum(not get_slot_type(item[pos]) for pos in span) >= 4
        ]
        slots = [
            (item[pos], aligned[pos])
            for span in template_spans
            for pos in span
            if get_slot_type(item[pos])
        ]
        conflicts = len(set(slots)) - min(
            len({old for old, _ in slots}), len({new for _, new in slots})
        )
        if conflicts <= 0.2 * len(slots):
            covered.update(*template_spans)
    return len(covered)


def test_matches_brute_force_on_substituted_edited_and_truncated_items(spark):
    rng = random.Random(1)
    slot_values = {
        "number": ["3", "14", "15"],
        "unit": ["km", "kg"],
        "name": ["Ann", "Bo", "Cy"],
    }
    tokens = [*generate_text(1, 25).split(), *sum(slot_values.values(), [])]
    items = [rng.choices(tokens, k=rng.randint(14, 30)) for _ in range(12)]

    def make_variant(item: list[str]) -> list[str]:
        substitutions = {
            old: new
            for values in slot_values.values()
            for old, new in zip(values, rng.sample(values, len(values)))
        }
        noise_rate = rng.choice([0, 0, 0.7])
        edit_rate = rng.choice([0, 0.04, 0.1])
        noisy_item = [
            (
                rng.choice(slot_values[get_slot_type(t)])
                if get_slot_type(t) and rng.random() < noise_rate
                else t
            )
            for t in item
        ]
        return [
            "other" if rng.random() < edit_rate else substitutions.get(t, t)
            for t in noisy_item
        ][rng.choice([0, 0, 5]) :]

    texts = [
        rng.choices(tokens, k=rng.randrange(9)) + make_variant(rng.choice(items))
        for _ in range(200)
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    leaks = collect_by_id(
        decontamination.find_contamination(
            documents(spark, list(map(" ".join, texts))), benchmark
        ),
        "leaks",
    )
    for doc_id, text in enumerate(texts):
        case_variants = ((item, [token.lower() for token in item]) for item in items)
        covered_counts = [
            max(brute_force_coverage(variant, text) for variant in pair)
            for pair in case_variants
        ]
        expected = [
            (n, count / len(items[n]))
            for n, count in enumerate(covered_counts)
            if count >= 13
        ]
        assert [leak[:2] for leak in leaks[doc_id]] == expected
    assert 60 < sum(map(bool, leaks.values())) < 180
