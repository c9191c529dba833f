"""Test every operator on nulls, empty and very long texts, duplicate rows and ids, column conflicts and empty input."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import create_map, lit

from tests.llm.support import CONFLICTING_COLUMNS, documents, generate_text
from tidemark.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    lines,
    pieces,
    pseudonyms,
    quality,
    substrings,
)
from tidemark.llm.jobs import load_piece_model
from tidemark.llm.periodic_runs import collapse_periodic_runs

SHORT = generate_text(1, 60)
LONG = (
    "\n".join(generate_text(seed, 20) for seed in range(100, 1100))
    + " the same" * 11_000
)
ROWS = [
    (0, None),
    (1, ""),
    (2, " \n\t"),
    (3, SHORT),
    (3, SHORT),
    (None, SHORT),
    (None, None),
    (4, LONG),
    (4, "other"),
]


def decontaminate(docs):
    items = [(1, SHORT), (1, SHORT), (None, SHORT), (2, None), (3, "")]
    benchmark = docs.sparkSession.createDataFrame(items, "item_id long, text string")
    return decontamination.find_contamination(docs, benchmark)


# Each case is (operator, output column to check, expected value for each row in ROWS).
CASES = {
    "pseudonyms": (
        lambda docs: pseudonyms.pseudonymize(docs, "made-up key"),
        "pii_kinds",
        [[]] * 9,
    ),
    "licenses": (licenses.scan_licenses, "licenses", [[]] * 9),
    "substrings": (
        substrings.remove_repeated_substrings,
        "n_removed",
        [0] * 7 + [21_998, 0],
    ),
    "decontamination": (
        decontaminate,
        "contaminated",
        [False] * 3 + [True] * 3 + [False] * 3,
    ),
    "pieces": (
        lambda docs: pieces.encode_texts(docs, load_piece_model(), verify=True),
        "round_trip",
        [None, True, True, True, True, True, None, True, True],
    ),
    "periodic_runs": (collapse_periodic_runs, "n_dropped", [0] * 7 + [21_998, 0]),
    "lines": (lines.remove_common_blocks, "removed_lines", [[]] * 9),
    "jaccard": (
        jaccard.near_duplicate_groups,
        "component_id",
        [0, 1, 2, 3, 3, 3, None, 4, 4],
    ),
    "quality": (
        lambda docs: quality.apply_quality_rules(docs, []),
        "kept",
        [False] * 3 + [True] * 3 + [False] * 3,
    ),
    "language": (
        lambda docs: language.identify_languages(docs, {"xx": SHORT.encode()}),
        "lang_pred",
        ["und"] * 3 + ["xx"] * 3 + ["und", "xx", "xx"],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_handles_edge_case_rows_and_conflicting_columns(spark, name):
    operator, output_column, expected = CASES[name]
    indexed_rows = [(*row, index) for index, row in enumerate(ROWS)]
    docs = spark.createDataFrame(indexed_rows, "doc_id long, text string, place int")
    extra_columns = {
        column: lit("mine") for column in [*CONFLICTING_COLUMNS, output_column]
    } | {"a.b": create_map(lit(1), lit(2))}
    rows = sorted(
        operator(docs.withColumns(extra_columns)).collect(), key=lambda row: row.place
    )
    assert [row[output_column] for row in rows] == expected
    assert [(row.doc_id, row.text) for row in rows[:7]] == ROWS[:7]
    assert all(row[column] == "mine" for row in rows for column in CONFLICTING_COLUMNS)


@pytest.mark.parametrize("name", CASES)
def test_handles_empty_input(spark, name):
    operator, output_column, _ = CASES[name]
    assert operator(documents(spark, [])).select(output_column).collect() == []
