from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, documents, generate_text
from tidemark.llm.jobs import load_piece_model, read_table
from tidemark.llm.pieces import decode_tokens
from tidemark.session import materialize


def collect_stage_outputs(spark, docs, data_dir) -> dict[str, list]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_docs.dtypes or name == "tokens"
        results[name] = docs.collect()
    return results


def test_each_stage_drops_expected_documents(spark, small_data):
    docs = read_table(spark, small_data, "documents")
    english_docs = [
        row.text.split()
        for row in docs.filter("lang = 'en' AND n_chars > 1500")
        .orderBy("doc_id")
        .head(6)
    ]
    # Build synthetic documents by reversing the word order of real ones, so they don't overlap with the originals.
    distinct_docs = list(
        {" ".join(words[50:60]): words for words in english_docs}.values()
    )
    first, second, third = (" ".join(reversed(words)) for words in distinct_docs[:3])
    benchmark_text = read_table(spark, small_data, "benchmark").first().text
    synthetic_rows = [
        (-9, first),
        (-8, first),
        (-7, f"{first} again"),
        (-6, f"{second}\n{first}"),
        (-6, f"{second}\n{first}"),
    ]
    synthetic_rows += [
        (-5, f"{third} {benchmark_text}"),
        (-4, None),
        (-3, ""),
        (-2, "12 34"),
        (None, f"{third} " * 200),
    ]
    synthetic_df = spark.createDataFrame(
        [
            (doc_id, text, None, None, len(text or ""))
            for doc_id, text in synthetic_rows
        ],
        docs.schema,
    )
    extra_columns = {
        name: lit("mine")
        for name in [
            *CONFLICTING_COLUMNS,
            "rejected",
            "score",
            "removed_lines",
            "contaminated",
        ]
    }
    results = collect_stage_outputs(
        spark, docs.union(synthetic_df).withColumns(extra_columns), small_data
    )

    def count_synthetic_ids(stage: str) -> Counter:
        return Counter(
            row.doc_id
            for row in results[stage]
            if row.doc_id is not None and row.doc_id < 0
        )

    assert count_synthetic_ids("language") == Counter([-9, -8, -7, -6, -6, -5])
    assert count_synthetic_ids("lines") == Counter([-9, -7, -6, -6, -5])
    assert count_synthetic_ids("near_duplicates") == Counter([-9, -6, -5])
    assert (
        count_synthetic_ids("decontamination")
        == count_synthetic_ids("tokens")
        == Counter([-9, -6])
    )
    assert {
        (row.text, row.n_chars) for row in results["lines"] if row.doc_id == -6
    } == {(second, len(second))}
    assert all(
        row[name] == "mine" for row in results["tokens"] for name in extra_columns
    )
    assert all(row.round_trip for row in results["tokens"])


def test_handles_empty_input(spark, small_data):
    results = collect_stage_outputs(
        spark, read_table(spark, small_data, "documents").limit(0), small_data
    )
    assert not any(results.values())


def test_pipeline_outputs_tokens_for_deduplicated_texts(spark, small_data):
    rows = decode_tokens(
        corpus_pipeline.run(spark, small_data), load_piece_model()
    ).collect()
    assert (
        len({row.text for row in rows})
        == len(rows)
        > 0.7 * read_table(spark, small_data, "documents").count()
    )
    assert all(len(row.text) == row.n_chars for row in rows)


def test_line_deduplication_does_not_mask_multiline_near_duplicates(spark, small_data):
    original = [generate_text(n, 80) for n in range(10)]
    near_duplicates = [
        [
            f"{line} edit{n}" if index < n else line
            for index, line in enumerate(original)
        ]
        for n in (0, 1, 4, 7, 9, 10)
    ]
    docs = documents(
        spark,
        [
            "\n".join(lines)
            for lines in [*near_duplicates, [original[0], generate_text(99, 700)]]
        ],
    )
    for name in ("lines", "near_duplicates"):
        docs = materialize(
            dict(corpus_pipeline.STAGES)[name](spark, docs, small_data), name
        )
    assert sorted(map(tuple, docs.collect())) == [
        (0, "\n".join(original)),
        (6, generate_text(99, 700)),
    ]


@pytest.mark.parametrize(
    "name", ["lines", "near_duplicates", "decontamination", "tokens"]
)
def test_standalone_stage_preserves_edge_case_rows(spark, small_data, name):
    long_text = "\n".join(generate_text(seed, 20) for seed in range(1_000))
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (None, None),
        (None, generate_text(-1, 9, "xyz")),
        (3, long_text),
        *[(4, "twice")] * 2,
    ]
    docs = documents(spark, rows).withColumns(
        {column: lit("mine") for column in CONFLICTING_COLUMNS}
    )
    actual = dict(corpus_pipeline.STAGES)[name](spark, docs, small_data).collect()
    expected = rows[:-1] if name == "near_duplicates" else rows
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in expected
    )
    assert name == "tokens" or Counter(
        (row.doc_id, row.text) for row in actual
    ) == Counter(expected)
    assert all(
        row[column] == "mine" for row in actual for column in CONFLICTING_COLUMNS
    )
