"""Helpers that build small synthetic corpora for the text operator tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "hashes",
    "count",
    "at",
    "window",
    "tokens",
    "shingles",
    "node",
    "size",
    "start",
    "col",
    "others",
]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate `num_words` random words. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple] | list[str | None]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples or plain texts, which get sequential ids from 0."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows_with_ids, DOCUMENT_SCHEMA).coalesce(3)


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())
