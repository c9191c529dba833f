"""Jobs that run each operator over its full input table, read from a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `pages` (page_id, url, html), `benchmark` (item_id, text)
and `labels` (doc_id, quality). Jobs expressible in SQL have an equivalent DuckDB query in a file of the same name.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, struct

from tidemark.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    lines,
    mixing,
    pieces,
    pseudonyms,
    quality,
    substrings,
    warc,
)
from tidemark.llm.columns import words
from tidemark.llm.piece_models import PieceModel
from tidemark.operators.ranks import add_rank_bounds
from tidemark.session import materialize, new_shared_path

PSEUDONYM_KEY_SETTING = "spark.tidemark.pseudonym.secret"
DEMO_KEY = "not a secret"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(
            f"pass the folder that holds {PIECE_MODEL_FILE}, or name it in TOKENIZER_DIR"
        )
    return PieceModel.load(os.path.join(model_dir, PIECE_MODEL_FILE))


def is_held_out() -> Column:
    """Flag a deterministic 20% holdout of documents, excluded from language identification training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Pseudonymize the PII in each document and report the PII types found.

    The key defaults to the `spark.tidemark.pseudonym.secret` setting. If neither is set, a warning is logged and a
    public demo key is used, which lets anyone reverse the pseudonyms.
    """
    key = key or spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so the pseudonyms are made with a public key",
            PSEUDONYM_KEY_SETTING,
        )
        key = DEMO_KEY
    pseudonymized = pseudonyms.pseudonymize(
        read_table(spark, data_dir, "documents"), key
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        size("pii_kinds").cast("long").alias("n_replaced"),
        "pii_kinds",
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_matches")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 20+ words; return word counts and a digest of the remaining words per document."""
    deduplicated = substrings.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window=20
    )
    return deduplicated.withColumn("kept", words(col("text"))).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in each document, either verbatim or with different numbers, names and units."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "leaks"
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and report whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = pieces.encode_texts(docs, load_piece_model(tokenizer_dir), verify=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with an earlier document."""
    deduplicated = lines.remove_common_blocks(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "removed_lines", "aligned_with")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    grouped = jaccard.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and the rules learned from labels."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality.apply_quality_rules(
        docs, quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read back the record metadata for each page."""
    path = archive_dir or new_shared_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    records = warc.resolve_revisits(
        materialize(warc.read_archives(spark, path, payloads=False), "archive-headers")
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries learned from labelled documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.learn_dictionaries(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def mixed_sources(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Count the words each document contributes to a mix of 150% of the corpus size, with at most two copies each.

    `weights` are assigned round-robin to the sources, sorted by name with nulls last.
    """
    docs = read_table(spark, data_dir, "documents")
    sources = docs.select(
        struct(col("source").isNull(), "source").alias("name"), lit(1).alias("count")
    ).distinct()
    weight = lit(list(weights))[(col("first_rank") - 1) % len(weights)].alias("weight")
    plan = mixing.plan_mix(
        docs,
        add_rank_bounds(sources, [], "name").select("name.source", weight),
        budget=1.5,
        max_rate=2,
    )
    last_copies = mixing.mix_sources(docs, plan, keep_left_out=True).filter(
        col("copy") == col("copies")
    )
    return last_copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copy") * col("size")).alias("taken"),
    )
