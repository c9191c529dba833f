"""Pipeline from raw documents to token ids: language filter, line dedup, near-duplicate removal, decontamination, encoding.

Each stage takes a SparkSession, the previous stage's output, and the input data directory. All stages except the last
preserve the input columns. The first stage drops null and empty texts, and the third deduplicates repeated rows.
Extra columns are passed through regardless of their names, and empty input produces empty output.
Every stage processes each text in full, however long, using memory linear in its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tidemark.llm import decontamination, jaccard, language, lines, pieces
from tidemark.llm.columns import WORD_PATTERN, unpack_columns, pack_columns
from tidemark.llm.jobs import load_piece_model, read_table
from tidemark.session import ScratchSpace, materialize

# Minimum Jaccard similarity, on five-word shingles, for two documents to count as near duplicates.
SIMILARITY_THRESHOLD = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose language is not clearly identified by compression dictionaries trained on the `lang` labels.

    Texts that are null or contain no letters are dropped. If no row has a `lang`, all documents are dropped.
    """
    predictions_df = language.identify_languages(
        pack_columns(docs), language.learn_dictionaries(docs)
    )
    return unpack_columns(predictions_df.filter(~col("rejected")), docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and drop documents left with no words as a result.

    A near duplicate of the earlier document is dropped entirely, since the next stage could not match its remaining text.
    `n_chars`, if present, is updated for shortened texts. Null and empty texts, and rows without an id, pass through.
    """
    deduped_df = lines.remove_common_blocks(
        pack_columns(docs), near_copy=SIMILARITY_THRESHOLD
    )
    has_removed_lines = size("removed_lines") > 0
    filtered_df = deduped_df.filter(
        ~has_removed_lines | col("text").rlike(WORD_PATTERN)
    )
    n_chars = when(has_removed_lines, length("text")).otherwise(col("others.n_chars"))
    return unpack_columns(filtered_df, docs, n_chars=n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each connected component at Jaccard similarity >= 0.8 on five-word shingles.

    Duplicate rows are reduced to one. Texts with no words are never matched and pass through.
    """
    return jaccard.drop_near_duplicates(
        docs, shingle_words=5, threshold=SIMILARITY_THRESHOLD
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts pass through."""
    flagged_df = decontamination.find_contamination(
        pack_columns(docs), read_table(spark, data_dir, "benchmark")
    )
    return unpack_columns(flagged_df.filter(~col("contaminated")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each document's text with `token_ids`, `n_tokens` and a `round_trip` verification flag.

    Null texts produce null ids. Existing columns with these three names are overwritten.
    """
    return pieces.encode_texts(docs, load_piece_model(), verify=True).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_stage_name, final_stage) = STAGES
    with ScratchSpace(spark, "corpus-stages") as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
