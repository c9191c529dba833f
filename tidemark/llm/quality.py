"""Quality filtering with interpretable rules learned from labelled documents.

Statistics and filter decisions are computed per row with Spark built-in functions, without a shuffle. The rules
are fitted on the statistics of a bounded sample of labelled documents and compiled into one conditional expression.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.llm.columns import (
    bind_once,
    index_range,
    text_or_empty,
    expand_struct,
    words,
)
from tidemark.llm.decision_lists import Rule, first_matching_rule, learn_rules

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Base check thresholds, applied regardless of the learned rules: minimum word count and maximum percentage of repeated words.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics computed over each full text, and the `base_failed` flag. Null text is treated as empty.

    - `n_words`, `word_chars`: the number of words and their total length in code points.
    - `n_symbols`, `n_capitals`, `n_letters`: the number of symbols, uppercase letters and letters.
    - `n_lines`, `n_dup_lines`: the number of non-blank lines, and how many of them duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by trigrams that occur more than once.
    """
    text = text_or_empty()

    def build_statistics(tokens: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(tokens),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letters": length(regexp_replace(text, r"\P{L}+", "")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    stats_df = expand_struct(
        docs,
        bind_once(
            words(text),
            lambda tokens: bind_once(
                non_blank_lines, lambda lines: build_statistics(tokens, lines)
            ),
        ),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return stats_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> list[Rule]:
    """Learn rules that reject low-quality texts. `labels` has `doc_id` and `quality`, where 0 means low quality.

    Samples at most `sample_rows` labelled documents by id hash. Documents that fail the base checks are excluded,
    since the rules never apply to them. Null labels are ignored, and conflicting labels resolve to low quality.
    Returns no rules unless the sample contains both classes.
    """
    sample_hash = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min(col("quality").cast("int")) == 0).alias("poor"))
        .orderBy(sample_hash)
        .limit(sample_rows)
    )
    examples_df = add_text_statistics(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    features_df = examples_df.select(
        sample_hash.alias("draw"),
        "base_failed",
        "poor",
        _ratio_features().alias("ratios"),
    )
    rows = [
        row
        for row in features_df.orderBy("draw", "ratios").limit(sample_rows).collect()
        if not row.base_failed
    ]
    features = {
        name: np.array([row.ratios[name] for row in rows])
        for name in features_df.schema["ratios"].dataType.names
    }
    return learn_rules(features, np.array([row.poor for row in rows], bool))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `add_text_statistics` columns, `kept`, and `rejected_by` (`base` or the first matching rule).

    Null and empty texts fail the base checks. Rows are evaluated independently, regardless of id. Texts are
    never truncated, and memory use is linear in the word count.
    """
    rejection_reason = when(col("base_failed"), "base").otherwise(
        first_matching_rule(rules, _ratio_features())
    )
    return (
        add_text_statistics(docs)
        .withColumn("rejected_by", rejection_reason)
        .withColumn("kept", col("rejected_by").isNull())
    )


def _ratio_features() -> Column:
    """Build a struct of the features available to the rules."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "repeated_line_share": ("n_dup_lines", "n_lines"),
        "words_per_line": ("n_words", "n_lines"),
        "capital_share": ("n_capitals", "n_letters"),
        "letter_share": ("n_letters", "word_chars"),
    }
    return struct(
        col("n_words").cast("double").alias("n_words"),
        *(
            (col(numerator) / greatest(denominator, lit(1))).alias(name)
            for name, (numerator, denominator) in ratios.items()
        ),
    )


def _repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated trigrams in O(n log n), sorting by hash to make duplicates adjacent."""

    def count_covered_words(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            return (trigram["hash"] == get(trigrams, index - 1)["hash"]) | (
                trigram["hash"] == get(trigrams, index + 1)["hash"]
            )

        spans = transform(
            F.filter(trigrams, is_repeated),
            lambda trigram: sequence(trigram["at"], trigram["at"] + 2),
        )
        return size(array_distinct(flatten(spans)))

    def hash_trigram(start: Column) -> Column:
        return struct(
            xxhash64(tokens[start], tokens[start + 1], tokens[start + 2]).alias("hash"),
            start.alias("at"),
        )

    return bind_once(
        sort_array(transform(index_range(size(tokens) - 2), hash_trigram)),
        count_covered_words,
    )
