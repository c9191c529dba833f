"""Compression-based language identification.

Each language is represented by sample text, which zstandard uses as a raw-content dictionary. A text is
assigned the language whose dictionary compresses it best, provided it beats the runner-up by a minimum margin.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    xxhash64,
)

from tidemark.llm.columns import expand_struct

UNDETERMINED = "und"

# Texts are compressed in chunks of this size. A larger chunk would match against itself instead of the dictionary.
CHUNK_BYTES = 4096

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()
_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("margin", pa.float64()),
        ("rejected", pa.bool_()),
    ]
)


def learn_dictionaries(
    labelled_docs: DataFrame,
    samples: int = 256,
    sample_chars: int = 512,
    max_languages: int = 1000,
) -> dict[str, bytes]:
    """Build a compression dictionary for each language from rows with `lang` and `text`.

    Each dictionary holds excerpts of `sample_chars` characters from the middle of up to `samples` distinct texts,
    sampled by hash. These two limits bound the data collected to the driver. Rows with no language or no letters
    are ignored, and duplicate texts count once. Raises `ValueError` for more than `max_languages` languages.
    """
    excerpt_start = greatest(lit(1), ((length("text") - sample_chars) / 2).cast("int"))
    candidates = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        "lang",
        (pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)).alias("draw"),
        col("text").substr(excerpt_start, lit(sample_chars)).alias("excerpt"),
    )
    text_counts = (
        candidates.groupBy("lang")
        .agg(approx_count_distinct("draw").alias("texts"))
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    if not text_counts:
        return {}

    # Oversample by a factor of two to avoid ranking all of a language's rows in a single task.
    fractions = create_map(
        *(
            lit(value)
            for lang, count in text_counts
            for value in (lang, 2.0 * (samples + 10) / count)
        )
    )
    excerpts = defaultdict(list)
    for row in sorted(
        candidates.filter(col("draw") < fractions[col("lang")]).distinct().collect()
    ):
        excerpts[row.lang].append(row.excerpt)
    return {
        lang: b" ".join(_letters(pa.array(sampled[:samples])))
        for lang, sampled in excerpts.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict each document's language from `text` alone, adding `lang_pred`, `margin`, `score` and `rejected`.

    `margin` is the fraction of bytes the best dictionary saves relative to the runner-up. With a single language,
    the baseline is compression without a dictionary. A prediction with a margin below `min_margin` is `rejected`
    but still reports the best language. `score` maps the margin to 0..1, with `min_margin` at 0.5. Ties are broken
    by language name. Null texts, texts without letters, and all texts when `dictionaries` is empty are rejected as
    `und` with score 0. Rows are classified independently, regardless of id. Texts are never truncated: each is
    compressed in chunks, once per language.
    """
    if min_margin <= 0:
        raise ValueError("min_margin must be positive")
    languages = sorted(dictionaries)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages]
    )

    @arrow_udf("lang_pred string, score double, margin double, rejected boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _create_compressor(content)
            for content in broadcast_dicts.value + [b""] * (len(languages) == 1)
        ]

        def predict_language(text: bytes) -> tuple[str, float, float, bool]:
            chunks = [
                text[offset : offset + CHUNK_BYTES]
                for offset in range(0, len(text), CHUNK_BYTES)
            ]
            sizes = [
                sum(len(compressor.compress(chunk)) for chunk in chunks)
                for compressor in compressors
            ]
            best_index = min(range(len(languages)), key=sizes.__getitem__)
            margin = max(
                0.0,
                1
                - sizes[best_index] / min(sizes[:best_index] + sizes[best_index + 1 :]),
            )
            return (
                languages[best_index],
                margin / (margin + min_margin),
                margin,
                margin < min_margin,
            )

        for texts in batches:
            letter_mask = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
            predictions = [
                (
                    predict_language(text)
                    if has_letter and languages
                    else (UNDETERMINED, 0.0, 0.0, True)
                )
                for text, has_letter in zip(_letters(texts), letter_mask)
            ]
            yield pa.array(predictions, _PREDICTION_TYPE)

    # Mark the UDF nondeterministic so that filtering on one field does not make Spark evaluate it twice.
    return expand_struct(docs, classify.asNondeterministic()("text"))


def _letters(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text lowercased and on one line, with ASCII digits and punctuation removed."""
    for text in pc.utf8_lower(texts.fill_null("")).cast(pa.binary()):
        yield text.as_py().translate(_WHITESPACE_TO_SPACE, _DIGITS_AND_PUNCTUATION)


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor with a four-byte minimum match length and a minimal frame header."""
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=18,
        hash_log=17,
        chain_log=16,
        search_log=2,
        min_match=4,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
