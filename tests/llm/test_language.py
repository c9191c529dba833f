from __future__ import annotations

import random
import re

import pytest

from tests.llm.support import documents, generate_text
from tidemark.llm import language
from tidemark.llm.language import identify_languages, learn_dictionaries

# Two synthetic languages.
ALPHABETS = {"aa": "abcde", "zz": "vwxyz"}
LABELLED_SCHEMA = "lang string, text string"


def test_identifies_clear_texts_and_rejects_ambiguous_texts(spark):
    rows = [
        (lang, generate_text(n, 100, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(60)
    ]
    edge_cases = [*rows[:5], (None, "x"), ("no", None), ("no", "1")]
    dictionaries = learn_dictionaries(
        spark.createDataFrame(rows + edge_cases, LABELLED_SCHEMA)
    )
    assert set(dictionaries) == set(ALPHABETS)
    assert dictionaries == learn_dictionaries(
        spark.createDataFrame(rows[::-1], LABELLED_SCHEMA)
    )

    samples = {
        lang: " ".join(text for label, text in rows[::7] if label == lang)
        for lang in ALPHABETS
    }
    texts = [
        samples["aa"],
        samples["zz"].upper(),
        samples["aa"][:500] + samples["zz"] * 9,
        generate_text(1, 300, "ghijk"),
        "q",
        "12",
    ]
    predictions = sorted(
        identify_languages(documents(spark, texts), dictionaries).collect()
    )
    expected = [
        ("aa", False),
        ("zz", False),
        ("zz", False),
        ("aa", True),
        ("aa", True),
        ("und", True),
    ]
    assert [(row.lang_pred, row.rejected) for row in predictions] == expected
    assert all(
        0 <= row.score <= 1 and (row.score < 0.5) == row.rejected for row in predictions
    )


def test_enforces_sample_size_and_language_limits(spark):
    labelled_df = spark.createDataFrame(
        [(f"l{n % 2}", generate_text(n, 50)) for n in range(400)], LABELLED_SCHEMA
    )
    assert all(
        len(content) <= 5 * 21
        for content in learn_dictionaries(
            labelled_df, samples=5, sample_chars=20
        ).values()
    )
    with pytest.raises(ValueError, match="languages"):
        learn_dictionaries(labelled_df, max_languages=1)


def test_predicts_undetermined_without_labels(spark):
    dictionaries = learn_dictionaries(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, ["words"]), dictionaries).first().lang_pred
        == "und"
    )


def test_matches_brute_force_compression_with_every_dictionary(spark):
    rng = random.Random(1)
    vocabularies = {
        lang: generate_text(n, 300).split() for n, lang in enumerate(["aa", "bb", "cc"])
    }
    dictionaries = {
        lang: " ".join(words).encode() for lang, words in vocabularies.items()
    }
    pools = [
        rng.choices([*vocabularies.values(), ["Ünknown", "4,2!", "\n"]], k=3)
        for _ in range(100)
    ]
    texts = [
        " ".join(rng.choice(rng.choice(pool)) for _ in range(rng.randint(5, 200)))
        for pool in pools
    ]
    for text, row in zip(
        texts,
        sorted(identify_languages(documents(spark, texts), dictionaries).collect()),
    ):
        normalized = re.sub("[0-9,!]", "", text.lower().replace("\n", " ")).encode()
        sizes = [
            (len(language._create_compressor(dictionary).compress(normalized)), lang)
            for lang, dictionary in dictionaries.items()
        ]
        (best_size, best_lang), (second_best_size, _), _ = sorted(sizes)
        assert (row.lang_pred, row.margin) == (
            best_lang,
            pytest.approx(1 - best_size / second_best_size),
        )
        assert row.rejected == (row.margin < 0.02)
