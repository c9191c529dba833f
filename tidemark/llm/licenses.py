"""License scanning with MinHash retrieval and exact containment checks, using only built-in Spark functions.

Texts are split into two-word shingles, and MinHash band keys are computed over sliding windows of shingles. A key
collision between a text window and a notice window gives a candidate start position for that notice. The candidate
matches if its span contains enough of the notice's shingles. Only texts with a candidate are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.llm.columns import bind_once, index_range, row_key, join_findings, words
from tidemark.llm.license_notices import NOTICES, Notice
from tidemark.operators.narrowing import might_match
from tidemark.session import ScratchSpace, materialize

# Runs of letters and runs of digits are separate tokens, as is the "v" in "GPLv3".
WORD_PATTERN = r"[al]?gpl(?=v)|\p{L}+|\p{N}+"

# Windows span 4 shingles, with a stride of 2 for texts and 1 for notices. If a text contains five consecutive
# words of a notice, or all of a shorter notice, some pair of windows therefore has a similarity of at least 0.5.
WINDOW, STRIDE, LEAST_SIMILARITY = 4, 2, 0.5
ROWS_PER_BAND = 2

# Broadcast the index if it has at most this many band keys (one fixed-width row each); otherwise use a shuffle join.
MAX_BROADCAST_BANDS = 500_000

_MEMBER_COLUMNS = [f"member_{offset}" for offset in range(WINDOW)]


def compute_min_bands(similarity: float, rows_per_band: int, probability: float) -> int:
    """Return the minimum number of LSH bands for sets of this similarity to collide with the given probability."""
    return math.ceil(
        math.log(1 - probability) / math.log(1 - similarity**rows_per_band)
    )


def scan_licenses(
    docs: DataFrame,
    notices: DataFrame | Sequence[Notice] = NOTICES,
    containment: float = 0.8,
    retrieval: float = 0.999,
) -> DataFrame:
    """Add `licenses`, the sorted names of the licenses each text declares, and `license_matches` with match details.

    `notices` may be a DataFrame of any size, such as full license texts, with the fields of `Notice` as columns.
    Each notice needs at least three words. It matches a span of similar length that contains at least the fraction
    `containment` of its shingles, ignoring case and punctuation. Such a span is retrieved with a probability of at
    least `retrieval`. Among overlapping matches in a family, only those with the highest score (matched minus
    missing shingles) are kept. A version 3 notice is therefore not also reported as version 2, while a second
    notice elsewhere in the text is still reported.

    Null and empty texts have no licenses. Long texts use eight bytes of memory per word. A row's result depends
    only on its text, regardless of id. Duplicate notices count once.
    """
    num_bands = compute_min_bands(LEAST_SIMILARITY, ROWS_PER_BAND, retrieval)
    with ScratchSpace(docs.sparkSession, "license-index") as scratch:
        templates = scratch.keep(_build_templates(docs.sparkSession, notices))
        can_broadcast = (
            templates.agg(F.sum("length")).first()[0] or 0
        ) * num_bands <= MAX_BROADCAST_BANDS
        texts = docs.select(row_key().alias("key"), "text")
        candidates = scratch.keep(
            _find_candidates(texts, templates, num_bands, can_broadcast)
        )
        spans = _extract_candidate_spans(texts, candidates).join(
            broadcast(templates) if can_broadcast else templates, "notice"
        )
        matches = materialize(
            _select_best_matches(_verify_matches(spans, containment)), "license-matches"
        )

    def build_output_columns(findings: Column) -> dict[str, Column]:
        license_matches = coalesce(findings["matches"], array())
        return {
            "licenses": array_distinct(license_matches["license"]),
            "license_matches": license_matches,
        }

    return join_findings(docs, row_key(), matches, build_output_columns)


def _build_templates(
    spark: SparkSession, notices: DataFrame | Sequence[Notice]
) -> DataFrame:
    if not isinstance(notices, DataFrame):
        exploded = explode(
            lit(list(map(list, notices))).cast("array<array<string>>")
        ).alias("fields")
        fields = (col("fields")[i].alias(name) for i, name in enumerate(Notice._fields))
        notices = spark.range(0, 1, numPartitions=1).select(exploded).select(*fields)
    required = col("required") if "required" in notices.columns else lit("")
    shingled = notices.select(
        "license",
        "family",
        _shingles(col("text")),
        _shingles(required).alias("required"),
    )
    templates = shingled.withColumns(
        {"notice": xxhash64(*shingled.columns), "length": size("shingles")}
    )
    return templates.filter(col("length") > 1).distinct()


def _shingles(text: Column) -> Column:
    """Return the hash of each word bigram, in order."""

    def hash_bigrams(tokens: Column) -> Column:
        return transform(
            index_range(size(tokens) - 1), lambda i: xxhash64(tokens[i], tokens[i + 1])
        )

    return bind_once(words(lower(text), WORD_PATTERN), hash_bigrams).alias("shingles")


def _compute_band_keys(
    df: DataFrame, start_limit: Column, stride: int, num_bands: int
) -> DataFrame:
    """Return a `band_key` row per window and band. Offsets (`at`) are multiples of `stride` below `start_limit`."""
    stop = when(size("shingles") > 1, greatest(start_limit, lit(1))).otherwise(0)
    windows = df.withColumn("at", explode(index_range(stop, stride))).withColumns(
        {
            member: col("shingles")[least(col("at") + offset, size("shingles") - 1)]
            for offset, member in enumerate(_MEMBER_COLUMNS)
        }
    )
    banded = windows.drop("shingles").withColumn(
        "band", explode(sequence(lit(0), lit(num_bands - 1)))
    )
    seeds = [
        xxhash64(col("band") * ROWS_PER_BAND + row) for row in range(ROWS_PER_BAND)
    ]
    minhashes = [
        least(*(xxhash64(col(member).bitwiseXOR(seed)) for member in _MEMBER_COLUMNS))
        for seed in seeds
    ]
    return banded.withColumn("band_key", xxhash64(*minhashes))


def _find_candidates(
    texts: DataFrame, templates: DataFrame, num_bands: int, can_broadcast: bool
) -> DataFrame:
    """Return the candidate spans (`places`) for each text's `key`, each with a `notice` id, `start` and `size`."""
    index = _compute_band_keys(
        templates, col("length") - WINDOW + 1, 1, num_bands
    ).select(
        "band_key",
        "notice",
        "length",
        col("at").alias("notice_at"),
        array(*_MEMBER_COLUMNS).alias("notice_window"),
    )
    windows = _compute_band_keys(
        texts.select("key", _shingles(col("text"))),
        size("shingles") - 1,
        STRIDE,
        num_bands,
    )
    if can_broadcast:
        hits = windows.join(broadcast(index), "band_key")
    else:
        hits = might_match(windows, index.select("band_key")).join(index, "band_key")

    shared = array_intersect(array(*_MEMBER_COLUMNS), "notice_window")
    offset = array_position(array(*_MEMBER_COLUMNS), shared[0]) - array_position(
        "notice_window", shared[0]
    )
    aligned = hits.filter(size(shared) >= 2).withColumn(
        "start", col("at") - col("notice_at") + offset
    )
    # Pad the span to allow for inserted and deleted words. Round its start down so long notices yield few candidates.
    padding = floor(col("length") / 4)
    step = floor(col("length") / 16) + 1
    start = greatest(col("start") - pmod("start", step) - padding, lit(0))
    span = struct(
        "notice",
        start.alias("start"),
        (col("length") + 2 * padding + step).alias("size"),
    )
    return aligned.groupBy("key").agg(collect_set(span).alias("places"))


def _extract_candidate_spans(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the shingles in each candidate span. Candidates grow with the corpus, so they are never broadcast."""
    candidate_texts = might_match(texts, candidates.select("key")).join(
        candidates.hint("shuffle_hash"), "key"
    )
    spans = candidate_texts.select("key", _shingles(col("text")), "places").select(
        "key", "shingles", inline("places")
    )
    return spans.select(
        "key",
        "notice",
        "start",
        F.slice("shingles", col("start") + 1, "size").alias("stretch"),
    )


def _verify_matches(spans: DataFrame, containment: float) -> DataFrame:
    """Return verified matches, with the text positions of the `first` and `last` shingles shared with the notice."""
    num_matched = size("common")
    num_shingles = size(array_distinct("shingles"))
    first, last = (
        col("start") + array_position("stretch", element_at("common", i))
        for i in (1, -1)
    )
    return (
        spans.filter(size(array_except("required", "stretch")) == 0)
        .withColumn("common", array_intersect("stretch", "shingles"))
        .withColumns(
            {
                "containment": num_matched / num_shingles,
                "score": num_matched - (num_shingles - num_matched),
            }
        )
        .filter((num_matched > 0) & (col("containment") >= containment))
        .select(
            "key",
            "family",
            "license",
            "containment",
            "score",
            first.alias("first"),
            last.alias("last"),
        )
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """For each `key`, keep the matches with their family's highest score at their midpoint, one per license."""
    overlap_window = Window.partitionBy("key", "family", "at")
    match_positions = matches.withColumn("at", explode(sequence("first", "last")))
    is_midpoint = col("at") == floor((col("first") + col("last")) / 2)
    return (
        match_positions.withColumn("best", F.max("score").over(overlap_window))
        .filter(is_midpoint & (col("score") == col("best")))
        .groupBy("key", "license", "family")
        .agg(F.max("containment").alias("containment"))
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("license", "family", "containment"))).alias(
                "matches"
            )
        )
    )
