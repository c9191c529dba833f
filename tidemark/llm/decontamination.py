"""Benchmark decontamination by template matching, using only Spark built-in functions.

Numbers, names and units are replaced with typed placeholders, so a question and its re-parameterised
copy have the same template. Template windows and literal token windows are joined on their hashes. Each match
aligns the whole item with the document, and the aligned tokens count if they fill the item's slots consistently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_prepend,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tidemark.llm.columns import bind_once, index_range, row_key, join_findings, words
from tidemark.session import ScratchSpace, materialize

# Scripts written without spaces are tokenized per character. Two kana or ideographs count as one word,
# as do four Thai, Lao, Myanmar or Khmer characters.
_SYLLABIC_RANGES = r"\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_UNSPACED_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF"

# Letters of all other scripts. Basic Latin comes first so that most letters short-circuit the remaining checks.
_SPACED_LETTER_PATTERN = (
    rf"[a-zA-Z[[\p{{L}}\p{{M}}]&&[^{_SYLLABIC_RANGES}{_UNSPACED_RANGES}]]]"
)

# Matches a word, a single letter, a number with its separators, or a unit symbol. Other punctuation is ignored.
TOKEN_PATTERN = (
    rf"{_SPACED_LETTER_PATTERN}+|\p{{N}}(?:[.,]?\p{{N}}){{0,30}}|[\p{{L}}\p{{M}}%$€£¥°]"
)
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words, and units of length, mass, volume, time and money. A unit may also end in "s".
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    mm cm km millimeter centimeter meter metre kilometer kilometre inch inches foot feet ft yard mile mph
    mg kg gram kilogram ton tonne ounce oz pound lb ml milliliter liter litre gallon pint
    second minute hour day week month year cent dollar euro yen rupee percent degree % $ € £ ¥ °
""".split()

# Minimum non-slot words in a passage with changed slot values. Placeholders alone produce too many false positives.
MIN_NON_SLOT_WORDS = 4

# Broadcast the index if it has at most this many windows (fixed-size rows). Larger indexes use a shuffle join.
BROADCAST_WINDOWS = 1_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    max_conflicts: float = 0.2,
    trivial_words: int = 3,
) -> DataFrame:
    """Add a `contaminated` flag and `leaks`, the `item_id`, `coverage` and `changed_slots` of each matched item.

    `benchmark` has `item_id` and `text` columns. An item matches if consistent alignments cover `min_tokens` of its
    tokens, or all of a shorter item. Case and punctuation are ignored, except that capitalisation identifies names.
    An alignment is consistent if it maps slot values one-to-one, with conflicts in at most a `max_conflicts`
    fraction of its slots: Ann may map to Bea throughout, but not to both Bea and Cy. A passage must span at least
    `window` tokens, or all of a shorter item. Verbatim passages always count, so an exact copy of any item with at
    least one token is detected. A passage with changed slot values needs four non-slot words.
    Items of at most `trivial_words` words, such as "Yes", are listed in `leaks` but do not set `contaminated`.

    Null or empty text is never contaminated. Memory use per document is proportional to its token count. A row's
    result depends only on its text, not its id. Duplicate benchmark items count once.
    """
    # Also index each item in lowercase, where no token is treated as a name, to detect lowercased copies.
    case_variants = benchmark.select(
        "item_id", explode(array("text", F.lower("text"))).alias("text")
    ).distinct()
    with ScratchSpace(docs.sparkSession, "benchmark-index") as scratch:
        items = scratch.keep(
            _build_templates(
                case_variants, "item_id", xxhash64("item_id", "text").alias("item")
            )
        )
        index = scratch.keep(_build_window_index(items, window))
        widths = dict(index.groupBy("width").count().collect())
        lookup = (
            broadcast(index) if sum(widths.values()) <= BROADCAST_WINDOWS else index
        )

        windows = _build_templates(docs, row_key().alias("key")).withColumn(
            "width", explode(lit([*widths] or [window]))
        )
        matches = _hash_windows(windows, window).join(lookup.drop("width"), "window")
        offset = col("at") - col("item_at")
        passage = F.slice(
            "tokens",
            greatest(offset, lit(0)) + 1,
            col("length") + least(offset, lit(0)),
        )
        alignments = (
            matches.select(
                "key",
                "item",
                offset.alias("offset"),
                "item_at",
                "verbatim",
                passage.alias("passage"),
            )
            .groupBy("key", "item", "offset")
            .agg(
                first("passage").alias("passage"),
                collect_set(when(col("verbatim"), col("item_at"))).alias(
                    "verbatim_starts"
                ),
            )
            .join(items, "item")
        )
        leaks = materialize(
            _find_leaks(
                _extend_alignments(alignments, window), min_tokens, max_conflicts
            ),
            "leaks",
        )

    def build_columns(finding: Column) -> dict[str, Column]:
        contaminated = coalesce(finding["longest"] > trivial_words, lit(False))
        return {
            "contaminated": contaminated,
            "leaks": coalesce(finding["leaks"], array()),
        }

    return join_findings(docs, row_key(), leaks, build_columns)


def canonicalize_token(token: Column) -> Column:
    """Replace a number, unit or name with its placeholder, and lowercase any other token."""
    units = [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)]
    return bind_once(
        F.lower(token),
        lambda lower: when(lower.isin(NUMBER_WORDS) | token.rlike(r"^\p{N}"), NUMBER)
        .when(lower.isin(units), UNIT)
        .when((lower != token) & token.rlike(r"^\p{Lu}\p{Ll}"), NAME)
        .otherwise(lower),
    )


def _build_templates(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Split each text into `tokens` and hash their canonical (`template`) and lowercase (`literal`) forms."""
    tokenized = df.select(
        *passthrough_cols, words(col("text"), TOKEN_PATTERN).alias("tokens")
    )
    return tokenized.select(
        "*",
        transform("tokens", lambda token: xxhash64(canonicalize_token(token))).alias(
            "template"
        ),
        transform("tokens", lambda token: xxhash64(F.lower(token))).alias("literal"),
    )


def _is_slot(token_hash: Column) -> Column:
    return token_hash.isin(
        *(xxhash64(lit(placeholder)) for placeholder in (NUMBER, NAME, UNIT))
    )


def _count_non_slot_words(template: Column) -> Column:
    return F.size(F.filter(template, lambda token_hash: ~_is_slot(token_hash)))


def _hash_windows(templates: DataFrame, window: int) -> DataFrame:
    """Emit two `window` hash rows per sliding window of `width` tokens: one template, one literal (`is_literal`)."""

    def hash_window(column: str) -> Column:
        token_hashes = [
            when(col("width") > n, col(column)[col("at") + n]) for n in range(window)
        ]
        return xxhash64(lit(column), *token_hashes)

    starts = templates.withColumn(
        "at", explode(index_range(F.size("template") - col("width") + 1))
    )
    hashed = starts.select(
        "*",
        posexplode(array(hash_window("template"), hash_window("literal"))).alias(
            "form", "window"
        ),
    )
    return hashed.withColumn("is_literal", col("form") == 1)


def _build_window_index(items: DataFrame, window: int) -> DataFrame:
    """Index the window hashes of the benchmark items. An item shorter than `window` yields one narrower window.

    Literal hashes are always indexed. Template hashes are only useful for windows with both slots and non-slot words.
    """
    non_empty = items.withColumn("length", F.size("template")).filter(col("length") > 0)
    windows = _hash_windows(
        non_empty.withColumn("width", least("length", lit(window))), window
    )
    non_slot_count = _count_non_slot_words(
        F.slice("template", col("at") + 1, col("width"))
    )
    return windows.filter(
        col("is_literal") | non_slot_count.between(1, col("width") - 1)
    ).select(
        "window",
        "width",
        "item",
        "length",
        col("at").alias("item_at"),
        col("is_literal").alias("verbatim"),
    )


def _extend_alignments(alignments: DataFrame, window: int) -> DataFrame:
    """Add the item positions covered by verbatim windows (`copied`) and template-matching passages (`matched`)."""
    length = F.size("tokens")
    width = least(length, lit(window))

    def is_mismatch(pos: Column) -> Column:
        token = _aligned_token(pos)
        is_match = (xxhash64(F.lower(token)) == col("literal")[pos]) | (
            xxhash64(canonicalize_token(token)) == col("template")[pos]
        )
        return token.isNull() | ~is_match

    def expand_span(left: Column, right: Column) -> Column:
        size = right - left - 1
        is_valid = (size >= width) & (
            _count_non_slot_words(F.slice("template", left + 2, size))
            >= MIN_NON_SLOT_WORDS
        )
        return transform(index_range(when(is_valid, size)), lambda n: left + 1 + n)

    def find_matches(mismatches: Column) -> Column:
        return flatten(
            zip_with(
                array_prepend(mismatches, -1),
                array_append(mismatches, length),
                expand_span,
            )
        )

    copied = flatten(
        transform("verbatim_starts", lambda pos: sequence(pos, pos + width - 1))
    )
    return alignments.withColumns(
        {
            "copied": array_distinct(copied),
            "matched": bind_once(
                F.filter(index_range(length), is_mismatch), find_matches
            ),
        }
    )


def _aligned_token(pos: Column) -> Column:
    """Return the document token aligned with item position `pos`, or null if it falls outside the document."""
    return get("passage", pos + least("offset", lit(0)))


def _weighted_word_count(tokens: Column) -> Column:
    def get_weight(token: Column) -> Column:
        return (
            when(token.rlike(f"[{_SYLLABIC_RANGES}]"), 0.5)
            .when(token.rlike(f"[{_UNSPACED_RANGES}]"), 0.25)
            .otherwise(1.0)
        )

    return aggregate(tokens, lit(0.0), lambda acc, token: acc + get_weight(token))


def _find_leaks(
    alignments: DataFrame, min_tokens: int, max_conflicts: float
) -> DataFrame:
    """For each document `key`, collect the items sufficiently covered by verbatim passages and consistent alignments.

    `longest` is the word count of the longest matched item.
    """

    def map_slot(pos: Column) -> Column:
        return struct(
            F.lower(col("tokens")[pos]).alias("old"),
            F.lower(_aligned_token(pos)).alias("new"),
        )

    def count_distinct(values: Column) -> Column:
        return F.size(array_distinct(values))

    slots = col("slots")
    conflicts = count_distinct(slots) - least(
        count_distinct(slots["old"]), count_distinct(slots["new"])
    )
    is_consistent = conflicts <= max_conflicts * F.size(slots)
    slot_positions = F.filter("matched", lambda pos: _is_slot(col("template")[pos]))
    covered_positions = when(is_consistent, array_union("copied", "matched")).otherwise(
        col("copied")
    )
    changed_count = when(
        is_consistent, F.size(F.filter(slots, lambda slot: slot["old"] != slot["new"]))
    ).otherwise(0)
    covered_items = (
        alignments.withColumn("slots", transform(slot_positions, map_slot))
        .groupBy("key", "item", "item_id", "tokens")
        .agg(
            array_distinct(flatten(collect_set(sort_array(covered_positions)))).alias(
                "covered"
            ),
            F.max(changed_count).alias("changed_slots"),
        )
        .withColumn("words", _weighted_word_count(col("tokens")))
        .filter(
            _weighted_word_count(transform("covered", lambda pos: col("tokens")[pos]))
            >= least("words", lit(min_tokens))
        )
    )
    best_matches = covered_items.groupBy("key", "item_id").agg(
        F.max(F.size("covered") / F.size("tokens")).alias("coverage"),
        F.max("changed_slots").alias("changed_slots"),
        F.max("words").alias("words"),
    )
    return best_matches.groupBy("key").agg(
        sort_array(collect_list(struct("item_id", "coverage", "changed_slots"))).alias(
            "leaks"
        ),
        F.max("words").alias("longest"),
    )
