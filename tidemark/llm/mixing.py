"""Weighted sampling of sources to a target mixture, using only Spark built-in functions.

Sizes are summed per source, the budget is allocated by weight, and each source's target divided by its size is
its sampling rate. Each document is emitted floor(rate) times, plus once more with probability equal to the rate's
fractional part. Sampling uses a hash of the document, so the mix is deterministic across reruns and task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    nvl,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from tidemark.llm.columns import WORD_PATTERN, index_range, text_or_empty, join_findings
from tidemark.operators.salting import NUM_SALTS, find_hot_keys
from tidemark.session import ScratchSpace, materialize

# Plans with up to this many sources (one fixed-width row each) are broadcast to avoid shuffling the documents.
# Larger plans use a shuffle join with hot sources salted.
BROADCAST_SOURCES = 200_000


def word_count() -> Column:
    """Return the word count, the default measure of document size."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_rate: float = 4.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the `weight`, `source_size`, `target` size and sampling `rate` for each `source` in `docs`.

    `weights` has columns `source` and `weight`. The mix is `budget` times as large as `docs`, measured by `size`
    (e.g. a token count column). Each target is capped at `max_rate` times its source's size. The excess is
    redistributed to the other sources by weight, so the mix is under budget only if all of them are capped.

    Null is treated as a regular source. Sources with no weight or zero size get a target of 0, and duplicate weights
    are summed. A null or negative size counts as 0. A negative or infinite weight raises ValueError.
    """
    if budget < 0 or not 0 < max_rate < math.inf:
        raise ValueError(
            "budget must not be negative, and max_rate must be positive and finite"
        )
    source_sizes = docs.groupBy("source").agg(
        F.sum(_document_size(size)).alias("source_size")
    )
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = join_findings(
        source_sizes,
        _source_key(),
        source_weights,
        lambda row: {"weight": nvl(row["weight"], lit(0.0))},
    )

    with ScratchSpace(docs.sparkSession, "source-sizes") as scratch:
        sources, weight, size_cap = (
            scratch.keep(sources),
            col("weight"),
            col("source_size") * float(max_rate),
        )
        total_size, invalid_count = sources.agg(
            F.sum("source_size"), count_if((weight < 0) | (weight >= math.inf))
        ).first()
        if invalid_count:
            raise ValueError("weights must be finite and not negative")
        size_per_weight = _compute_size_per_weight(
            sources.filter(weight > 0), size_cap, budget * (total_size or 0)
        )
        target = when(weight > 0, least(weight * size_per_weight, size_cap)).otherwise(
            0.0
        )
        rate = when(
            target > 0, least(target / col("source_size"), lit(float(max_rate)))
        ).otherwise(0.0)
        return materialize(
            sources.withColumns({"target": target, "rate": rate}), "mix-plan"
        )


def mix_sources(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 0,
    size: Column | None = None,
    keep_left_out: bool = False,
) -> DataFrame:
    """Sample `docs` according to `plan`, emitting each document `copies` times with a 1-based `copy` number.

    Also adds the document's `size`, and its source's `source_size` and `target` from `plan`. With `keep_left_out`,
    unsampled documents are emitted once, as copy 0. A source's expected size in the mix equals its target, with a
    standard error of at most half the square root of the sum of its squared document sizes.

    Null and empty texts have size 0 and are sampled normally, and a text of any length takes one pass. Sampling
    hashes the id and the text, so duplicate texts with different ids are sampled independently and duplicate rows
    get the same result. Sources missing from `plan` are not sampled.
    """
    rates = plan.select(_source_key().alias("key"), "source_size", "target", "rate")
    join_key, rates = (
        (_source_key(), broadcast(rates))
        if rates.count() <= BROADCAST_SOURCES
        else _salt_hot_sources(docs, rates)
    )
    # Hash before the join so the text column can be pruned from the shuffle when it is not needed downstream.
    uniform_draw = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 11
    ) / float(2**53)
    docs_with_draw = docs.withColumns(
        {"size": _document_size(size), "copies": uniform_draw}
    )

    def build_sampling_columns(plan_row: Column) -> dict[str, Column]:
        rate = nvl(plan_row["rate"], lit(0.0))
        copies = floor(rate) + (col("copies") < rate - floor(rate)).cast("long")
        return {
            "source_size": plan_row["source_size"],
            "target": plan_row["target"],
            "copies": copies,
        }

    docs_with_copies = join_findings(
        docs_with_draw, join_key, rates, build_sampling_columns
    )
    unsampled_copy_numbers = lit([0] if keep_left_out else None).cast("array<long>")
    copy_numbers = when(col("copies") > 0, sequence(lit(1), "copies")).otherwise(
        unsampled_copy_numbers
    )
    return docs_with_copies.withColumn("copy", explode(copy_numbers))


def _document_size(size: Column | None) -> Column:
    return greatest((word_count() if size is None else size).cast("long"), lit(0))


def _source_key() -> Column:
    """Return a non-null join key based on a 128-bit hash of the source."""
    return coalesce(unhex(md5(col("source").cast("string"))), lit(b""))


def _salt_hot_sources(docs: DataFrame, rates: DataFrame) -> tuple[Column, DataFrame]:
    """Return a salted join key that spreads hot sources across tasks, and `rates` replicated once per salt."""
    [hot_keys] = find_hot_keys(
        docs.select(_source_key().alias("key")), ["key"], row_id=None
    )

    def get_salt_count(source: Column) -> Column:
        return when(xxhash64(source).isin(list(hot_keys.hashes)), NUM_SALTS).otherwise(
            1
        )

    def build_salted_key(source: Column, salt: Column) -> Column:
        return struct(source.alias("source"), salt.alias("salt"))

    join_key = build_salted_key(
        _source_key(), pmod(F.hash("doc_id", "text"), get_salt_count(_source_key()))
    )
    replicated_rates = rates.withColumn(
        "salt", explode(index_range(get_salt_count(col("key"))))
    )
    return join_key, replicated_rates.withColumn(
        "key", build_salted_key(col("key"), col("salt"))
    ).drop("salt")


def _compute_size_per_weight(
    sources: DataFrame, size_cap: Column, budget: float
) -> float:
    """Compute the size allocated per unit of weight, with each source capped at `size_cap` (water-filling).

    Each iteration collects a single aggregate row, regardless of the number of sources. The allocation increases
    monotonically and converges when no additional source reaches its cap.
    """
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= size_cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, size_cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        if uncapped_weight is None:
            return math.inf
        next_size_per_weight = (budget - (capped_size or 0.0)) / uncapped_weight
        if next_size_per_weight <= size_per_weight:
            return size_per_weight
        size_per_weight = next_size_per_weight
