"""Exact co-occurrence counts of frequent item pairs, for market basket analysis.

Enumerating all pairs is quadratic in the size of the largest basket. Most pairs can be pruned up front
with the prefix filter from set-similarity joins (Chaudhuri et al., 2006): a pair that shares k baskets
still shares one after each item's k - 1 largest baskets are deferred. Candidates are therefore generated
from the remaining baskets, and the deferred baskets are only probed for those candidates.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tidemark.functions.nulls import zero_if_null
from tidemark.operators.joins import prepare_for_skew_join
from tidemark.operators.salting import find_hot_keys
from tidemark.session import materialize

# Up to this basket size, enumerating pairs is cheaper than deferring. Larger baskets are paired in blocks of this size.
ITEMS_PER_BLOCK = 512


def find_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find item pairs that co-occur in at least `min_baskets` baskets, given distinct (`basket`, `item`) rows.

    Returns `item_a` < `item_b`, their co-occurrence count (`together`), each item's basket count (`baskets_a`,
    `baskets_b`) and their `lift`. Hot items and very large baskets are spread across tasks to avoid skew.
    """
    basket_items = materialize(basket_items, "baskets")
    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    frequent_items = materialize(frequent_items, "frequent-items")
    hot_items, hot_baskets = find_hot_keys(
        basket_items, ["item"], ["basket"], row_id="basket"
    )
    filtered_df = hot_items.join(basket_items, frequent_items, "left_semi")
    basket_sizes = filtered_df.groupBy("basket").agg(count("*").alias("size"))
    with_basket_size = replace(hot_baskets, row_id="item").join(
        filtered_df, prepare_for_skew_join(basket_sizes, "basket")
    )
    with_basket_size = materialize(
        with_basket_size.filter(col("size") > 1), "sized-baskets"
    )

    pairs = _count_pairs(with_basket_size, min_baskets).filter(
        col("together") >= min_baskets
    )
    for side, other_side in ("ab", "ba"):
        side_hot_items = replace(
            hot_items, on=[f"item_{side}"], row_id=f"item_{other_side}"
        )
        pairs = side_hot_items.join(
            pairs, frequent_items.toDF(f"item_{side}", f"baskets_{side}")
        )
    total_baskets = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    lift = (
        col("together")
        * total_baskets
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return pairs.select(
        "item_a", "item_b", "together", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _count_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return exact co-occurrence counts (`together`) for a superset of the pairs that reach `min_baskets`."""
    large_baskets = basket_items.filter(col("size") > ITEMS_PER_BLOCK)
    if large_baskets.isEmpty():
        return _count_pairs_by_tile(basket_items)

    largest_first = Window.partitionBy("item").orderBy(desc("size"), desc("basket"))
    deferred = large_baskets.withColumn(
        "place", row_number().over(largest_first)
    ).filter(col("place") < min_baskets)
    deferred = materialize(deferred.select("basket", "item"), "set-aside")
    candidates = materialize(
        _count_pairs_by_tile(
            basket_items.join(deferred, ["basket", "item"], "left_anti")
        ),
        "candidates",
    )

    # Count the baskets that were deferred for either item. Each item has fewer than `min_baskets` of them.
    pair_cols = ["item_a", "item_b"]
    probes = [
        candidates.join(deferred.toDF("basket", join_col), join_col).select(
            *pair_cols, "basket", col(other_col).alias("item")
        )
        for join_col, other_col in (pair_cols, pair_cols[::-1])
    ]
    matches = (
        probes[0]
        .unionByName(probes[1])
        .join(large_baskets, ["basket", "item"], "left_semi")
    )
    deferred_counts = matches.groupBy(*pair_cols).agg(
        count_distinct("basket").alias("late")
    )
    total_count = col("together") + zero_if_null("late")
    return candidates.join(deferred_counts, pair_cols, "left").select(
        *pair_cols, total_count.alias("together")
    )


def _count_pairs_by_tile(basket_items: DataFrame) -> DataFrame:
    """Count pairs by tile (two blocks of one basket), so that no task has to process an entire large basket."""
    num_blocks = ceil(col("size") / ITEMS_PER_BLOCK)
    item_block = col("own")
    other_block = col("other")
    tiles = (
        basket_items.select(
            "basket",
            "item",
            pmod(xxhash64("item"), num_blocks).alias("own"),
            num_blocks.alias("blocks"),
        )
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy(
            "basket",
            least(item_block, other_block).alias("low"),
            greatest(item_block, other_block).alias("high"),
        )
        .agg(
            collect_list(when(item_block <= other_block, col("item"))).alias("in_low"),
            collect_list(when(item_block >= other_block, col("item"))).alias("in_high"),
        )
    )
    pairs = tiles.withColumn("one", explode("in_low")).withColumn(
        "two", explode("in_high")
    )
    return (
        pairs.filter((col("low") < col("high")) | (col("one") < col("two")))
        .groupBy(
            least("one", "two").alias("item_a"), greatest("one", "two").alias("item_b")
        )
        .agg(count("*").alias("together"))
    )
