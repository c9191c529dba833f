"""Exact order statistics that never shuffle a whole column to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tidemark.operators.joins import join_grouped
from tidemark.operators.sequences import (
    find_large_groups,
    split_groups,
    split_table,
    add_lag_lead,
)

TOP_K_ROWS = 10_000


def nth_smallest(df: DataFrame, column: str, n: int) -> Any:
    """Return the n-th smallest non-null value, counting duplicates, or the maximum if there are fewer than `n`."""
    return nth_smallest_with_found_flag(df, column, n)[0]


def nth_smallest_with_found_flag(
    df: DataFrame, column: str, n: int
) -> tuple[Any, bool]:
    """Return the `nth_smallest` value and whether at least `n` non-null values exist, using one query.

    A small `n` needs only each task's n smallest values. A large one requires a distributed sort.
    """
    values_df = df.select(column).filter(col(column).isNotNull())
    if n <= TOP_K_ROWS:
        smallest_df = values_df.orderBy(column).limit(n)
        count_expr = count("*")
    else:
        ranked_df = add_rank_bounds(values_df.groupBy(column).count(), [], column)
        smallest_df = ranked_df.filter(col("first_rank") <= n)
        count_expr = F.max("last_rank")
    value, num_values = smallest_df.agg(F.max(column), count_expr).first()
    return value, (num_values or 0) >= n


def exact_median(counts_df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the `median` of `column` per group, given each value's `count` in each group.

    The median of an even number of values is the mean of the middle two. `keys` must not be null.
    """
    sizes_df = counts_df.groupBy(*keys).agg(F.sum("count").alias("size"))
    is_middle_value = (2 * col("last_rank") >= col("size")) & (
        2 * col("first_rank") <= col("size") + 2
    )
    middle_df = join_grouped(
        add_rank_bounds(counts_df, keys, column), sizes_df, list(keys)
    ).filter(is_middle_value)
    # Rebalancing shuffles at most two rows per group and lets AQE split a skewed group in the join.
    return middle_df.hint("rebalance").groupBy(*keys).agg(avg(column).alias("median"))


def add_rank_bounds(
    counts_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute the `first_rank` and `last_rank` of each distinct value within its group, given its `count`."""
    order_by = [column]
    chunked_df = (
        split_groups(counts_df, keys, order_by, find_large_groups(counts_df, keys))
        if keys
        else split_table(counts_df, order_by)
    )
    return add_lag_lead(
        chunked_df, keys, order_by, order_by, weight=col("count")
    ).select(
        *keys,
        column,
        (col("running_total") - col("count") + 1).alias("first_rank"),
        col("running_total").alias("last_rank"),
    )
