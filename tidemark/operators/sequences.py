"""Ordered window calculations that scale to groups of any size.

A window function sends each group to one task, which fails once a single group is a sizeable part
of a large table. Here large groups are first split into consecutive chunks. The window runs per chunk,
and values needed across chunk boundaries are joined from a summary table with one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from tidemark.functions.nulls import zero_if_null
from tidemark.session import materialize

CHUNK_COLUMN = "_piece"
LONG_GROUP_ROWS = 20_000


def find_large_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches the rows of large groups, or None if there are no such groups.

    With P shuffle partitions, up to P of the largest groups are selected, so any other has at most
    `LONG_GROUP_ROWS` rows or 1/P of the table, the share that a task processes anyway.
    """
    group_hash = xxhash64(*keys)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes_df = (
        df.groupBy(group_hash.alias("group"))
        .count()
        .filter(col("count") > LONG_GROUP_ROWS)
    )
    large_group_hashes = [
        row.group for row in sizes_df.orderBy(desc("count")).take(num_partitions)
    ]
    return group_hash.isin(large_group_hashes) if large_group_hashes else None


def split_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_large_group: Column | None,
) -> DataFrame:
    """Add `CHUNK_COLUMN`, a chunk id that is null in small groups and ascends with `order_by` in large ones.

    `order_by` must be unique within a group.
    """
    unchunked_df = df.withColumn(CHUNK_COLUMN, lit(None).cast("int"))
    if is_large_group is None:
        return unchunked_df
    chunked_df = (
        df.filter(is_large_group)
        .repartitionByRange(*keys, *order_by)
        .withColumn(CHUNK_COLUMN, spark_partition_id())
    )
    # Range boundaries are sampled, so materialize the chunks before use to keep their ids stable.
    return unchunked_df.filter(~is_large_group).unionByName(
        materialize(chunked_df, "pieces")
    )


def split_table(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Apply `split_groups` to the whole table as one large group with no keys."""
    return split_groups(df, [], order_by, lit(True))


def add_lag_lead(
    pieces: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Compute lag, lead and a running total per group of `pieces`, the optionally filtered output of `split_groups`.

    Adds `previous` and `following`, structs of the adjacent rows' `value_columns` that are null at the
    group boundaries, and `running_total`, the sum of `weight` up to and including the current row. Without
    a weight, this is the 1-based row number.
    """
    weight = lit(1) if weight is None else weight
    value_struct = struct(*value_columns)
    sort_key = struct(*order_by)
    chunk_key = struct(*keys, CHUNK_COLUMN).alias("_place")

    # At most one row per shuffle partition plus one per large group, so it is safe to broadcast.
    group_window = Window.partitionBy(*keys).orderBy(CHUNK_COLUMN)
    boundaries_df = (
        pieces.filter(col(CHUNK_COLUMN).isNotNull())
        .groupBy(*keys, CHUNK_COLUMN)
        .agg(
            min_by(value_struct, sort_key).alias("_first"),
            max_by(value_struct, sort_key).alias("_last"),
            F.sum(weight).alias("_total"),
        )
        .select(
            chunk_key,
            lag("_last").over(group_window).alias("_before"),
            lead("_first").over(group_window).alias("_after"),
            F.sum("_total")
            .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_offset"),
        )
    )

    chunk_window = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(*order_by)
    windowed_df = pieces.withColumns(
        {
            "_previous": lag(value_struct).over(chunk_window),
            "_following": lead(value_struct).over(chunk_window),
            "_running": F.sum(weight).over(
                chunk_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_place": chunk_key,
        }
    )
    return windowed_df.join(broadcast(boundaries_df), "_place", "left").select(
        *[
            name
            for name in pieces.columns
            if name not in ("previous", "following", "running_total")
        ],
        coalesce("_previous", "_before").alias("previous"),
        coalesce("_following", "_after").alias("following"),
        (col("_running") + zero_if_null("_offset")).alias("running_total"),
    )


def collapse_consecutive_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the first row of each run of consecutive rows with the same `value_columns`, using null-safe equality.

    Exact duplicates are ignored. `stretch_no` numbers a group's runs from 1, and `following`
    holds the `order_by` and `value_columns` of the next run's first row.
    """
    df = df.select(*keys, *order_by, *value_columns)
    chunked_df = split_groups(
        df.distinct(), keys, order_by, find_large_groups(df, keys)
    )
    run_starts_df = add_lag_lead(chunked_df, keys, order_by, value_columns).filter(
        ~col("previous").eqNullSafe(struct(*value_columns))
    )
    numbered_df = add_lag_lead(
        run_starts_df, keys, order_by, [*order_by, *value_columns]
    )
    return numbered_df.select(
        *df.columns, col("running_total").cast("int").alias("stretch_no"), "following"
    )
