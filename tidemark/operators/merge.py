"""Union, upsert and deduplication of keyed rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from tidemark.operators.joins import join_grouped, anti_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def upsert(target_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Drop the target rows whose key is in the batch, then append the whole batch.

    Matching target rows are always replaced in full. Neither side is deduplicated, and null
    keys never match.
    """
    return anti_join(target_df, batch_df, key).unionByName(batch_df)


def replay_upserts(batches_df: DataFrame, key: str, batch_column: str) -> DataFrame:
    """Compute in one step the result of upserting multiple batches in ascending `batch_column` order.

    Each key keeps all its rows from the latest batch that contains it. Rows with a null key are always kept.
    """
    non_null_df = batches_df.filter(col(key).isNotNull())
    last_batch_df = non_null_df.groupBy(key).agg(
        F.max(batch_column).alias("_last_batch")
    )
    latest_df = join_grouped(non_null_df, last_batch_df, key).filter(
        col(batch_column) == col("_last_batch")
    )
    return batches_df.filter(col(key).isNull()).unionByName(
        latest_df.drop("_last_batch")
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`, where nulls sort first.

    Uses an aggregation instead of a window, so a key's rows are reduced on the map side and are
    never all shuffled to one task.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_columns), struct(*order_by)).alias("_newest")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_newest.*")
