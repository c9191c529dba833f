"""Collection recommendations for each buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from tidemark.operators.recommend import recommend_items
from tidemark.shop.data import current_shop
from tidemark.shop.order_lines import get_collection_sales


def recommend_collections(
    spark: SparkSession, data_dir: str, top_k: int = 10
) -> DataFrame:
    """Recommend `top_k` collections to each buyer, based on purchases by users with similar histories.

    For buyers of two or more collections, the one with the latest first purchase is held out so that
    hit rate can be evaluated. The size of a user's history is bounded by the number of collections.
    """
    first_purchases_df = (
        get_collection_sales(current_shop(spark, data_dir))
        .filter(col("user_id").isNotNull() & col("added").isNotNull())
        .groupBy("user_id", "collection_id")
        .agg(F.min("added").alias("first_bought"))
    )
    sorted_collections = sort_array(
        collect_list(struct("first_bought", "collection_id"))
    )["collection_id"]
    history_df = first_purchases_df.groupBy("user_id").agg(
        sorted_collections.alias("bought")
    )
    training_items = F.slice("bought", 1, greatest(size("bought") - 1, lit(1)))
    recommendations_df = recommend_items(
        history_df.select(col("user_id").alias("user"), training_items.alias("items")),
        top_k,
    )
    return recommendations_df.toDF("user_id", "list_rank", "collection_id")
