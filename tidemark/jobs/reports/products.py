"""Product reports: best sellers, market basket analysis and product families linked by shared SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, row_number

from tidemark.operators.baskets import find_frequent_pairs
from tidemark.operators.components import connected_components
from tidemark.operators.joins import join_grouped
from tidemark.shop.data import current_shop
from tidemark.shop.order_lines import get_listed_options
from tidemark.shop.tables import ORDER_DETAILS


def top_skus_per_collection(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the best-selling SKUs in each collection, ranked by units sold with ties broken by SKU.

    Spark also applies the rank limit before the shuffle, so each task emits at most `top`
    SKUs per collection.
    """
    sales = (
        ORDER_DETAILS.target_rows(current_shop(spark, data_dir))
        .groupBy("collection_id", "sku")
        .agg(count("*").alias("units"), F.sum("price").alias("revenue"))
    )
    rank = row_number().over(
        Window.partitionBy("collection_id").orderBy(desc("units"), "sku")
    )
    ranked = sales.select(
        "collection_id", rank.alias("sales_rank"), "sku", "units", "revenue"
    )
    return ranked.filter(col("sales_rank") <= top)


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that appear together in at least `min_baskets` orders, with their lift."""
    shop = current_shop(spark, data_dir)
    order_items = (
        shop.table("order_details").select("order_id", "product_id").dropna().distinct()
    )
    matched_items = order_items.join(shop.table("orders"), "order_id", "left_semi")
    pairs = find_frequent_pairs(matched_items.toDF("basket", "item"), min_baskets)
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components by shared SKU, using the smallest product ID as `family_id`."""
    shop = current_shop(spark, data_dir)
    products = shop.table("products").select(col("id").alias("product_id"))
    skus = get_listed_options(
        shop.table("products"), shop.table("product_options")
    ).filter(col("sku") != "")
    # Linking each product to the smallest product ID for its SKU yields the same components as linking all pairs.
    id_bounds = skus.groupBy("sku").agg(
        F.min("product_id").alias("first"), F.max("product_id").alias("last")
    )
    edges = join_grouped(
        skus, id_bounds.filter(col("first") < col("last")), "sku"
    ).select("product_id", "first")

    components = connected_components(edges).toDF("product_id", "family_id")
    family_sizes = components.groupBy("family_id").agg(
        (count("*") + 1).alias("family_size")
    )
    family_id = coalesce("family_id", "product_id")
    families = products.join(components, "product_id", "left").withColumn(
        "family_id", family_id
    )
    return (
        join_grouped(families, family_sizes, "family_id", "left")
        .fillna({"family_size": 1})
        .select("product_id", "family_id", "family_size")
    )
