"""Imputation of missing costs, which the fact table defaults to 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    try_divide,
    var_pop,
    when,
)

from tidemark.functions.nulls import zero_if_null
from tidemark.operators.joins import join_grouped
from tidemark.session import materialize
from tidemark.shop.data import current_shop
from tidemark.shop.order_lines import COST_KEY, STOCK_KEY, get_listed_options
from tidemark.sources.base import Source

# Hold out about 1 in N known costs for model evaluation.
HOLDOUT_MODULUS = 5


def estimate_missing_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an `estimated_cost` for every stock code sold in a collection.

    Cost is modelled as the selling price times a per-collection cost ratio. Each collection's ratio is
    the geometric mean of its known ratios, shrunk towards the global ratio according to the
    within-collection and between-collection variances.
    """
    sold_df = materialize(
        _summarize_sold_stock(current_shop(spark, data_dir)), "sold-stock"
    )
    training_df = sold_df.filter(col("known_cost").isNotNull() & ~col("held_out"))
    log_cost_ratio = log("known_cost") - log("mean_price")
    collection_stats_df = training_df.groupBy("collection_id").agg(
        count("*").alias("n"),
        avg(log_cost_ratio).alias("mean"),
        var_pop(log_cost_ratio).alias("variance"),
    )
    n = col("n")
    global_mean, within_var, between_var = collection_stats_df.agg(
        avg("mean"),
        try_divide(F.sum(n * col("variance")), F.sum(n - 1)),
        var_pop("mean"),
    ).first()

    weight = (
        n / (n + within_var / between_var) if within_var and between_var else lit(1.0)
    )
    offsets_df = collection_stats_df.select(
        "collection_id", (weight * (col("mean") - global_mean)).alias("offset")
    )
    estimate = col("mean_price") * exp(zero_if_null("offset") + global_mean)
    return join_grouped(sold_df, offsets_df, "collection_id", "left").select(
        *sold_df.columns, estimate.alias("estimated_cost")
    )


def _summarize_sold_stock(shop: Source) -> DataFrame:
    """Return `mean_price`, `known_cost` and `held_out` per collection and stock code with a cost row and a sale."""
    sales_df = (
        shop.table("order_details")
        .filter(col("price") > 0)
        .groupBy(*STOCK_KEY)
        .agg(
            F.sum("price").alias("takings"),
            count("*").alias("units"),
            F.min("order_detail_id").alias("first_line"),
        )
    )
    options_df = get_listed_options(
        shop.table("products"), shop.table("product_options").distinct()
    )
    prices_df = (
        options_df.join(sales_df, STOCK_KEY)
        .groupBy(*COST_KEY)
        .agg(
            (F.sum("takings") / F.sum("units")).alias("mean_price"),
            F.min("first_line").alias("first_line"),
        )
    )
    positive_cost = when(col("cost_price") > 0, col("cost_price"))
    costs_df = (
        shop.table("product_collection")
        .groupBy(*COST_KEY)
        .agg(avg(positive_cost).alias("known_cost"))
    )
    is_holdout = col("known_cost").isNotNull() & (
        col("first_line") % HOLDOUT_MODULUS == 0
    )
    return prices_df.join(costs_df, COST_KEY).select(
        *COST_KEY, "mean_price", "known_cost", is_holdout.alias("held_out")
    )
