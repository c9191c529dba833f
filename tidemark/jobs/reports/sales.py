"""Sales reports on revenue, margin, VAT and discounts. Null amounts are treated as 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit, unix_date

from tidemark.functions.codes import normalize_code
from tidemark.functions.money import included_vat
from tidemark.functions.nulls import sum_or_zero, zero_if_null
from tidemark.functions.times import truncate_to_date, truncate_to_month
from tidemark.jobs.workspace import Workspace
from tidemark.operators.salting import find_hot_keys
from tidemark.shop.codes import gender_label, payment_method
from tidemark.shop.data import current_shop
from tidemark.shop.order_lines import join_order_lines, read_stock
from tidemark.shop.tables import COLLECTIONS, ORDER_DETAILS


def wide_order_line_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export order line facts denormalized with order, user and collection columns, partitioned by month.

    Lines with no matching user or collection are kept. Users and collection names are joined to the
    orders and stock first, since those have far fewer rows than the order lines.
    """
    shop = current_shop(spark, data_dir)
    [hot_user_keys] = find_hot_keys(
        shop.table("orders"), ["user_id"], row_id="order_id"
    )
    orders = hot_user_keys.join(shop.table("orders"), shop.table("users"), "left")
    stock = read_stock(shop).join(
        COLLECTIONS.target_rows(shop), "collection_id", "left"
    )
    denormalized = join_order_lines(shop.table("order_details"), orders, stock).select(
        "order_detail_id",
        "order_id",
        "user_id",
        gender_label(col("gender")).alias("gender"),
        "partnership",
        payment_method(col("vendortxcode")).alias("payment_method"),
        "collection_id",
        "collection_name",
        "sku",
        zero_if_null("price").alias("price"),
        zero_if_null("cost_price").alias("cost_price"),
        truncate_to_month("added").alias("order_month"),
    )
    path = f"{Workspace(spark, work_dir).path}/order_lines"
    # Rebalance to avoid small files while still splitting large months across tasks.
    denormalized.hint("rebalance", "order_month").write.partitionBy(
        "order_month"
    ).parquet(path)
    return spark.read.schema(denormalized.schema).parquet(path)


def collection_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each collection's revenue and its margin after discount, VAT and cost."""
    shop = current_shop(spark, data_dir)
    totals = (
        ORDER_DETAILS.target_rows(shop)
        .groupBy("collection_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            F.sum("price").alias("revenue"),
            sum_or_zero("discount").alias("discount"),
            F.sum("vat_value").alias("vat_value"),
            F.sum("cost_price").alias("cost"),
        )
    )
    margin = col("revenue") - col("discount") - col("vat_value") - col("cost")
    return totals.join(COLLECTIONS.target_rows(shop), "collection_id", "left").select(
        "collection_id", "collection_name", *totals.columns[1:], margin.alias("margin")
    )


def daily_revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by day and payment method, with rolling revenue over seven calendar days."""
    daily_totals = (
        current_shop(spark, data_dir)
        .table("orders")
        .filter(col("added").isNotNull())
        .groupBy(
            truncate_to_date("added").alias("order_date"),
            payment_method(col("vendortxcode")).alias("payment_method"),
        )
        .agg(
            count("*").alias("order_count"),
            sum_or_zero("total_price").alias("revenue"),
            sum_or_zero("delivery_price").alias("delivery_revenue"),
        )
    )
    window_7d = (
        Window.partitionBy("payment_method")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.withColumn("revenue_7d", F.sum("revenue").over(window_7d))


def monthly_vat_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the VAT included in line prices with the VAT stored on the orders, by month and rate."""
    shop = current_shop(spark, data_dir)
    gross_by_order = (
        shop.table("order_details")
        .groupBy("order_id")
        .agg(F.sum("price").alias("gross"))
    )
    return (
        shop.table("orders")
        .join(gross_by_order, "order_id", "left")
        .groupBy(
            truncate_to_month("added").alias("order_month"),
            greatest("vat", lit(0.0)).alias("vat_rate"),
        )
        .agg(
            count("*").alias("order_count"),
            sum_or_zero("gross").alias("gross"),
            F.sum(included_vat("gross", "vat")).alias("line_vat"),
            sum_or_zero("vat_value").alias("stored_vat"),
        )
    )


def discount_code_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the usage and cost of each discount code, ignoring ASCII case and padding."""
    return (
        current_shop(spark, data_dir)
        .table("orders")
        .withColumn("code", normalize_code(col("discountcode")))
        .filter(col("code") != "")
        .groupBy("code")
        .agg(
            count("*").alias("order_count"),
            count_distinct("user_id").alias("user_count"),
            sum_or_zero("total_price").alias("revenue"),
            F.sum(greatest("discount", lit(0.0))).alias("discount_given"),
            F.min("added").alias("first_used"),
            F.max("added").alias("last_used"),
        )
    )
