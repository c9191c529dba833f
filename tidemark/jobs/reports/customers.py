"""Customer reports. Orders are aggregated per user before any join because the guest account skews `user_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_diff,
    get,
    grouping_id,
    lag,
    lit,
    month,
    struct,
    when,
    year,
)

from tidemark.functions.nulls import sum_or_zero
from tidemark.functions.times import truncate_to_date, truncate_to_month
from tidemark.shop.codes import gender_label, payment_method
from tidemark.shop.data import current_shop


def revenue_by_partnership_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by referring partner and gender, with subtotals and a grand total.

    Only `grouped_by` distinguishes a subtotal row from the group of users with a null partner.
    """
    shop = current_shop(spark, data_dir)
    orders = shop.table("orders")
    user_totals = orders.groupBy("user_id").agg(
        count("*").alias("orders"), F.sum("total_price").alias("spend")
    )
    grouping_labels = array(*map(lit, ("both", "partnership", "gender", "total")))
    return (
        user_totals.join(shop.table("users"), "user_id", "left")
        .withColumn("gender", gender_label(col("gender")))
        .cube("partnership", "gender")
        .agg(
            get(grouping_labels, grouping_id().cast("int")).alias("grouped_by"),
            F.sum("orders").alias("order_count"),
            count("user_id").alias("buyer_count"),
            sum_or_zero("spend").alias("revenue"),
        )
        .select(
            "grouped_by",
            "partnership",
            "gender",
            "order_count",
            "buyer_count",
            "revenue",
        )
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly signup cohort that orders in the signup month and in each later month."""
    shop = current_shop(spark, data_dir)
    users = (
        shop.table("users")
        .select("user_id", truncate_to_month("created").alias("cohort_month"))
        .dropna()
    )
    cohort_sizes = users.groupBy("cohort_month").agg(count("*").alias("cohort_users"))
    active_counts = (
        shop.table("orders")
        .select("user_id", truncate_to_month("added").alias("month"))
        .distinct()
        .join(users, "user_id")
        .filter(col("month") >= col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_users"))
    )
    months_since = (
        (year("month") - year("cohort_month")) * 12
        + month("month")
        - month("cohort_month")
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        months_since.alias("months_since"),
        "cohort_users",
        "active_users",
        (col("active_users") / col("cohort_users")).alias("retention"),
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's lifetime orders and spend, first and last order, longest gap and latest payment method.

    Orders are pre-aggregated by user and day, so each window partition has at most one row per day.
    """
    shop = current_shop(spark, data_dir)
    order_struct = struct(
        "added", "order_id", payment_method(col("vendortxcode")).alias("method")
    )
    daily_orders = (
        shop.table("orders")
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", truncate_to_date("added").alias("day"))
        .agg(
            count("*").alias("orders"),
            F.sum("total_price").alias("spend"),
            F.min("added").alias("first"),
            F.max(when(col("added").isNotNull(), order_struct)).alias("last"),
        )
    )
    gap_days = date_diff(
        "day", lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    )
    user_totals = (
        daily_orders.withColumn("pause", gap_days)
        .groupBy("user_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("spend").alias("spend"),
            F.min("first").alias("first_order"),
            F.max("last").alias("last"),
            # Multiple orders on the same day count as a gap of 0 days.
            F.max(
                coalesce("pause", when(col("day").isNotNull() & (col("orders") > 1), 0))
            ).alias("pause"),
        )
    )
    return (
        shop.table("users")
        .join(user_totals, "user_id", "left")
        .fillna({"order_count": 0, "spend": 0.0})
        .select(
            "user_id",
            "order_count",
            "spend",
            "first_order",
            col("last.added").alias("last_order"),
            col("pause").alias("longest_pause_days"),
            col("last.method").alias("last_payment_method"),
        )
    )
