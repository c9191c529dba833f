"""Checks for source data quality issues that a load would propagate, mask or turn into dropped rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import FloatType

from tidemark.functions.codes import decode, normalize_code
from tidemark.functions.money import to_cents, prorated_discount
from tidemark.functions.nulls import sum_or_zero, zero_if_null
from tidemark.operators.joins import join_grouped, prepare_for_skew_join
from tidemark.operators.merge import union_all
from tidemark.operators.profile import check_referential_integrity, profile_columns
from tidemark.operators.salting import find_hot_keys
from tidemark.shop.codes import GENDERS, PAYMENT_METHODS, provider_code
from tidemark.shop.data import current_shop
from tidemark.shop.order_lines import (
    COST_KEY,
    STOCK_KEY,
    line_amounts,
    get_listed_options,
    join_order_lines,
    read_stock,
)

# Foreign keys in the shop schema: (child table, parent table, child-to-parent column mapping).
FOREIGN_KEYS = {
    "order_user": ("orders", "users", {"user_id": "user_id"}),
    "line_order": ("order_details", "orders", {"order_id": "order_id"}),
    "line_product": ("order_details", "products", {"product_id": "id"}),
    "line_option": (
        "order_details",
        "product_options",
        {"product_id": "product_id", "option_id": "id"},
    ),
    "option_product": ("product_options", "products", {"product_id": "id"}),
    "product_collection": ("products", "collections", {"collection_id": "id"}),
    "cost_collection": ("product_collection", "collections", {"collection_id": "id"}),
}


def lookup_loss_and_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines dropped or duplicated by the fact table's lookup joins, with the first failing lookup.

    Matches are counted on the stock side before the join, so the audit itself never fans out order lines.
    """
    shop = current_shop(spark, data_dir)
    cost_counts_df = (
        shop.table("product_collection")
        .groupBy(*COST_KEY)
        .agg(count("*").alias("cost_rows"))
    )
    options_df = get_listed_options(
        shop.table("products"), shop.table("product_options")
    )
    option_costs_df = join_grouped(options_df, cost_counts_df, COST_KEY, "left")
    stock_df = option_costs_df.groupBy(*STOCK_KEY).agg(
        sum_or_zero("cost_rows").alias("matches")
    )
    orders_df = shop.table("orders").select("order_id", lit(True).alias("has_order"))
    products_df = shop.table("products").select(
        col("id").alias("product_id"), lit(True).alias("has_product")
    )

    lines_df = join_order_lines(
        shop.table("order_details"),
        orders_df,
        prepare_for_skew_join(stock_df, "product_id"),
        "left",
    )
    fact_rows = when(col("has_order"), zero_if_null("matches")).otherwise(0)
    problem = (
        when(col("has_order").isNull(), "no_order")
        .when(col("has_product").isNull(), "no_product")
        .when(col("matches").isNull(), "no_option")
        .when(col("matches") == 0, "no_cost")
        .otherwise("multiplied")
    )
    [product_hot_keys] = find_hot_keys(
        shop.table("order_details"), ["product_id"], row_id="order_detail_id"
    )
    invalid_df = product_hot_keys.join(
        lines_df.filter(fact_rows != 1), products_df, "left"
    )
    return invalid_df.select(
        "order_detail_id",
        problem.alias("problem"),
        fact_rows.alias("fact_rows"),
        "price",
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and orphaned values for every foreign key in the shop schema."""
    shop = current_shop(spark, data_dir)
    return union_all(
        check_referential_integrity(
            shop.table(child), shop.table(parent), columns
        ).select(lit(fk_name).alias("link"), "*")
        for fk_name, (child, parent, columns) in FOREIGN_KEYS.items()
    )


def source_column_profile(
    spark: SparkSession, data_dir: str, table: str = "orders"
) -> DataFrame:
    """Profile a source table to help size warehouse columns and show what null defaults would mask."""
    return profile_columns(current_shop(spark, data_dir).table(table))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each gender and payment code that falls back to the default label.

    `near_label` is the label the code would map to if ASCII case and padding were ignored.
    """
    shop = current_shop(spark, data_dir)

    def count_unmapped(
        field_name: str, df: DataFrame, code: Column, labels: Mapping[str, str]
    ) -> DataFrame:
        raw_value = col("raw_value")
        counts_df = (
            df.groupBy(code.alias("raw_value"))
            .count()
            .filter(decode(raw_value, labels).isNull())
        )
        near_label = decode(
            normalize_code(raw_value),
            {key.upper(): label for key, label in labels.items()},
        )
        return counts_df.select(
            lit(field_name).alias("field_name"),
            raw_value,
            col("count").alias("row_count"),
            near_label.alias("near_label"),
        )

    genders_df = count_unmapped("gender", shop.table("users"), col("gender"), GENDERS)
    methods_df = count_unmapped(
        "payment_method",
        shop.table("orders"),
        provider_code(col("vendortxcode")),
        PAYMENT_METHODS,
    )
    return genders_df.unionByName(methods_df)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines do not sum to the order total, with the discount misallocated as a result."""
    shop = current_shop(spark, data_dir)
    line_totals_df = (
        shop.table("order_details")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"), F.sum(to_cents("price")).alias("line_cents")
        )
    )
    orders_df = shop.table("orders").select(
        "order_id", to_cents("total_price").alias("total_cents"), "discount"
    )
    diff_cents = col("total_cents") - col("line_cents")
    unallocated_discount = prorated_discount(
        diff_cents, "total_cents", "discount"
    ).alias("unallocated_discount")
    return (
        orders_df.join(line_totals_df, "order_id", "left")
        .fillna({"line_count": 0, "line_cents": 0})
        .filter(diff_cents != 0)
        .select(
            "order_id", "line_count", "line_cents", "total_cents", unallocated_discount
        )
    )


def float_money_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how many cents float and double results differ for each order-line fact amount.

    This shows how much accuracy a warehouse that stores floats would gain by migrating to doubles.
    """
    shop = current_shop(spark, data_dir)
    lines_df = join_order_lines(
        shop.table("order_details"), shop.table("orders"), read_stock(shop)
    )
    double_cols = {
        "cost_price": col("cost_price"),
        "price": col("price"),
        **line_amounts(),
    }
    float_cols = {
        name: amount.cast("float") for name, amount in double_cols.items()
    } | line_amounts(FloatType())

    def build_drift_stats(name: str) -> Column:
        # Keep cents as doubles: a discount prorated over a near-zero total can overflow any integer type.
        cents = [
            F.round(zero_if_null(amounts[name].cast("double")) * 100)
            for amounts in (float_cols, double_cols)
        ]
        error_cents = F.abs(cents[0] - cents[1])
        return struct(
            lit(name).alias("amount"),
            count("*").alias("fact_rows"),
            count_if(error_cents > 0).alias("rows_off"),
            zero_if_null(F.max(error_cents)).alias("most_cents_off"),
        )

    return lines_df.agg(
        array(*map(build_drift_stats, double_cols)).alias("amounts")
    ).select(inline("amounts"))


def repeated_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkout IDs shared by multiple orders, with the total value of all orders after the first."""
    orders_df = (
        current_shop(spark, data_dir)
        .table("orders")
        .withColumnRenamed("vendortxcode", "checkout_id")
    )
    orders_df = orders_df.filter(col("checkout_id") != "")
    duplicates_df = (
        orders_df.groupBy("checkout_id")
        .agg(count("*").alias("orders"), F.min("order_id").alias("first_order_id"))
        .filter(col("orders") > 1)
    )
    # Identify each checkout by its first order ID from here on. Grouping by checkout_id would make the
    # aggregation reuse the join's partitioning, which would prevent a skewed key from being split.
    duplicate_total = when(col("order_id") != col("first_order_id"), col("total_price"))
    [checkout_hot_keys] = find_hot_keys(orders_df, ["checkout_id"], row_id="order_id")
    return (
        checkout_hot_keys.join(
            orders_df, prepare_for_skew_join(duplicates_df, "checkout_id")
        )
        .groupBy("first_order_id")
        .agg(
            F.min("checkout_id").alias("checkout_id"),
            count("*").alias("order_count"),
            count_distinct("user_id").alias("user_count"),
            F.max("order_id").alias("last_order_id"),
            sum_or_zero(duplicate_total).alias("repeated_total"),
        )
        .select(
            "checkout_id",
            "order_count",
            "user_count",
            "first_order_id",
            "last_order_id",
            "repeated_total",
        )
    )
