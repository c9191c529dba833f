"""Build the order-line fact table: one row per unit sold, with its SKU, collection, cost, discount and VAT.

All lookups are inner joins: unmatched lines are dropped, multiple matches produce multiple rows,
and null join keys never match.

The lookup tables grow with the shop, so none has a forced broadcast. The three stock tables are joined to each
other first, so the lines are shuffled twice instead of four times. Skewed keys (best-selling products, very large
orders and SKUs with many cost rows) are salted to spread them across tasks.
Batches with millions of rows are joined by key range, matching the storage layout, so the lines are shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from tidemark.functions.money import included_vat, prorated_discount
from tidemark.functions.nulls import zero_if_null
from tidemark.functions.times import time_literal
from tidemark.operators.narrowing import is_large
from tidemark.operators.range_joins import find_key_ranges
from tidemark.operators.salting import find_hot_keys
from tidemark.operators.schema import DOUBLE
from tidemark.sources.base import Source

STOCK_KEY = ["product_id", "option_id"]
COST_KEY = ["collection_id", "sku"]
LINE_COLUMNS = ("order_detail_id", "order_id", *STOCK_KEY, "price")

# Order columns needed to compute each line's amounts and creation time.
ORDER_PRICING_COLUMNS = ["total_price", "discount", "vat", "added"]


def get_listed_options(products: DataFrame, product_options: DataFrame) -> DataFrame:
    """Return `product_id`, `option_id`, `sku` and `collection_id` for options with a matching product."""
    options = product_options.select(col("id").alias("option_id"), "product_id", "sku")
    return options.join(_select_product_collections(products), "product_id")


def build_stock_with_costs(
    products: DataFrame, product_options: DataFrame, product_collection: DataFrame
) -> DataFrame:
    """Join listed options to costs on collection and SKU, returning one row per matching `cost_price` record."""
    costs = product_collection.select(*COST_KEY, "cost_price")
    [cost_hot_keys] = find_hot_keys(costs, COST_KEY, row_id=None)
    return cost_hot_keys.join(costs, get_listed_options(products, product_options))


def read_stock(shop: Source) -> DataFrame:
    return build_stock_with_costs(
        shop.table("products"),
        shop.table("product_options"),
        shop.table("product_collection"),
    )


def join_order_lines(
    lines: DataFrame,
    orders: DataFrame,
    stock: DataFrame,
    how: str = "inner",
    in_ranges: bool = False,
) -> DataFrame:
    """Join lines to orders and stock, keeping all columns. `stock` may be at option or product grain.

    With `in_ranges`, large inputs are joined by key range so that the result is range-partitioned by line key.
    """
    stock_key = [name for name in STOCK_KEY if name in stock.columns]
    if (
        in_ranges
        and (is_large(orders) or is_large(stock))
        and (key_ranges := find_key_ranges(lines, "order_detail_id"))
    ):
        return key_ranges.join(
            lines, (orders, ["order_id"]), (stock, stock_key), how=how
        )
    order_hot_keys, stock_hot_keys = find_hot_keys(
        lines, ["order_id"], stock_key, row_id="order_detail_id"
    )
    return stock_hot_keys.join(order_hot_keys.join(lines, orders, how), stock, how)


def get_collection_sales(shop: Source) -> DataFrame:
    """Inner-join lines to orders and to products that belong to a collection, ignoring options and costs."""
    products = _select_product_collections(shop.table("products")).filter(
        col("collection_id").isNotNull()
    )
    return join_order_lines(shop.table("order_details"), shop.table("orders"), products)


def line_amounts(money: DataType = DOUBLE) -> dict[str, Column]:
    """Return `discount` and `vat_value` expressions based on the line's `price` and its order's pricing columns.

    VAT is computed from the pre-discount price. The order-level VAT amount is not used.
    """
    return {
        "discount": prorated_discount("price", "total_price", "discount", money),
        "vat_value": included_vat("price", "vat", money),
    }


def fact_rows(joined_lines: DataFrame, money: DataType = DOUBLE) -> DataFrame:
    """Select the fact table columns from joined lines. Lines are immutable, so `updated` is always null."""
    return joined_lines.select(
        "order_detail_id",
        "order_id",
        "sku",
        "collection_id",
        zero_if_null("cost_price").cast(money).alias("cost_price"),
        zero_if_null("price").cast(money).alias("price"),
        *[amount.alias(name) for name, amount in line_amounts(money).items()],
        col("added").alias("created"),
        time_literal(None).alias("updated"),
    )


def order_line_facts(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    product_options: DataFrame,
    product_collection: DataFrame,
    money: DataType = DOUBLE,
) -> DataFrame:
    """Build fact rows for `lines`, reading only the required columns from the five input tables."""
    return priced_lines(
        lines,
        orders,
        build_stock_with_costs(products, product_options, product_collection),
        money,
    )


def priced_lines(
    lines: DataFrame, orders: DataFrame, stock: DataFrame, money: DataType = DOUBLE
) -> DataFrame:
    """Build the same rows as `order_line_facts` from stock that already includes costs."""
    lines = lines.select(*LINE_COLUMNS)
    return fact_rows(
        join_order_lines(
            lines,
            orders.select("order_id", *ORDER_PRICING_COLUMNS),
            stock,
            in_ranges=True,
        ),
        money,
    )


def _select_product_collections(products: DataFrame) -> DataFrame:
    return products.select(col("id").alias("product_id"), "collection_id")
