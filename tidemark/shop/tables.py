"""Specs and mappings for the four warehouse tables, all of which store numeric nulls as 0."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from tidemark.functions.nulls import empty_if_null, zero_if_null
from tidemark.operators.schema import BIGINT, DOUBLE, INT, TEXT, TIME, schema_of
from tidemark.plans.spec import Lookup, Match, TableSpec
from tidemark.shop import schemas
from tidemark.shop.codes import gender_label, payment_method
from tidemark.shop.order_lines import (
    COST_KEY,
    LINE_COLUMNS,
    ORDER_PRICING_COLUMNS,
    order_line_facts,
)


def map_users(users: DataFrame) -> DataFrame:
    return users.withColumn("gender", gender_label(col("gender")))


def map_orders(orders: DataFrame) -> DataFrame:
    numeric_columns = ("user_id", "total_price", "delivery_price", "order_progress_id")
    return orders.withColumns(
        {
            **{name: zero_if_null(name) for name in numeric_columns},
            "checkout_id": empty_if_null("vendortxcode"),
            "payment_method": payment_method(col("vendortxcode")),
            "created": col("added"),
            "updated": col("updated_at"),
        }
    )


def map_collections(collections: DataFrame) -> DataFrame:
    return collections.withColumnsRenamed(
        {
            "id": "collection_id",
            "name": "collection_name",
            "created_at": "created",
            "updated_at": "updated",
        }
    )


USERS = TableSpec(
    source="users",
    source_key="user_id",
    source_changed="last_updated",
    target="users",
    target_key="user_id",
    target_changed="last_updated",
    schema=schemas.USERS,
    mapping=map_users,
)

COLLECTIONS = TableSpec(
    source="collections",
    source_key="id",
    source_changed="updated_at",
    target="collections",
    target_key="collection_id",
    target_changed="updated",
    schema=schema_of(
        collection_id=BIGINT, collection_name=TEXT, created=TIME, updated=TIME
    ),
    mapping=map_collections,
)


def orders_table(money: DataType = DOUBLE) -> TableSpec:
    return TableSpec(
        source="orders",
        source_key="order_id",
        source_changed="updated_at",
        target="orders",
        target_key="order_id",
        target_changed="updated",
        schema=schema_of(
            order_id=BIGINT,
            user_id=BIGINT,
            checkout_id=TEXT,
            total_price=money,
            discountcode=TEXT,
            delivery_price=money,
            order_progress_id=INT,
            payment_method=TEXT,
            created=TIME,
            updated=TIME,
        ),
        mapping=map_orders,
    )


def order_details_table(money: DataType = DOUBLE) -> TableSpec:
    """Return the insert-only spec. Lines are not refreshed on order changes or retried once below the high-water mark."""
    return TableSpec(
        source="order_details",
        source_key="order_detail_id",
        target="order_details",
        target_key="order_detail_id",
        schema=schema_of(
            order_detail_id=BIGINT,
            order_id=BIGINT,
            sku=TEXT,
            collection_id=BIGINT,
            cost_price=money,
            price=money,
            discount=money,
            vat_value=money,
            created=TIME,
            updated=TIME,
        ),
        mapping=partial(order_line_facts, money=money),
        source_columns=LINE_COLUMNS,
        lookups={
            "orders": Lookup(
                "order_id",
                "order_details",
                "order_id",
                ("order_id", *ORDER_PRICING_COLUMNS),
            ),
            "products": Lookup(
                "id",
                "order_details",
                "product_id",
                ("id", "collection_id"),
                scattered=True,
            ),
            "product_options": Lookup(
                "product_id",
                "order_details",
                "product_id",
                columns=("id", "product_id", "sku"),
                also=(Match("id", "order_details", "option_id"),),
                scattered=True,
            ),
            "product_collection": Lookup(
                "collection_id",
                "products",
                "collection_id",
                columns=(*COST_KEY, "cost_price"),
                also=(Match("sku", "product_options", "sku"),),
                scattered=True,
            ),
        },
    )


def warehouse_tables(money: DataType = DOUBLE) -> list[TableSpec]:
    """Return the four table specs in sync order, using the `money` type to compute and store amounts."""
    return [USERS, orders_table(money), order_details_table(money), COLLECTIONS]


ORDERS = orders_table()
ORDER_DETAILS = order_details_table()

# Untransformed copy of orders, for jobs that need columns or nulls that the mapping does not preserve.
RAW_ORDERS = TableSpec(
    source="orders",
    source_key="order_id",
    source_changed="updated_at",
    target="raw_orders",
    target_key="order_id",
    target_changed="updated_at",
    schema=schemas.ORDERS,
)
