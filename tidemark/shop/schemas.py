"""Schemas for the shop's source database tables and extracts."""

from __future__ import annotations

from pyspark.sql.types import StructType

from tidemark.operators.schema import BIGINT, DOUBLE, INT, TEXT, TIME, schema_of

USERS = schema_of(
    user_id=BIGINT,
    gender=TEXT,
    partnership=TEXT,
    last_login=TIME,
    created=TIME,
    last_updated=TIME,
)

ORDERS = schema_of(
    order_id=BIGINT,
    user_id=BIGINT,
    total_price=DOUBLE,
    discountcode=TEXT,
    delivery_method=TEXT,
    delivery_price=DOUBLE,
    vendortxcode=TEXT,
    order_progress_id=INT,
    discount=DOUBLE,
    vat=DOUBLE,
    vat_value=DOUBLE,
    added=TIME,
    updated_at=TIME,
)

ORDER_DETAILS = schema_of(
    order_detail_id=BIGINT,
    order_id=BIGINT,
    product_id=BIGINT,
    option_id=BIGINT,
    price=DOUBLE,
)

PRODUCTS = schema_of(id=BIGINT, collection_id=BIGINT)

PRODUCT_OPTIONS = schema_of(id=BIGINT, product_id=BIGINT, sku=TEXT)

PRODUCT_COLLECTION = schema_of(collection_id=BIGINT, sku=TEXT, cost_price=DOUBLE)

COLLECTIONS = schema_of(id=BIGINT, name=TEXT, created_at=TIME, updated_at=TIME)

SOURCE_SCHEMAS = {
    "users": USERS,
    "orders": ORDERS,
    "order_details": ORDER_DETAILS,
    "products": PRODUCTS,
    "product_options": PRODUCT_OPTIONS,
    "product_collection": PRODUCT_COLLECTION,
    "collections": COLLECTIONS,
}

# Order rows extracted by nightly runs. Rows with the same `extract_id` are duplicates.
ORDER_EXTRACTS = StructType(
    schema_of(extract_id=BIGINT, run_id=BIGINT, extracted_at=TIME).fields
    + ORDERS.fields
)

# Sorting by these columns ascending, with null `updated_at` first, puts an order's latest record last.
EXTRACT_SORT_COLUMNS = ("updated_at", "extract_id")

# Contents of historical staging directories: one row per CSV record or marker file.
STAGED_RECORDS = schema_of(run_id=BIGINT, file_name=TEXT, line_no=BIGINT, csv_text=TEXT)
