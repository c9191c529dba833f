"""Dry runs that preview the next sync's high-water marks and batches, using the prior snapshot as the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import FloatType

from tidemark.functions.times import time_literal
from tidemark.jobs.workspace import Workspace
from tidemark.operators.marks import (
    HighWaterMark,
    high_water_mark_aggregates,
    read_high_water_mark,
)
from tidemark.operators.merge import union_all
from tidemark.operators.schema import BIGINT, DOUBLE, TEXT, schema_of
from tidemark.plans.extracts import write_extract
from tidemark.plans.spec import TableSpec
from tidemark.plans.sync import SyncOptions, build_incremental_batch
from tidemark.shop.data import current_shop, prior_shop
from tidemark.shop.tables import (
    COLLECTIONS,
    ORDER_DETAILS,
    ORDERS,
    RAW_ORDERS,
    USERS,
    order_details_table,
    warehouse_tables,
)
from tidemark.sinks.staging import new_run_id

BATCH_ROWS = 1000

# Common schema for the union of an extract's five tables, and the per-table column renames needed to match it.
_EXTRACT_SCHEMA = schema_of(
    order_detail_id=BIGINT,
    order_id=BIGINT,
    product_id=BIGINT,
    option_id=BIGINT,
    collection_id=BIGINT,
    sku=TEXT,
    amount=DOUBLE,
)
_COLUMN_ALIASES = {
    "order_details": {"price": "amount"},
    "orders": {"total_price": "amount"},
    "products": {"id": "product_id"},
    "product_options": {"id": "option_id"},
    "product_collection": {"cost_price": "amount"},
}


def high_water_marks(
    spark: SparkSession, data_dir: str, clock: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return each table's maximum key and latest update time. `mark_time` falls back to `clock` if that is null."""
    prior = prior_shop(spark, data_dir)
    marks = union_all(
        prior.table(spec.source).agg(
            lit(prior.file_names[spec.source]).alias("table_name"),
            *high_water_mark_aggregates(spec.source_key, spec.source_changed),
        )
        for spec in warehouse_tables()
    )
    return marks.withColumn("mark_time", coalesce("last_updated", time_literal(clock)))


def pending_change_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the next sync would extract, with the reason and load action (insert or replace) for each."""

    def get_pending_changes(spec: TableSpec) -> DataFrame:
        change_filter = spec.change_filter(
            get_prior_high_water_mark(spark, data_dir, spec)
        )
        prior_keys = (
            prior_shop(spark, data_dir)
            .table(spec.source)
            .select(spec.source_key, lit(True).alias("stored"))
        )
        extracted = current_shop(spark, data_dir).extract(spec.source, change_filter)
        return extracted.join(prior_keys, spec.source_key, "left").select(
            lit(spec.target).alias("table_name"),
            col(spec.source_key).alias("row_key"),
            col(spec.source_changed).alias("changed_at"),
            change_filter.reason.alias("reason"),
            when(col("stored"), "replace").otherwise("insert").alias("load_action"),
        )

    return union_all(map(get_pending_changes, (USERS, ORDERS, COLLECTIONS)))


def users_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and changed users that the next sync would load."""
    return _get_next_batch(spark, data_dir, USERS)


def orders_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and changed orders that the next sync would load."""
    return _get_next_batch(spark, data_dir, ORDERS)


def order_details_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines added since the last sync, with their cost, discount and VAT."""
    return _get_next_batch(spark, data_dir, ORDER_DETAILS)


def collections_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and changed collections that the next sync would load."""
    return _get_next_batch(spark, data_dir, COLLECTIONS)


def bounded_batch_orders(
    spark: SparkSession, data_dir: str, max_new_rows: int = BATCH_ROWS
) -> DataFrame:
    """Return the first `max_new_rows` new orders plus all changed orders, so the limit never drops an update."""
    mark = get_prior_high_water_mark(spark, data_dir, RAW_ORDERS)
    batch = build_incremental_batch(
        RAW_ORDERS,
        current_shop(spark, data_dir),
        mark,
        SyncOptions(max_new_rows=max_new_rows),
    )
    reason = RAW_ORDERS.change_filter(mark).reason.alias("reason")
    return batch.select(
        "order_id", reason, "order_progress_id", "total_price", "updated_at"
    )


def bounded_batch_order_details(
    spark: SparkSession, data_dir: str, max_new_rows: int = BATCH_ROWS
) -> DataFrame:
    """Return the next batch of order lines, limited after the lookup joins so unmatched lines cannot stall the sync."""
    batch = _get_next_batch(
        spark, data_dir, ORDER_DETAILS, SyncOptions(max_new_rows=max_new_rows)
    )
    return batch.select(
        "order_detail_id", "order_id", "sku", "collection_id", "cost_price", "price"
    )


def extract_lines_with_lookups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract new order lines with only the orders, products, options and costs they reference.

    Writes the five tables to `extract`, stages the batch's fact rows from those tables alone, and returns their union.
    """
    workspace = Workspace(spark, work_dir)
    shop = current_shop(spark, data_dir)
    spec = ORDER_DETAILS
    lines = shop.extract(
        spec.source,
        spec.change_filter(get_prior_high_water_mark(spark, data_dir, spec)),
    )
    extract = write_extract(spec, shop, lines, f"{workspace.path}/extract")
    workspace.staging.write(spec.target_rows(extract), spec.target, new_run_id())

    def align_to_extract_schema(table_name: str) -> DataFrame:
        df = extract.table(table_name).withColumnsRenamed(_COLUMN_ALIASES[table_name])
        missing_cols = {
            c.name: lit(None).cast(c.dataType)
            for c in _EXTRACT_SCHEMA
            if c.name not in df.columns
        }
        return df.withColumns(missing_cols).select(
            lit(shop.file_names[table_name]).alias("table_name"), *_EXTRACT_SCHEMA.names
        )

    return union_all(map(align_to_extract_schema, _COLUMN_ALIASES))


def order_details_float_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order line amounts in 32-bit floating point, for a warehouse that stores them as floats."""
    facts = order_details_table(FloatType()).target_rows(current_shop(spark, data_dir))
    return facts.select(
        "order_detail_id", "cost_price", "price", "discount", "vat_value"
    )


def get_prior_high_water_mark(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> HighWaterMark:
    """Return the high-water mark of a target loaded from the prior database snapshot."""
    return read_high_water_mark(
        spec.target_rows(prior_shop(spark, data_dir)),
        spec.target_key,
        spec.target_changed,
    )


def _get_next_batch(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    options: SyncOptions = SyncOptions(),
) -> DataFrame:
    return build_incremental_batch(
        spec,
        current_shop(spark, data_dir),
        get_prior_high_water_mark(spark, data_dir, spec),
        options,
    )
