"""Jobs that upsert into stored tables, compact them and refresh their summaries."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    input_file_name,
    lit,
    when,
)

from tidemark.functions.money import to_cents
from tidemark.functions.times import truncate_to_date, truncate_to_month, time_literal
from tidemark.jobs.workspace import Workspace
from tidemark.operators.merge import get_latest_per_key, union_all
from tidemark.operators.schema import DATE, extend_schema
from tidemark.plans.summaries import SummaryTable
from tidemark.plans.sync import Sync
from tidemark.shop import schemas
from tidemark.shop.data import current_shop, order_extracts, prior_shop
from tidemark.shop.tables import RAW_ORDERS

ORDERS_BY_MONTH = replace(
    RAW_ORDERS,
    target="orders_by_month",
    schema=extend_schema(schemas.ORDERS, order_month=DATE),
    mapping=lambda orders: orders.withColumn("order_month", truncate_to_month("added")),
)

_DAILY_KEYS = ["order_date", "order_progress_id"]


def keyed_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_from: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Store the records extracted before `batch_from`, upsert the rest on `order_id`, and return the table."""
    extracts = order_extracts(spark, data_dir)
    in_batch = col("extracted_at") >= time_literal(batch_from)
    table = Workspace(spark, work_dir).store(
        "order_extracts", extracts.filter(~in_batch), "order_id"
    )
    table.upsert(extracts.filter(in_batch), "order_id")
    output_cols = (
        "extract_id",
        "order_id",
        "order_progress_id",
        "total_price",
        "discountcode",
        "updated_at",
    )
    return table.read().select(*output_cols)


def upsert_touched_months(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync orders into a table partitioned by month, and report whether each partition was rewritten.

    Replaced files are deleted afterwards, so each partition directory contains only its current rows.
    """
    workspace = Workspace(spark, work_dir)
    spec = ORDERS_BY_MONTH
    warehouse = replace(workspace.warehouse, partition_by={spec.target: "order_month"})
    table = warehouse.table(spec.target, spec.schema, spec.target_key)
    table.append(spec.target_rows(prior_shop(spark, data_dir)))
    before_sync = table.read()
    Sync(current_shop(spark, data_dir), warehouse, workspace.staging).run(spec)

    def tag_with_file(df: DataFrame, is_after: bool) -> DataFrame:
        return df.select(
            "order_month",
            "updated_at",
            input_file_name().alias("file"),
            lit(is_after).alias("after"),
        )

    file_stats = (
        union_all(
            [
                tag_with_file(before_sync, is_after=False),
                tag_with_file(table.read(), is_after=True),
            ]
        )
        .groupBy("order_month", "file")
        .agg(
            count_if(~col("after")).alias("rows_before"),
            count_if("after").alias("rows_after"),
            F.max(when(col("after"), col("updated_at"))).alias("last_updated"),
        )
    )
    partition_stats = file_stats.groupBy("order_month").agg(
        F.sum("rows_before").alias("rows_before"),
        F.sum("rows_after").alias("rows_after"),
        F.max("last_updated").alias("last_updated"),
        bool_or(col("rows_before") != col("rows_after")).alias("rewritten"),
    )
    report = workspace.store("months", partition_stats).read()
    table.retire_replaced_files()
    return report


def compact_appended_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate an append-only table, keeping the latest record for each order.

    `removed_rows` is the number of duplicates and older versions dropped for the order.
    """
    table = Workspace(spark, work_dir).store(
        "order_extracts", order_extracts(spark, data_dir)
    )
    removed_counts = (
        table.read().groupBy("order_id").agg((count("*") - 1).alias("removed_rows"))
    )
    table.overwrite(
        get_latest_per_key(table.read(), ["order_id"], schemas.EXTRACT_SORT_COLUMNS)
    )
    output_cols = (
        "order_id",
        "extract_id",
        "order_progress_id",
        "total_price",
        "discount",
        "vendortxcode",
        "updated_at",
    )
    return table.read().select(*output_cols).join(removed_counts, "order_id")


def daily_summary_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh order counts and total cents by day and status from a sync's batch and replaced rows."""
    workspace = Workspace(spark, work_dir)
    orders = workspace.store(
        RAW_ORDERS.target,
        prior_shop(spark, data_dir).table("orders"),
        RAW_ORDERS.target_key,
    )
    totals = workspace.table("daily_orders", daily_totals(orders.read()).schema)
    summary = SummaryTable(
        orders, totals, daily_totals, _DAILY_KEYS, count="order_count"
    )
    summary.refresh()
    workspace.sync(current_shop(spark, data_dir)).run(RAW_ORDERS)
    summary.refresh()
    return totals.read()


def daily_totals(orders: DataFrame) -> DataFrame:
    return (
        orders.withColumn("order_date", truncate_to_date("added"))
        .groupBy(*_DAILY_KEYS)
        .agg(
            count("*").alias("order_count"),
            F.sum(to_cents("total_price")).alias("total_cents"),
        )
    )
