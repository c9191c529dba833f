"""Stream replay jobs. Each job streams a table in arbitrary order and returns the final state of the sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tidemark.jobs.workspace import Workspace
from tidemark.operators.marks import high_water_mark_aggregates
from tidemark.session import materialize
from tidemark.shop.data import current_shop, order_extracts, read_staged_records
from tidemark.shop.order_lines import read_stock
from tidemark.streaming.order_lines import OrderLineStreamJoinSink, OrderLineFactSink
from tidemark.streaming.orders import (
    CurrentOrdersSink,
    DailyStatusSink,
    LandingSink,
    StagedRecordsSink,
)
from tidemark.streaming.replay import replay


def stream_orders_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert streamed orders into the warehouse, handling duplicate, late and out-of-order records."""
    workspace = Workspace(spark, work_dir)
    sink = CurrentOrdersSink(workspace.warehouse)
    replay([order_extracts(spark, data_dir)], sink, workspace.stream_folder)
    return sink.orders.read().drop("extract_id")


def stream_dedupe_extracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each extracted record to the landing table exactly once, however late its duplicates arrive."""
    workspace = Workspace(spark, work_dir)
    sink = LandingSink(workspace.warehouse)
    replay([order_extracts(spark, data_dir)], sink, workspace.stream_folder)
    output_cols = (
        "extract_id",
        "run_id",
        "extracted_at",
        "order_id",
        "order_progress_id",
        "total_price",
        "updated_at",
    )
    return sink.landing.read().select(*output_cols)


def stream_daily_status_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count records and orders by update date and status, setting aside records more than a week late."""
    workspace = Workspace(spark, work_dir)
    sink = DailyStatusSink(workspace.warehouse)
    replay([order_extracts(spark, data_dir)], sink, workspace.stream_folder)
    return sink.counts.read()


def stream_staged_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load staged CSV records as they arrive, and report loaded and quarantined row counts per run."""
    workspace = Workspace(spark, work_dir)
    sink = StagedRecordsSink(workspace.warehouse)
    replay([read_staged_records(spark, data_dir)], sink, workspace.stream_folder)
    records = sink.orders.read().unionByName(
        sink.quarantine.read(), allowMissingColumns=True
    )
    return records.groupBy("run_id").agg(
        count_if(col("reason").isNull()).alias("loaded_rows"),
        count("reason").alias("quarantined_rows"),
        *high_water_mark_aggregates("order_id", "updated"),
    )


def stream_order_line_fact(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enrich streamed order lines and append them to the fact table, storing unmatched lines separately."""
    workspace = Workspace(spark, work_dir)
    shop = current_shop(spark, data_dir)
    sink = OrderLineFactSink(
        workspace.warehouse,
        shop.table("orders"),
        materialize(read_stock(shop), "stock"),
    )
    replay([shop.table("order_details")], sink, workspace.stream_folder)
    return sink.facts.read()


def stream_lines_await_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Buffer order lines until their order arrives, and restate them for each newer version of the order."""
    workspace = Workspace(spark, work_dir)
    sink = OrderLineStreamJoinSink(workspace.warehouse)
    lines = current_shop(spark, data_dir).table("order_details")
    replay([lines, order_extracts(spark, data_dir)], sink, workspace.stream_folder)
    return sink.lines.read().select(
        "order_detail_id", "order_id", "extract_id", "price", "discount", "vat_value"
    )
