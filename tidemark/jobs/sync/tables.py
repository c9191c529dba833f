"""Jobs that sync into Parquet tables. Each job returns the state of the target after its last run."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tidemark.functions.nulls import zero_if_null
from tidemark.jobs.workspace import Workspace
from tidemark.operators.marks import high_water_mark_aggregates
from tidemark.operators.merge import union_all
from tidemark.operators.schema import BIGINT, DOUBLE, TEXT, TIME, schema_of
from tidemark.plans.spec import TableSpec
from tidemark.plans.sync import Sync, SyncOptions, SyncResult
from tidemark.shop.data import current_shop, prior_shop
from tidemark.shop.tables import (
    COLLECTIONS,
    ORDER_DETAILS,
    ORDERS,
    RAW_ORDERS,
    USERS,
    warehouse_tables,
)

# Example of adding a table: declare a TableSpec and the existing sync handles it.
DELIVERIES = TableSpec(
    source="orders",
    source_key="order_id",
    source_changed="updated_at",
    target="deliveries",
    target_key="delivery_id",
    target_changed="changed",
    schema=schema_of(
        delivery_id=BIGINT,
        delivery_method=TEXT,
        delivery_price=DOUBLE,
        vat_value=DOUBLE,
        changed=TIME,
    ),
    mapping=lambda orders: orders.select(
        col("order_id").alias("delivery_id"),
        "delivery_method",
        zero_if_null("delivery_price").alias("delivery_price"),
        zero_if_null("vat_value").alias("vat_value"),
        col("updated_at").alias("changed"),
    ),
)


def sync_all_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync all four warehouse tables from the prior and current snapshots, and return metrics per run and table."""
    workspace = Workspace(spark, work_dir)
    specs = warehouse_tables()
    reports = []
    for run_no, shop in enumerate(
        [prior_shop(spark, data_dir), current_shop(spark, data_dir)], start=1
    ):
        sync = workspace.sync(shop)
        for spec, result in zip(specs, sync.run(*specs)):
            reports.append(
                sync.target(spec)
                .read()
                .agg(
                    lit(run_no).alias("run_no"),
                    lit(spec.target).alias("table_name"),
                    lit(result.batch_rows).cast("bigint").alias("batch_rows"),
                    lit(result.replaced_rows).cast("bigint").alias("replaced_rows"),
                    count("*").alias("target_rows"),
                    *high_water_mark_aggregates(spec.target_key, spec.target_changed),
                )
            )
    return union_all(reports)


def sync_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync users to the warehouse, mapping the gender code to a label."""
    return _sync_twice(Workspace(spark, work_dir), data_dir, USERS)


def sync_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync orders to the warehouse, deriving the payment method from the checkout code."""
    return _sync_twice(Workspace(spark, work_dir), data_dir, ORDERS)


def sync_order_details(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add new order lines to the fact table, each with its cost and its share of discount and VAT."""
    return _sync_twice(Workspace(spark, work_dir), data_dir, ORDER_DETAILS)


def sync_collections(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync collections to the warehouse, renaming the source key and columns."""
    return _sync_twice(Workspace(spark, work_dir), data_dir, COLLECTIONS)


def sync_orders_append_only(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync orders in append-only mode, so the warehouse retains every version it receives."""
    return _sync_twice(
        Workspace(spark, work_dir), data_dir, ORDERS, SyncOptions(append=True)
    )


def sync_declared_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    spec: TableSpec = DELIVERIES,
) -> DataFrame:
    """Sync a table defined only by its `TableSpec`. Defaults to order deliveries."""
    return _sync_twice(Workspace(spark, work_dir), data_dir, spec)


def initial_load_order_details(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run a full load of the order line fact table. A missing target has no high-water mark, so all lines are new."""
    sync = Workspace(spark, work_dir).sync(current_shop(spark, data_dir))
    sync.run(ORDER_DETAILS)
    return sync.target(ORDER_DETAILS).read()


def sync_with_lookback(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    lookback: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Sync orders with a `lookback` window to capture late commits and updates tied with the high-water mark.

    `taken` flags the orders loaded by the run, whether or not they changed.
    """
    workspace = Workspace(spark, work_dir)
    workspace.store(
        RAW_ORDERS.target,
        prior_shop(spark, data_dir).table("orders"),
        RAW_ORDERS.target_key,
    )
    sync = workspace.sync(
        current_shop(spark, data_dir), SyncOptions(lookback=lookback, inclusive=True)
    )
    orders = _add_loaded_in_run(sync, RAW_ORDERS, sync.run(RAW_ORDERS))
    was_loaded = (col("loaded_in_run") > 0).alias("taken")
    return orders.select(
        "order_id",
        "order_progress_id",
        "total_price",
        "discount",
        "updated_at",
        was_loaded,
    )


def drain_backlog_in_batches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_new_rows: int | None = None,
) -> DataFrame:
    """Load a backlog of orders in bounded batches, refreshing the high-water mark each run, until a batch is empty.

    `max_new_rows` defaults to a quarter of the backlog. `loaded_in_run` is 0 for orders that no run loaded.
    """
    workspace = Workspace(spark, work_dir)
    shop = current_shop(spark, data_dir)
    workspace.store(
        RAW_ORDERS.target,
        prior_shop(spark, data_dir).table("orders"),
        RAW_ORDERS.target_key,
    )
    if max_new_rows is None:
        is_new = RAW_ORDERS.change_filter(workspace.sync(shop).mark(RAW_ORDERS)).is_new
        max_new_rows = max(
            1, math.ceil(shop.table("orders").filter(is_new).count() / 4)
        )
    sync = workspace.sync(shop, SyncOptions(max_new_rows=max_new_rows))
    orders = _add_loaded_in_run(sync, RAW_ORDERS, sync.drain(RAW_ORDERS))
    return orders.select(
        "order_id", "order_progress_id", "total_price", "updated_at", "loaded_in_run"
    )


def _sync_twice(
    workspace: Workspace,
    data_dir: str,
    spec: TableSpec,
    options: SyncOptions = SyncOptions(),
) -> DataFrame:
    for shop in (
        prior_shop(workspace.spark, data_dir),
        current_shop(workspace.spark, data_dir),
    ):
        workspace.sync(shop, options).run(spec)
    return workspace.table(spec.target, spec.schema).read()


def _add_loaded_in_run(
    sync: Sync, spec: TableSpec, runs: list[SyncResult]
) -> DataFrame:
    """Return the target with `loaded_in_run`: the 1-based index of the last run that staged the row, or 0 if none."""
    key = spec.target_key
    staged_keys = union_all(
        sync.staged(spec, run.run_id).select(key, lit(run_no).alias("run_no"))
        for run_no, run in enumerate(runs, start=1)
    )
    last_run = staged_keys.groupBy(key).agg(F.max("run_no").alias("loaded_in_run"))
    return (
        sync.target(spec)
        .read()
        .join(last_run, key, "left")
        .fillna({"loaded_in_run": 0})
    )
