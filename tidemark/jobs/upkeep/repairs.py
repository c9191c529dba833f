"""Jobs that repair a warehouse loaded from the prior database snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tidemark.jobs.workspace import Workspace
from tidemark.operators.compare import differing_rows
from tidemark.operators.salting import find_hot_keys
from tidemark.plans.repair import backfill, propagate_deletes, reload_ranges
from tidemark.plans.spec import TableSpec
from tidemark.session import materialize
from tidemark.shop.data import current_shop, prior_shop
from tidemark.shop.order_lines import ORDER_PRICING_COLUMNS, line_amounts
from tidemark.shop.tables import ORDER_DETAILS, ORDERS
from tidemark.sinks.base import Target


def propagate_user_deletes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Remove users deleted at the source, and return them with the number of orders that still reference them."""
    workspace = Workspace(spark, work_dir)
    shop = current_shop(spark, data_dir)
    users = workspace.store(
        "users", prior_shop(spark, data_dir).table("users"), "user_id"
    )
    audit_table = workspace.table("deleted_users", users.schema[:1])
    deleted = propagate_deletes(users, shop.table("users"), "user_id", audit_table)
    users.retire_replaced_files()
    order_counts = (
        shop.table("orders").groupBy("user_id").agg(count("*").alias("order_count"))
    )
    return (
        deleted.select("user_id", "created", "last_updated")
        .join(order_counts, "user_id", "left")
        .fillna({"order_count": 0})
    )


def backfill_lost_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill and return order lines that the high-water mark advanced past before their order was visible."""
    workspace = Workspace(spark, work_dir)
    _create_prior_target(workspace, data_dir, ORDER_DETAILS)
    return backfill(workspace.sync(current_shop(spark, data_dir)), ORDER_DETAILS)


def refresh_lines_of_changed_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Restate the loaded lines whose order has since changed its total, discount, VAT rate or date."""
    prior = prior_shop(spark, data_dir)
    fact_table = _create_prior_target(
        Workspace(spark, work_dir), data_dir, ORDER_DETAILS
    )
    restated = restate_lines(
        fact_table, prior.table("orders"), current_shop(spark, data_dir).table("orders")
    )
    return restated.select(
        "order_detail_id",
        "order_id",
        "old_discount",
        "discount",
        "old_vat_value",
        "vat_value",
        "created",
    )


def reload_out_of_step_ranges(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, width: int = 100
) -> DataFrame:
    """Sync orders, reload the key ranges that still differ from the source, and return the table.

    The reload captures deletes, late inserts and silent updates that the high-water mark missed, so the
    table ends up matching the source.
    """
    workspace = Workspace(spark, work_dir)
    _create_prior_target(workspace, data_dir, ORDERS)
    sync = workspace.sync(current_shop(spark, data_dir))
    sync.run(ORDERS)
    reload_ranges(sync, ORDERS, width)
    return sync.target(ORDERS).read()


def restate_lines(
    fact_table: Target, loaded_orders: DataFrame, current_orders: DataFrame
) -> DataFrame:
    """Recompute and upsert the stored lines of orders whose pricing columns differ from `loaded_orders`.

    Returns the restated lines with `old_discount` and `old_vat_value`. Lines of deleted orders are left unchanged.
    """
    compare_cols = ["order_id", *ORDER_PRICING_COLUMNS]
    changed = differing_rows(
        loaded_orders.select(*compare_cols),
        current_orders.select(*compare_cols),
        "order_id",
    )
    new_pricing = changed.filter(col("change_type") == "updated").select(
        "order_id", "new.*"
    )
    lines = fact_table.read().withColumnsRenamed(
        {"discount": "old_discount", "vat_value": "old_vat_value"}
    )
    money_type = fact_table.schema["discount"].dataType
    [hot_order_keys] = find_hot_keys(lines, ["order_id"], row_id="order_detail_id")
    restated = hot_order_keys.join(
        lines, materialize(new_pricing, "changed-orders")
    ).withColumns({**line_amounts(money_type), "created": col("added")})
    restated = materialize(
        restated.select(*fact_table.schema.names, "old_discount", "old_vat_value"),
        "restated-lines",
    )
    fact_table.upsert(restated, "order_id")
    return restated


def _create_prior_target(
    workspace: Workspace, data_dir: str, spec: TableSpec
) -> Target:
    return workspace.store(
        spec.target,
        spec.target_rows(prior_shop(workspace.spark, data_dir)),
        spec.target_key,
    )
