"""Erasure of closed accounts' personal data from the output of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemark.jobs.workspace import Workspace
from tidemark.operators.joins import anti_join
from tidemark.plans.erasure import Erasure
from tidemark.shop import schemas
from tidemark.shop.data import current_shop, order_extracts, prior_shop


def erase_users_from_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Erase the user ID and checkout code from closed accounts' orders, in both the table and the staged runs.

    Returns the union of both stores after erasure. Neither retains an earlier copy of an erased row.
    """
    workspace = Workspace(spark, work_dir)
    prior = prior_shop(spark, data_dir)
    orders = workspace.store("orders", prior.table("orders"), "order_id")
    workspace.staging.write_runs(
        order_extracts(spark, data_dir).withColumn("folder", col("run_id")),
        "orders",
        "folder",
    )
    erasure = Erasure(
        orders,
        workspace.staging,
        "orders",
        schemas.ORDER_EXTRACTS,
        record=workspace.table("erased_orders", schemas.ORDERS[:1], "order_id"),
        key="order_id",
        person="user_id",
        personal=["user_id", "vendortxcode"],
    )
    erasure.run(
        anti_join(
            prior.table("users"),
            current_shop(spark, data_dir).table("users"),
            "user_id",
        )
    )

    staged = workspace.staging.read_runs("orders", schemas.ORDER_EXTRACTS).withColumn(
        "run_id", col("run_id").cast("long")
    )
    combined = staged.withColumn("store_name", lit("staging")).unionByName(
        orders.read().withColumn("store_name", lit("orders")), allowMissingColumns=True
    )
    output_cols = (
        "order_id",
        "user_id",
        "vendortxcode",
        "discountcode",
        "total_price",
        "updated_at",
        "erased",
    )
    return erasure.marked(combined, "erased").select(
        "store_name", "run_id", "extract_id", *output_cols
    )
