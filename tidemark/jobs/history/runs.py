"""Monitoring metrics for the nightly extract runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tidemark.operators.salting import find_hot_keys
from tidemark.shop.data import order_extracts


def extract_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's raw and deduplicated counts, new orders, stale records and resulting high-water mark.

    A record is stale if an earlier run already delivered a newer version of the same order. Both windows
    operate on data pre-aggregated by run, so their partitions are bounded by the number of runs.
    """
    extracts_df = order_extracts(spark, data_dir)
    prior_runs_window = (
        Window.partitionBy("order_id")
        .orderBy("run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    order_runs_df = (
        extracts_df.groupBy("order_id", "run_id")
        .agg(F.max("updated_at").alias("latest"))
        .withColumn("runs_before", count("*").over(prior_runs_window))
        .withColumn("latest_before", F.max("latest").over(prior_runs_window))
    )
    order_totals_df = order_runs_df.groupBy("run_id").agg(
        count("*").alias("order_count"),
        count_if(col("runs_before") == 0).alias("first_seen_orders"),
        F.max("order_id").alias("last_id"),
        F.max("latest").alias("last_updated"),
    )
    [order_run_hot_keys] = find_hot_keys(
        extracts_df, ["order_id", "run_id"], row_id="extract_id"
    )
    records_df = extracts_df.groupBy(
        "extract_id", "order_id", "run_id", "updated_at"
    ).count()
    record_totals_df = (
        order_run_hot_keys.join(records_df, order_runs_df)
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("delivered_rows"),
            count("*").alias("record_count"),
            count_if(col("updated_at") < col("latest_before")).alias("stale_records"),
        )
    )
    cumulative_window = Window.orderBy("run_id")
    return record_totals_df.join(order_totals_df, "run_id").select(
        "run_id",
        "delivered_rows",
        "record_count",
        "order_count",
        "first_seen_orders",
        "stale_records",
        F.max("last_id").over(cumulative_window).alias("last_id"),
        F.max("last_updated").over(cumulative_window).alias("last_updated"),
    )
