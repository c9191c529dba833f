"""Order history reconstructed from duplicate, late-arriving and out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lead, struct

from tidemark.functions.nulls import sum_or_zero
from tidemark.functions.times import microseconds_between, truncate_to_month
from tidemark.jobs.workspace import Workspace
from tidemark.operators.merge import get_latest_per_key
from tidemark.operators.ranks import exact_median
from tidemark.operators.sequences import collapse_consecutive_rows
from tidemark.session import materialize
from tidemark.shop.data import order_extracts
from tidemark.shop.schemas import EXTRACT_SORT_COLUMNS

TRACKED_COLUMNS = ("order_progress_id", "total_price", "discount")

_MICROSECONDS_PER_HOUR = 3_600_000_000


def order_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table that tracks changes to each order's status, total and discount."""
    versions_df = collapse_consecutive_rows(
        order_extracts(spark, data_dir),
        ["order_id"],
        EXTRACT_SORT_COLUMNS,
        TRACKED_COLUMNS,
    )
    history_df = versions_df.select(
        "order_id",
        col("stretch_no").alias("version_no"),
        *TRACKED_COLUMNS,
        col("updated_at").alias("valid_from"),
        col("following.updated_at").alias("valid_to"),
        col("following").isNull().alias("is_current"),
    )
    return Workspace(spark, work_dir).store("order_history", history_df).read()


def orders_as_of_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by status, as known to the warehouse at the end of each month with extracts.

    Orders are first deduplicated to one record per month, so window partitions are bounded by the number
    of months. States are aggregated by validity period, and only those aggregates are exploded by month.
    """
    state_cols = (*EXTRACT_SORT_COLUMNS, "order_progress_id", "total_price")
    records_df = order_extracts(spark, data_dir).select(
        "order_id", truncate_to_month("extracted_at").alias("month"), *state_cols
    )
    window = Window.partitionBy("order_id").orderBy("month")
    periods_df = (
        get_latest_per_key(records_df, ["order_id", "month"], EXTRACT_SORT_COLUMNS)
        .withColumns(
            {
                "until": lead("month").over(window),
                "known": F.max(struct(*state_cols)).over(window),
            }
        )
        .groupBy("month", "until", "known.order_progress_id")
        .agg(
            count("*").alias("order_count"), F.sum("known.total_price").alias("revenue")
        )
    )
    all_months = records_df.agg(collect_set("month")).scalar()
    as_of_month = col("as_of_month")
    return (
        periods_df.withColumn("months", all_months)
        .withColumn("as_of_month", explode("months"))
        .filter(
            (as_of_month >= col("month"))
            & (col("until").isNull() | (as_of_month < col("until")))
        )
        .groupBy("as_of_month", "order_progress_id")
        .agg(
            F.sum("order_count").alias("order_count"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of order statuses, with the exact mean and median hours to transition."""
    records_df = order_extracts(spark, data_dir).dropna(
        subset=["updated_at", "order_progress_id"]
    )
    status_periods_df = collapse_consecutive_rows(
        records_df, ["order_id"], EXTRACT_SORT_COLUMNS, ["order_progress_id"]
    )
    grouped_durations = status_periods_df.filter(col("following").isNotNull()).groupBy(
        col("order_progress_id").alias("from_status"),
        col("following.order_progress_id").alias("to_status"),
        microseconds_between(col("updated_at"), col("following.updated_at")).alias(
            "length"
        ),
    )
    counts_df = materialize(grouped_durations.count(), "transitions")
    transition_keys = ["from_status", "to_status"]
    totals_df = counts_df.groupBy(*transition_keys).agg(
        F.sum("count").alias("transitions"),
        F.sum(col("length") / _MICROSECONDS_PER_HOUR * col("count")).alias("hours"),
    )
    return totals_df.join(
        exact_median(counts_df, transition_keys, "length"), transition_keys
    ).select(
        *transition_keys,
        "transitions",
        (col("hours") / col("transitions")).alias("mean_hours"),
        (col("median") / _MICROSECONDS_PER_HOUR).alias("median_hours"),
    )
