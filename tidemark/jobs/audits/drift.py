"""Drift audits that compare the current source with the prior snapshot, which represents the loaded warehouse data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tidemark.functions.times import time_literal
from tidemark.jobs.sync.batches import get_prior_high_water_mark
from tidemark.operators.compare import compare_ranges, differing_rows, key_holes
from tidemark.operators.merge import union_all
from tidemark.plans.spec import TableSpec
from tidemark.shop.data import current_shop, prior_shop
from tidemark.shop.tables import COLLECTIONS, ORDERS, USERS


def snapshot_diff_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inserted, updated and deleted orders, with the changed columns for each update."""
    diff_df = differing_rows(*_read_snapshots(spark, data_dir, "orders"), "order_id")
    return diff_df.select(
        "order_id",
        "change_type",
        array_join("changed_columns", ",").alias("changed_columns"),
    )


def changes_missed_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that an incremental sync will never capture, with the `cause` of each.

    deleted: the row was removed. late_insert: the row is new, but its key is below the high-water mark.
    silent: its change timestamp was not updated. same_time: the timestamp equals the high-water mark.
    late_update: the timestamp is before the high-water mark or was set to null.
    """

    def find_missed_changes(spec: TableSpec) -> DataFrame:
        high_water_mark = get_prior_high_water_mark(spark, data_dir, spec)
        change_time_col = spec.source_changed
        diff_df = differing_rows(
            *_read_snapshots(spark, data_dir, spec.source), spec.source_key
        )
        diff_df = diff_df.withColumn(change_time_col, col("new")[change_time_col])
        is_captured = col("new").isNotNull() & spec.change_filter(high_water_mark).takes
        cause = (
            when(col("change_type") == "deleted", "deleted")
            .when(col("change_type") == "inserted", "late_insert")
            .when(
                col(change_time_col).eqNullSafe(col("old")[change_time_col]), "silent"
            )
            .when(
                col(change_time_col) == time_literal(high_water_mark.last_updated),
                "same_time",
            )
            .otherwise("late_update")
        )
        return diff_df.filter(~is_captured.eqNullSafe(True)).select(
            lit(spec.target).alias("table_name"),
            col(spec.source_key).alias("row_key"),
            cause.alias("cause"),
        )

    return union_all(map(find_missed_changes, (USERS, ORDERS, COLLECTIONS)))


def lookback_coverage(
    spark: SparkSession, data_dir: str, hours: Sequence[int] = (0, 1, 24, 72, 168, 720)
) -> DataFrame:
    """Compare the cost and coverage of candidate lookback windows for the orders table.

    `taken_rows` is the batch size, `needless_rows` counts batch rows that are already up to date in the
    target, and `missed_rows` counts inserts and updates that would still be missed. Lookback windows
    are inclusive and are all evaluated in a single pass.
    """
    prior_df, current_df = _read_snapshots(spark, data_dir, "orders")
    high_water_mark = get_prior_high_water_mark(spark, data_dir, ORDERS)
    stored_df = prior_df.select("order_id", struct(*prior_df.columns).alias("stored"))
    is_changed = ~col("stored").eqNullSafe(struct(*current_df.columns))

    def build_coverage_stats(lookback: int) -> Column:
        is_captured = ORDERS.change_filter(
            high_water_mark.rewound(timedelta(hours=lookback)), inclusive=True
        ).takes.eqNullSafe(True)
        return struct(
            lit(lookback).alias("lookback_hours"),
            count_if(is_captured).alias("taken_rows"),
            count_if(is_captured & ~col("differs")).alias("needless_rows"),
            count_if(~is_captured & col("differs")).alias("missed_rows"),
        )

    compared_df = current_df.join(stored_df, "order_id", "left").withColumn(
        "differs", is_changed
    )
    return compared_df.agg(
        array(*map(build_coverage_stats, hours)).alias("lookbacks")
    ).select(inline("lookbacks"))


def range_reconciliation(
    spark: SparkSession, data_dir: str, width: int = 100
) -> DataFrame:
    """Check whether source and target rows match in each range of `width` order IDs."""
    target_df, source_df = _read_snapshots(spark, data_dir, "orders")
    return compare_ranges(source_df, target_df, "order_id", width)


def key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the loaded order IDs. A nonzero `source_rows` indicates rows that were never loaded."""
    return key_holes(*_read_snapshots(spark, data_dir, "orders"), "order_id")


def _read_snapshots(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return prior_shop(spark, data_dir).table(table), current_shop(
        spark, data_dir
    ).table(table)
