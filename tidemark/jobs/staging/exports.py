"""CSV export jobs. Each job builds its result by reading back the files it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.types import TimestampNTZType

from tidemark.functions.times import TIMESTAMP_FORMAT, format_timestamp
from tidemark.jobs.workspace import Workspace
from tidemark.operators.marks import high_water_mark_aggregates
from tidemark.operators.schema import get_columns_of_type
from tidemark.shop import schemas
from tidemark.shop.data import current_shop, order_extracts
from tidemark.shop.tables import USERS
from tidemark.sinks.staging import new_run_id


def stage_csv_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage users as CSV and read them back by column position, preserving every value."""
    return _round_trip_staging(
        Workspace(spark, work_dir),
        "users",
        current_shop(spark, data_dir).table("users"),
    )


def export_times_as_text(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pattern: str = TIMESTAMP_FORMAT,
) -> DataFrame:
    """Export users for a warehouse that stores timestamps as strings and null timestamps as empty strings."""
    users = USERS.target_rows(current_shop(spark, data_dir))
    formatted = {
        name: format_timestamp(col(name), pattern)
        for name in get_columns_of_type(users.schema, TimestampNTZType)
    }
    return _round_trip_staging(
        Workspace(spark, work_dir), "users", users.withColumns(formatted)
    )


def stage_by_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage each nightly run's orders in a separate directory and return statistics per run."""
    staging = Workspace(spark, work_dir).staging
    staging.write_runs(
        order_extracts(spark, data_dir).select("run_id", *schemas.ORDERS.names),
        "orders",
        "run_id",
    )
    return (
        staging.read_runs("orders", schemas.ORDERS)
        .groupBy(col("run_id").cast("bigint").alias("run_id"))
        .agg(
            count("*").alias("staged_rows"),
            count_distinct("order_id").alias("order_count"),
            *high_water_mark_aggregates("order_id", "updated_at"),
            count_if(col("discountcode").isNull()).alias("null_codes"),
        )
    )


def _round_trip_staging(
    workspace: Workspace, table_name: str, df: DataFrame
) -> DataFrame:
    run_id = new_run_id()
    workspace.staging.write(df, table_name, run_id)
    return workspace.staging.read(table_name, run_id, df.schema)
