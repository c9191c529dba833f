"""Readers for a folder of shop data in Parquet format.

shop_<table>.parquet    current snapshot of each database table
prior_<table>.parquet   snapshots of users, orders and collections as of an earlier run
order_extracts.parquet  order rows extracted by nightly runs
staged_orders.parquet   CSV records from the staging folders of past runs
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.shop import schemas
from tidemark.sources.parquet import ParquetSource

_TABLES_WITH_PRIOR_STATE = ("users", "orders", "collections")


def current_shop(spark: SparkSession, data_dir: str) -> ParquetSource:
    file_names = {table: f"shop_{table}" for table in schemas.SOURCE_SCHEMAS}
    return ParquetSource(
        spark, data_dir, file_names, schemas.SOURCE_SCHEMAS, skip_by_time=True
    )


def prior_shop(spark: SparkSession, data_dir: str) -> ParquetSource:
    """Return the database as of the earlier run. Tables without a prior snapshot use the current one."""
    file_names = {
        table: f"{'prior' if table in _TABLES_WITH_PRIOR_STATE else 'shop'}_{table}"
        for table in schemas.SOURCE_SCHEMAS
    }
    return ParquetSource(
        spark, data_dir, file_names, schemas.SOURCE_SCHEMAS, skip_by_time=True
    )


def order_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ORDER_EXTRACTS).parquet(
        f"{data_dir}/order_extracts.parquet"
    )


def read_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.STAGED_RECORDS).parquet(
        f"{data_dir}/staged_orders.parquet"
    )
