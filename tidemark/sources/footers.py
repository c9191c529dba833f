"""Read column maximums from Parquet footer statistics using Spark's aggregate pushdown.

Pushdown supports numeric and date types. NTZ timestamps are stored as microseconds since the epoch, so they are
read as integers. For other types, the same aggregate scans the column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, concat_ws, count
from pyspark.sql.types import StructType, TimestampNTZType

from tidemark.operators.schema import BIGINT, named, get_columns_of_type, schema_of
from tidemark.session import clone_session

_EPOCH = datetime(1970, 1, 1)

# Maximum number of partitions with an all-null column to exclude by name. Above this, the columns are scanned.
BLANK_FOLDERS = 1_000

# Only the V2 file source supports aggregate pushdown. It returns one row per file, and a single task combines them.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.enabled": "false",
}


def read_max_values(
    spark: SparkSession,
    schema: StructType,
    scan: Callable[[SparkSession, StructType], DataFrame],
    folders: Sequence[str],
    columns: Sequence[str],
) -> list:
    """Return the maximum value of each of `columns`, or None for an all-null column.

    `scan` reads the files with the given session and schema. It may only filter on `folders`, the full list of
    partition columns. `schema` must list all file columns in order, because statistics are looked up by position.
    """
    ntz_columns = get_columns_of_type(schema, TimestampNTZType)
    physical_schema = schema_of(
        **{
            field.name: BIGINT if field.name in ntz_columns else field.dataType
            for field in schema
        }
    )
    try:
        max_values = _read_max_from_footers(
            scan(clone_session(spark, _AGGREGATE_PUSHDOWN_SETTINGS), physical_schema),
            folders,
            columns,
        )
    except Py4JJavaError as error:
        # Spark raises this error when a column is all null in one row group but has values in others.
        if "No min/max found" not in str(error):
            raise
        max_values = None
    if max_values is None:
        max_values = _collect_max_values(scan(spark, physical_schema), columns)
    return [
        (
            _EPOCH + timedelta(microseconds=value)
            if name in ntz_columns and value is not None
            else value
        )
        for name, value in zip(columns, max_values)
    ]


def _read_max_from_footers(
    df: DataFrame, folders: Sequence[str], columns: Sequence[str]
) -> list | None:
    """Read footer maximums, using non-null counts to skip partitions where a column is all null and has no maximum."""
    partition = concat_ws("/", *map(named, folders))
    counts = array(*(count(named(name)) for name in columns))
    counts_df = df.groupBy(*map(named, folders)).agg(counts.alias("counts"))
    null_partitions = (
        counts_df.filter(array_min("counts") == 0)
        .select(partition, "counts")
        .take(BLANK_FOLDERS + 1)
    )
    if len(null_partitions) > BLANK_FOLDERS:
        return None
    if not null_partitions:
        return _collect_max_values(df, columns)
    return [
        _collect_max_values(
            df.filter(
                ~partition.isin(
                    [
                        name
                        for name, non_null_counts in null_partitions
                        if not non_null_counts[i]
                    ]
                )
            ),
            [column],
        )[0]
        for i, column in enumerate(columns)
    ]


def _collect_max_values(df: DataFrame, columns: Sequence[str]) -> list:
    return list(df.agg(*(F.max(named(name)) for name in columns)).collect()[0])
