"""Timestamp predicate pushdown for pruning Parquet row groups and pages.

Spark does not push predicates on `TIMESTAMP_NTZ` columns down to the Parquet reader. However, the reader also
accepts a filter through its options, and applies it whenever Spark pushes down none of its own.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.types import TimestampNTZType

from tidemark.operators.schema import get_columns_of_type

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
_MILLISECOND = timedelta(milliseconds=1)

# Earlier timestamps are small enough to reach the JVM as 32-bit integers, which the filter rejects.
_MIN_PUSHDOWN_TIME = _EPOCH + 2**31 * _MILLISECOND


def get_time_pushdown_options(
    spark: SparkSession, path: str, column: str, since: datetime
) -> dict[str, str] | None:
    """Return reader options for `path` that keep at least the rows with `column` from `since` through the year 9999.

    Return None if the column or timestamp does not support pushdown. Only one file's schema is checked. The column
    must have the same case-sensitive name in all other files, because a file without it is skipped.
    """
    if since.tzinfo or since < _MIN_PUSHDOWN_TIME or "." in column:
        return None
    if column not in get_columns_of_type(
        spark.read.parquet(path, recursiveFileLookup=True).schema, TimestampNTZType
    ):
        return None

    apache = spark._jvm.org.apache
    filter_api = apache.parquet.filter2.predicate.FilterApi
    parquet_col = filter_api.longColumn(column)
    or_ = getattr(filter_api, "or")
    and_ = getattr(filter_api, "and")
    # A file may store microseconds or milliseconds, and the filter sees only the raw value.
    min_millis, max_millis = (
        (bound - _EPOCH) // _MILLISECOND for bound in (since, datetime.max)
    )
    millis_filter = and_(
        filter_api.gtEq(parquet_col, min_millis),
        filter_api.ltEq(parquet_col, max_millis),
    )
    micros_filter = filter_api.gtEq(parquet_col, (since - _EPOCH) // _MICROSECOND)

    input_format = apache.parquet.hadoop.ParquetInputFormat
    conf = apache.hadoop.conf.Configuration(False)
    input_format.setFilterPredicate(conf, or_(micros_filter, millis_filter))
    return {input_format.FILTER_PREDICATE: conf.get(input_format.FILTER_PREDICATE)}
