"""Parse and validate the order CSV records staged by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col
from pyspark.sql.types import StructType

from tidemark.operators.schema import (
    BIGINT,
    TEXT,
    conform_to_schema,
    extend_schema,
    schema_of,
)
from tidemark.shop import schemas
from tidemark.shop.tables import ORDERS
from tidemark.sources.csv_files import DATA_FILE_PREFIX, SUCCESS_MARKER
from tidemark.sources.csv_records import parse_records

_RECORD_LOCATION_SCHEMA = schema_of(run_id=BIGINT, file_name=TEXT, line_no=BIGINT)

TYPED_RECORD_SCHEMA = StructType(_RECORD_LOCATION_SCHEMA.fields + ORDERS.schema.fields)
QUARANTINE_SCHEMA = extend_schema(schemas.STAGED_RECORDS, reason=TEXT)


def validate_records(staged_df: DataFrame) -> DataFrame:
    """Parse data file records and set `reason` on invalid ones, skipping marker files and failed task output."""
    records_df = staged_df.filter(col("file_name").startswith(DATA_FILE_PREFIX))
    return parse_records(records_df, "csv_text", ORDERS.schema)


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    return conform_to_schema(
        validated_df.filter(col("reason").isNull()), TYPED_RECORD_SCHEMA
    )


def get_invalid_records(validated_df: DataFrame) -> DataFrame:
    return conform_to_schema(
        validated_df.filter(col("reason").isNotNull()), QUARANTINE_SCHEMA
    )


def get_run_states(staged_df: DataFrame) -> DataFrame:
    """Return one row per `run_id`, with `finished` set to true if the run has a success marker."""
    return staged_df.groupBy("run_id").agg(
        bool_or(col("file_name") == SUCCESS_MARKER).alias("finished")
    )
