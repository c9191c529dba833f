"""Sinks for order record streams.

Each sink creates its tables in the given warehouse. Writes are idempotent per batch, and later steps depend
only on what earlier steps stored, so a sink can be safely interrupted between any two writes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, unix_date

from tidemark.functions.times import truncate_to_date
from tidemark.operators.schema import (
    BIGINT,
    DATE,
    INT,
    conform_to_schema,
    extend_schema,
    schema_of,
)
from tidemark.shop import schemas
from tidemark.shop.staged_orders import (
    QUARANTINE_SCHEMA,
    TYPED_RECORD_SCHEMA,
    get_invalid_records,
    validate_records,
    get_valid_records,
)
from tidemark.shop.tables import ORDERS
from tidemark.sinks.parquet import ParquetWarehouse
from tidemark.sinks.versions import BatchId
from tidemark.streaming.sinks import (
    insert_if_absent,
    read_candidate_rows,
    upsert_latest,
)


class LandingSink:
    """Stores every extracted record exactly once in `landing`."""

    def __init__(self, warehouse: ParquetWarehouse):
        self.landing = warehouse.table(
            "order_extracts", schemas.ORDER_EXTRACTS, "extract_id"
        )

    def __call__(self, df: DataFrame, batch_id: BatchId) -> None:
        insert_if_absent(self.landing, df, "extract_id", batch_id)


class CurrentOrdersSink:
    """Upserts each order's latest record and its `extract_id` into `orders`, using the same mapping as a sync."""

    def __init__(self, warehouse: ParquetWarehouse):
        self.orders = warehouse.table(
            "current_orders",
            extend_schema(ORDERS.schema, extract_id=BIGINT),
            "order_id",
        )

    def __call__(self, df: DataFrame, batch_id: BatchId) -> None:
        mapped_df = conform_to_schema(ORDERS.mapping(df), self.orders.schema)
        upsert_latest(
            self.orders, mapped_df, "order_id", ["updated", "extract_id"], batch_id
        )


class DailyStatusSink:
    """Maintains exact record and order counts per change date and status in `counts`.

    Records with no change timestamp, or extracted more than `max_delay` after it, go to `set_aside`.
    Unlike a watermark, this check depends only on the record itself and not on what else has arrived.
    """

    def __init__(
        self, warehouse: ParquetWarehouse, max_delay: timedelta = timedelta(hours=168)
    ):
        self.max_delay = max_delay
        self.set_aside = warehouse.table(
            "uncounted_records", schemas.ORDER_EXTRACTS, "extract_id"
        )
        self.counted = warehouse.table(
            "counted_records",
            schema_of(
                extract_id=BIGINT,
                order_id=BIGINT,
                change_date=DATE,
                day=INT,
                order_progress_id=INT,
            ),
            "day",
        )
        self.counts = warehouse.table(
            "daily_status_counts",
            schema_of(
                change_date=DATE,
                order_progress_id=INT,
                record_count=BIGINT,
                order_count=BIGINT,
            ),
        )

    def __call__(self, df: DataFrame, batch_id: BatchId) -> None:
        is_on_time = (
            col("extracted_at") - col("updated_at") <= self.max_delay
        ).eqNullSafe(True)
        insert_if_absent(self.set_aside, df.filter(~is_on_time), "extract_id", batch_id)
        date_cols = {
            "change_date": truncate_to_date("updated_at"),
            "day": unix_date(truncate_to_date("updated_at")),
        }
        on_time_df = conform_to_schema(
            df.filter(is_on_time).withColumns(date_cols), self.counted.schema
        )
        insert_if_absent(self.counted, on_time_df, "extract_id", batch_id, near="day")

        # Distinct order counts are not additive, so recompute every day affected by the batch.
        affected_df = read_candidate_rows(
            self.counted, on_time_df.select("day").distinct(), "day"
        )
        counts_df = affected_df.groupBy("change_date", "order_progress_id").agg(
            count("*").alias("record_count"),
            count_distinct("order_id").alias("order_count"),
        )
        self.counts.upsert(counts_df, "change_date", batch_id)


class StagedRecordsSink:
    """Appends valid CSV records to `orders` as typed rows, and invalid records to `quarantine`."""

    def __init__(self, warehouse: ParquetWarehouse):
        self.orders = warehouse.table("staged_orders", TYPED_RECORD_SCHEMA)
        self.quarantine = warehouse.table("quarantine", QUARANTINE_SCHEMA)

    def __call__(self, staged_df: DataFrame, batch_id: BatchId) -> None:
        validated_df = validate_records(staged_df).persist()
        try:
            self.orders.append(get_valid_records(validated_df), batch_id)
            self.quarantine.append(get_invalid_records(validated_df), batch_id)
        finally:
            validated_df.unpersist()
