"""Helpers for running streaming queries over landing directories."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.sinks.versions import BatchId

# Processes a micro-batch. After an interruption, the last batch is redelivered with the same ID.
Sink = Callable[[DataFrame, BatchId], None]


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `path` or its immediate subdirectories."""
    reader = spark.readStream.schema(schema)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(f"{path}/*")


def start(
    df: DataFrame, sink: Sink, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that streams `df` to `sink`, resuming from `checkpoint`.

    With a `trigger_interval` such as "1 minute", the query runs until stopped. Otherwise it ends once caught up.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint numbers its batches as a new writer.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        sink(batch_df, BatchId(query_id or checkpoint, batch_number))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def run_available_now(df: DataFrame, sink: Sink, checkpoint: str) -> None:
    """Process all data that has arrived since the last call, then stop."""
    start(df, sink, checkpoint).awaitTermination()
