"""Replay stored tables through a stream, to rebuild its output tables or to test it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import rand

from tidemark.storage import Storage
from tidemark.streaming.runner import Sink, run_available_now, read_parquet_stream


def replay(
    tables: Sequence[DataFrame],
    sink: Sink,
    work_dir: str,
    num_chunks: int = 2,
    max_bytes_per_batch: int = 256 << 20,
) -> None:
    """Stream every row of `tables` to `sink` once, using `work_dir` as a new working directory.

    Each table is read as a separate stream, and the streams are unioned by name, with missing columns
    set to null. Rows arrive in chunks and in no particular order. The query is stopped after each
    chunk and resumed from its checkpoint for the next. A micro-batch reads about
    `max_bytes_per_batch` from each table's files.
    """
    spark = tables[0].sparkSession
    storage = Storage(spark, work_dir)
    stream_df = None
    for table_idx, df in enumerate(tables):
        chunked_df = df.withColumn(
            "instalment", (rand(table_idx) * num_chunks).cast("int")
        )
        chunked_df.write.partitionBy("instalment").parquet(
            f"{work_dir}/{table_idx}/pending"
        )
        landing_df = read_parquet_stream(
            spark, f"{work_dir}/{table_idx}/landed", df.schema, max_bytes_per_batch
        )
        stream_df = (
            landing_df
            if stream_df is None
            else stream_df.unionByName(landing_df, allowMissingColumns=True)
        )

    for chunk_idx in range(num_chunks):
        for table_idx in range(len(tables)):
            for pending_path in storage.glob(
                f"{work_dir}/{table_idx}/pending/instalment={chunk_idx}"
            ):
                storage.rename(
                    pending_path, f"{work_dir}/{table_idx}/landed/{chunk_idx}"
                )
        run_available_now(stream_df, sink, f"{work_dir}/checkpoint")
