"""Micro-batch write helpers whose results do not depend on row arrival order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tidemark.operators.joins import KeySet
from tidemark.operators.merge import get_latest_per_key
from tidemark.sinks.parquet import ParquetTable
from tidemark.sinks.versions import BatchId


@contextmanager
def read_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disk for the duration of the block. An existing cache is left untouched.

    Without this, Spark rereads all columns of a micro-batch's files for every action that uses it.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def read_candidate_rows(
    table: ParquetTable,
    rows: DataFrame,
    key: str,
    near: str | None = None,
    keys: KeySet | None = None,
) -> DataFrame:
    """Return a superset of the table rows that share a key with `rows`, to avoid joining against the full table.

    If the table is range-partitioned by another column, pass it as `near`. It must have a single value per key.
    Pass `keys` if the key set of `rows` has already been computed, to save a scan.
    """
    existing_df = table.read()
    if not table.version().loads:
        return existing_df
    if near:
        existing_df = KeySet.of(rows, near).candidates(existing_df)
    return (keys or KeySet.of(rows, key)).candidates(existing_df)


def insert_if_absent(
    table: ParquetTable,
    rows: DataFrame,
    key: str,
    batch_id: BatchId,
    near: str | None = None,
) -> None:
    """Deduplicate `rows` by key and append those not already in the table, however long ago the key was loaded."""
    table.append(
        rows.dropDuplicates([key]).join(
            read_candidate_rows(table, rows, key, near), key, "left_anti"
        ),
        batch_id,
    )


def upsert_latest(
    table: ParquetTable,
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    batch_id: BatchId,
) -> None:
    """Upsert the latest row per key according to `order_by`. An older row never replaces a newer one."""
    existing_df = read_candidate_rows(table, rows, key).select(
        key, struct(*order_by).alias("_stored")
    )
    latest_df = get_latest_per_key(rows, [key], order_by).join(existing_df, key, "left")
    table.upsert(
        latest_df.filter(
            col("_stored").isNull() | (struct(*order_by) > col("_stored"))
        ),
        key,
        batch_id,
    )
