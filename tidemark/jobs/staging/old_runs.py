"""Jobs that read, validate and load the order records staged by earlier runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tidemark.jobs.workspace import Workspace
from tidemark.operators.merge import replay_upserts
from tidemark.operators.schema import BIGINT, conform_to_schema, extend_schema
from tidemark.session import materialize
from tidemark.shop.data import read_staged_records
from tidemark.shop.staged_orders import (
    get_invalid_records,
    validate_records,
    get_run_states,
    get_valid_records,
)
from tidemark.shop.tables import ORDERS

log = logging.getLogger(__name__)

_ORDERS_WITH_RUN_SCHEMA = extend_schema(ORDERS.schema, run_id=BIGINT)


def staged_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records from all runs as typed rows with their source location, and log the invalid count."""
    parsed = _parse_staged_records(spark, data_dir)
    num_invalid = get_invalid_records(parsed).count()
    log.log(
        logging.WARNING if num_invalid else logging.INFO,
        "%d staged records are invalid and were skipped",
        num_invalid,
    )
    return get_valid_records(parsed)


def staged_csv_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store valid records as typed rows. Quarantine and return the rest with their source location and reason."""
    workspace = Workspace(spark, work_dir)
    parsed = _parse_staged_records(spark, data_dir)
    workspace.store("orders", get_valid_records(parsed))
    return workspace.store("quarantine", get_invalid_records(parsed)).read()


def staged_append_all_or_nothing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each finished run that has no invalid records, and return the status of every run.

    A run is either `loaded` in full, or marked `unfinished` or `refused` with no rows loaded.
    """
    workspace = Workspace(spark, work_dir)
    parsed = _parse_staged_records(spark, data_dir)
    counts = parsed.groupBy("run_id").agg(
        count("*").alias("record_count"), count("reason").alias("invalid_count")
    )
    status = (
        when(~col("finished"), "unfinished")
        .when(col("invalid_count") > 0, "refused")
        .otherwise("loaded")
    )
    run_stats = get_run_states(read_staged_records(spark, data_dir)).join(
        counts, "run_id", "left"
    )
    runs = workspace.store(
        "runs",
        run_stats.select(
            "run_id", status.alias("status"), "record_count", "invalid_count"
        ),
    ).read()

    accepted = get_valid_records(parsed).join(
        runs.filter(col("status") == "loaded"), "run_id", "left_semi"
    )
    orders = workspace.store(
        "orders", conform_to_schema(accepted, _ORDERS_WITH_RUN_SCHEMA)
    ).read()
    loaded_counts = orders.groupBy("run_id").agg(count("*").alias("loaded_rows"))
    return runs.join(loaded_counts, "run_id", "left").fillna(0)


def staged_replay_rebuild(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the orders table as if each finished run's valid records had been upserted in run order."""
    workspace = Workspace(spark, work_dir)
    parsed = _parse_staged_records(spark, data_dir)
    workspace.store("quarantine", get_invalid_records(parsed))
    finished_runs = materialize(
        get_run_states(read_staged_records(spark, data_dir)).filter("finished"),
        "finished-runs",
    )
    batches = conform_to_schema(
        get_valid_records(parsed).join(finished_runs, "run_id", "left_semi"),
        _ORDERS_WITH_RUN_SCHEMA,
    )
    return workspace.store(
        "orders", replay_upserts(batches, "order_id", "run_id")
    ).read()


def _parse_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate all staged records, materializing the result because parsing dominates the cost."""
    parsed = validate_records(read_staged_records(spark, data_dir))
    text_if_invalid = when(col("reason").isNotNull(), col("csv_text"))
    return materialize(parsed.withColumn("csv_text", text_if_invalid), "judged-records")
