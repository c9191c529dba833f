"""A keyed Parquet table derives its key ranges from the data, and an upsert reads and rewrites only matching ranges."""

from __future__ import annotations

import random
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows_equal,
    get_input_files,
    create_df,
    settings,
    corrupt_parquet_data,
)
from tidemark import ParquetTable, ParquetWarehouse
from tidemark.operators import joins
from tidemark.operators.schema import BIGINT, TEXT, schema_of
from tidemark.shop import schemas
from tidemark.sinks.versions import BatchId
from tidemark.streaming.orders import CurrentOrdersSink, LandingSink

SCHEMA = schema_of(id=BIGINT, value=TEXT)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    return ParquetWarehouse(spark, str(tmp_path), rows_per_range=200).table(
        "table", SCHEMA, "id"
    )


def create_shuffled_df(spark, key_expr: str = "id"):
    return (
        spark.range(2_000)
        .selectExpr(f"{key_expr} AS id", "'old' AS value")
        .repartition(5)
    )


def read_keys_per_file(table: ParquetTable) -> list[list[int]]:
    return sorted(
        pq.ParquetFile(file).read()["id"].to_pylist()
        for file in get_input_files(table.read())
    )


@pytest.mark.parametrize(
    "key",
    [
        "id",
        "shiftleft(id, 22)",
        "xxhash64(id)",
        "IF(id < 1990, id, shiftleft(id, 50))",
        "IF(id % 3 = 0, 7, id)",
    ],
    ids=["dense", "time-based", "random", "bunched", "hot"],
)
def test_append_writes_sorted_balanced_files_for_any_key_distribution(
    spark, table, key
):
    table.append(create_shuffled_df(spark, key))
    keys_per_file = read_keys_per_file(table)
    assert len(keys_per_file) == 10 and max(map(len, keys_per_file)) <= 300
    assert sum(keys_per_file, []) == sorted(
        row.id for row in create_shuffled_df(spark, key).collect()
    )
    assert table.unused_folders() == []


def test_range_partitioned_input_is_written_once_without_shuffle(
    spark, table, monkeypatch
):
    monkeypatch.delattr(type(spark.range(0)), "repartitionByRange")
    table.append(spark.range(1_999, -1, -1, 8).withColumn("value", lit("old")))
    assert read_keys_per_file(table) == [
        list(range(low, low + 250)) for low in range(0, 2_000, 250)
    ]


def test_single_task_spanning_full_key_range_does_not_trigger_shuffle(
    spark, table, monkeypatch
):
    monkeypatch.delattr(type(spark.range(0)), "repartitionByRange")
    df = spark.range(0, 2_000, 1, 8).union(spark.range(-1, 2_001, 2_001, 1))
    assert table.append(df.withColumn("value", lit("old"))).added == 2_002


def test_small_load_from_many_tasks_is_compacted_into_one_file(spark, table):
    table.append(spark.range(0, 100, 1, 20).withColumn("value", lit("old")))
    assert read_keys_per_file(table) == [list(range(100))]


@pytest.mark.parametrize("broadcast_keys", [joins.BROADCAST_KEYS, 0])
def test_upsert_reads_and_rewrites_only_files_with_matching_keys(
    spark, table, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    table.append(create_shuffled_df(spark, "shiftleft(id - 25, 22)"))
    batch = [(i << 22, "new") for i in (-21, 1_970, 1_974, 2_500)]
    matched_files = get_input_files(
        table.read().filter(col("id").isin([key for key, _ in batch]))
    )
    other_files = {
        file: file.read_bytes()
        for file in get_input_files(table.read()) - matched_files
    }
    for file in other_files:
        corrupt_parquet_data(file)
    with settings(spark, NO_BROADCAST_CONF):
        assert table.upsert(create_df(spark, SCHEMA, batch), "id") == (4, 3)

    for file, content in other_files.items():
        file.write_bytes(content)
    assert (len(other_files), len(table.unused_folders())) == (8, 2) and set(
        other_files
    ) < get_input_files(table.read())
    assert_rows_equal(
        table.read(),
        ({i << 22: "old" for i in range(-25, 1_975)} | dict(batch)).items(),
    )


@pytest.mark.parametrize("broadcast_keys", [joins.BROADCAST_KEYS, 0])
def test_upsert_rewrites_one_key_range_of_large_partition(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    table = ParquetTable(
        spark, str(tmp_path), SCHEMA, "value", "id", rows_per_range=200
    )
    values_by_id = {
        i: [None, "small", "large", "large", "large"][i % 5] for i in range(2_000)
    }
    table.append(create_df(spark, SCHEMA, values_by_id.items()).repartition(5))
    files_before = get_input_files(table.read())
    assert len(files_before) <= 12 and max(map(len, read_keys_per_file(table))) <= 300
    assert table.unused_folders() == []

    batch = {1_002: "small", 2_000: "large"}
    assert table.upsert(create_df(spark, SCHEMA, batch.items()), "id") == (2, 1)
    assert len(files_before - get_input_files(table.read())) == 1
    assert_rows_equal(table.read(), (values_by_id | batch).items())
    assert table.high_water_mark("id").last_id == 2_000


def test_small_partitions_with_overlapping_keys_are_written_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(type(spark.range(0)), "repartitionByRange")
    table = ParquetTable(
        spark, str(tmp_path), SCHEMA, "value", "id", rows_per_range=200
    )
    table.append(spark.range(2_000).selectExpr("id", "string(id % 10) AS value"))
    assert read_keys_per_file(table) == [
        list(range(start, 2_000, 10)) for start in range(10)
    ]


def test_rows_and_high_water_mark_match_reference_model_after_random_loads(
    spark, tmp_path
):
    rng, expected = random.Random(1), []
    table = ParquetTable(spark, str(tmp_path), SCHEMA, key="id", rows_per_range=10)
    for step, operation in enumerate(
        ["append", "upsert", "delete", "upsert", "append", "delete", "upsert", "delete"]
    ):
        candidate_keys = [None, *range(low := rng.randrange(-40, 40), low + 30)]
        batch = [
            (rng.choice(candidate_keys), str(step)) for _ in range(rng.choice([4, 45]))
        ]
        removed_keys = (
            set() if operation == "append" else {key for key, _ in batch} - {None}
        )
        expected = [row for row in expected if row[0] not in removed_keys] + (
            [] if operation == "delete" else batch
        )
        getattr(table, operation)(
            create_df(spark, SCHEMA, batch), *([] if operation == "append" else ["id"])
        )
        assert table.retire_replaced_files() == []
        assert_rows_equal(table.read(), expected)
        assert table.high_water_mark("id").last_id == max(
            key for key, _ in expected if key is not None
        )
    assert set(tmp_path.rglob("part-*")) == get_input_files(table.read())


def test_version_metadata_does_not_list_data_files(spark, table):
    table.append(create_shuffled_df(spark))
    table.upsert(create_df(spark, SCHEMA, [(1_999, "new")]), "id")
    sizes = [
        path.stat().st_size
        for path in sorted(Path(table.path, "versions").glob("*.json"))
    ]
    assert sizes[0] < 500 and all(
        after - before < 200 for before, after in pairwise(sizes)
    )
    table.overwrite(table.read())
    assert (len(table.version().loads), table.version().replaced) == (1, [])


@pytest.mark.parametrize(
    ("sink", "key"), [(CurrentOrdersSink, "order_id"), (LandingSink, "extract_id")]
)
def test_micro_batch_reads_only_files_with_matching_keys(spark, tmp_path, sink, key):
    def create_extracts_df(keys):
        return create_df(
            spark,
            schemas.ORDER_EXTRACTS,
            [{"extract_id": i, "order_id": i} for i in keys],
        )

    write_batch = sink(ParquetWarehouse(spark, str(tmp_path), rows_per_range=20))
    write_batch(create_extracts_df(range(200)), BatchId("stream", 0))
    [target] = vars(write_batch).values()
    older_files = get_input_files(target.read()) - get_input_files(
        target.read().filter(f"{key} >= 195")
    )
    for file in older_files:
        corrupt_parquet_data(file)
    write_batch(create_extracts_df(range(195, 205)), BatchId("stream", 1))
    assert len(older_files) == 9
    assert_rows_equal(
        target.read().filter(f"{key} >= 195").select(key),
        [(i,) for i in range(195, 205)],
    )
