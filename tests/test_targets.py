"""Contract tests shared by Parquet and database tables, followed by Parquet-specific tests."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, raise_error, when

from tests.support import (
    assert_rows_equal,
    at,
    get_input_files,
    create_df,
    settings,
    corrupt_parquet_data,
)
from tidemark import DatabaseTable, HighWaterMark, ParquetTable
from tidemark.operators.schema import BIGINT, DATE, TEXT, TIME, schema_of
from tidemark.plans.summaries import SummaryTable
from tidemark.sinks.versions import BatchId
from tidemark.sources import footers

SCHEMA = schema_of(id=BIGINT, value=TEXT)
STORED_ROWS = [(1, "a"), (2, "b"), (2, "c"), (None, "n")]


@pytest.fixture(params=["parquet", "database"])
def new_table(request, spark, tmp_path):
    if request.param == "parquet":
        return lambda schema: ParquetTable(
            spark, str(tmp_path / "a table 100%"), schema
        )
    database = request.getfixturevalue("database")
    return lambda schema: DatabaseTable(database, 'a "table"; 100%', schema, "id")


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    target = ParquetTable(spark, str(tmp_path / "table"), SCHEMA)
    target.append(create_df(spark, SCHEMA, STORED_ROWS).coalesce(1))
    return target


def get_data_file_mtimes(table: ParquetTable) -> dict[str, int]:
    return {
        str(file.relative_to(f"{table.path}/data")): file.stat().st_mtime_ns
        for file in get_input_files(table.read())
    }


def test_missing_table_is_empty_and_has_no_high_water_mark(new_table):
    target = new_table(SCHEMA)
    assert target.high_water_mark("id") == HighWaterMark()
    assert_rows_equal(target.read(), [])
    assert target.read().dtypes == [("id", "bigint"), ("value", "string")]


@pytest.mark.parametrize(
    ("batch", "removed", "result"),
    [
        ([], 0, STORED_ROWS),
        ([(2, "x"), (3, "y")], 2, [(1, "a"), (None, "n"), (2, "x"), (3, "y")]),
        (
            [(1, "x"), (1, None)],
            1,
            [(2, "b"), (2, "c"), (None, "n"), (1, "x"), (1, None)],
        ),
        ([(None, "z")], 0, [*STORED_ROWS, (None, "z")]),
    ],
)
def test_upsert(spark, new_table, batch, removed, result):
    target = new_table(SCHEMA)
    target.append(create_df(spark, SCHEMA, STORED_ROWS))
    assert target.upsert(create_df(spark, SCHEMA, batch), "id") == (len(batch), removed)
    assert_rows_equal(target.read(), result)


def test_append_keeps_duplicates_and_delete_removes_all_matches(spark, new_table):
    target = new_table(SCHEMA)
    for _ in range(2):
        assert target.append(create_df(spark, SCHEMA, STORED_ROWS)) == (4, 0)
    assert target.delete(
        create_df(spark, "id bigint", [(2,), (2,), (5,), (None,)]), "id"
    ) == (0, 4)
    assert_rows_equal(target.read(), [(1, "a"), (None, "n")] * 2)


def test_high_water_mark_with_and_without_clock_fallback(spark, new_table):
    schema = schema_of(id=BIGINT, changed=TIME)
    target = new_table(schema)
    target.append(create_df(spark, schema, [(9, None)]))
    assert target.high_water_mark("id", "changed") == HighWaterMark(9, None)
    assert target.high_water_mark(
        "id", "changed", clock_fallback=True
    ).last_updated > at("2025-01-01")
    dst_gap_timestamp = at("2024-03-10 02:30:00.000001")
    target.append(create_df(spark, schema, [(1, dst_gap_timestamp)]))
    assert target.high_water_mark(
        "id", "changed", clock_fallback=True
    ) == HighWaterMark(9, dst_gap_timestamp)


def test_high_water_mark_is_recomputed_after_delete(spark, new_table):
    schema = schema_of(id=BIGINT, changed=TIME)
    target = new_table(schema)
    target.append(
        create_df(
            spark,
            schema,
            [(0, at("2024-01-01")), (2, at("2024-01-03")), (3, at("2024-01-02"))],
        )
    )
    target.delete(create_df(spark, "id bigint", [(2,)]), "id")
    assert target.high_water_mark("id", "changed") == HighWaterMark(3, at("2024-01-02"))
    target.delete(create_df(spark, "id bigint", [(3,)]), "id")
    assert target.high_water_mark("id", "changed") == HighWaterMark(0, at("2024-01-01"))


@pytest.mark.parametrize("partition_by", [None, "value"])
def test_high_water_mark_reads_only_parquet_footers(spark, tmp_path, partition_by):
    schema = schema_of(value=TEXT, changed=TIME, id=BIGINT)
    table = ParquetTable(spark, str(tmp_path), schema, partition_by)
    table.append(
        create_df(
            spark,
            schema,
            [("a", at("2030-01-01"), 1), ("b", at("2024-03-10 02:30:00.5"), 2)],
        ).coalesce(1)
    )
    table.append(create_df(spark, schema, [("only without times", None, 9)]))
    table.append(
        create_df(spark, schema, [("only without keys", at("1969-01-02"), None)])
    )
    reordered_table = ParquetTable(spark, table.path, schema[::-1], partition_by)
    reordered_table.upsert(
        create_df(spark, schema, [("older", at("2024-01-03"), 1)]), "id"
    )
    for file in tmp_path.rglob("part-*"):
        corrupt_parquet_data(file)
    assert reordered_table.high_water_mark("id", "changed") == HighWaterMark(
        9, at("2024-03-10 02:30:00.5")
    )


def test_high_water_mark_when_null_timestamp_files_exceed_listing_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(footers, "BLANK_FOLDERS", 2)
    df = spark.range(0, 60, 1, 6).selectExpr(
        "id", "IF(id = 7, TIMESTAMP_NTZ '2024-01-01', NULL) AS changed"
    )
    table = ParquetTable(spark, str(tmp_path), df.schema)
    table.append(df)
    assert table.high_water_mark("id", "changed") == HighWaterMark(59, at("2024-01-01"))


def test_high_water_mark_when_footer_has_no_max_statistic(spark, tmp_path):
    df = spark.range(0, 2_000, 1, 1).selectExpr(
        "id", "IF(id = 7, TIMESTAMP_NTZ '2024-01-01', NULL) AS changed"
    )
    table = ParquetTable(spark, str(tmp_path), df.schema)
    with settings(spark, {"parquet.block.size": "1024"}):
        table.append(df)
    assert table.high_water_mark("id", "changed") == HighWaterMark(
        1_999, at("2024-01-01")
    )


@pytest.mark.parametrize(
    ("key_type", "key"),
    [(TEXT, "é"), (DATE, date(1500, 1, 1)), (TIME, at("2024-03-10 02:30:00.000001"))],
)
def test_upsert_supports_non_integer_keys(spark, tmp_path, key_type, key):
    schema = schema_of(key=key_type, value=TEXT)
    table = ParquetTable(spark, str(tmp_path), schema)
    for value in ("old", "new"):
        table.upsert(create_df(spark, schema, [(key, value)]), "key")
    assert_rows_equal(table.read(), [(key, "new")])


def test_failed_load_leaves_table_unchanged(spark, table):
    batch_df = spark.range(0, 4, 1, 4).withColumn(
        "value", when(col("id") < 3, "new").otherwise(raise_error("lost"))
    )
    for load in (table.append, table.overwrite, lambda df: table.upsert(df, "id")):
        with pytest.raises(SparkRuntimeException):
            load(batch_df)
    assert_rows_equal(table.read(), STORED_ROWS)


def test_readers_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.overwrite(table.read().filter("id = 1"))
    assert_rows_equal(snapshot_df, STORED_ROWS)
    assert_rows_equal(ParquetTable.open(spark, table.path).read(), [(1, "a")])


def test_upsert_rewrites_only_files_with_matching_keys(spark, table):
    untouched_mtimes = get_data_file_mtimes(table)
    table.append(create_df(spark, SCHEMA, [(0, "p"), (5, "q")]).coalesce(1))
    table.upsert(create_df(spark, SCHEMA, [(0, "x"), (3, "y")]), "id")
    assert untouched_mtimes.items() <= get_data_file_mtimes(table).items()
    added_df, removed_df = table.changes(3)
    assert_rows_equal(added_df, [(0, "x"), (3, "y")])
    assert_rows_equal(removed_df, [(0, "p")])
    assert_rows_equal(table.read(), [*STORED_ROWS, (0, "x"), (3, "y"), (5, "q")])


def test_upsert_removes_moved_row_from_old_partition(spark, tmp_path):
    schema, (january, february, march) = schema_of(month=DATE, id=BIGINT), (
        date(2024, n, 1) for n in (1, 2, 3)
    )
    table = ParquetTable(spark, str(tmp_path), schema, partition_by="month")
    table.append(create_df(spark, schema, [(january, 1), (february, 2), (None, 3)]))
    untouched_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(table).items()
        if "2024-01-01" not in path
    }
    table.upsert(create_df(spark, schema, [(march, 1)]), "id")

    assert_rows_equal(table.read(), [(march, 1), (february, 2), (None, 3)])
    assert untouched_mtimes.items() <= get_data_file_mtimes(table).items()
    partitions = {path.split("/")[0] for path in get_data_file_mtimes(table)}
    assert partitions == {
        "month=2024-02-01",
        "month=2024-03-01",
        "month=__HIVE_DEFAULT_PARTITION__",
    }


def test_unused_folder_is_deleted_only_by_its_writer(spark, table):
    second_writer = ParquetTable.open(spark, table.path)
    second_writer.append(create_df(spark, SCHEMA, [(7, "x")]).coalesce(1))
    [first_file], [second_file] = (
        get_input_files(table.read().filter(predicate))
        for predicate in ("id = 1", "id = 7")
    )
    second_writer.overwrite(second_writer.read().coalesce(1))
    assert (
        len(second_writer.unused_folders()) == 2
        and first_file.exists()
        and second_file.exists()
    )
    assert second_writer.retire_replaced_files() == [f"file:{first_file.parent.parent}"]
    assert first_file.exists() and not second_file.exists()
    assert_rows_equal(table.read(), [*STORED_ROWS, (7, "x")])


def test_append_is_idempotent_per_writer_and_batch_number(spark, table):
    df = create_df(spark, SCHEMA, [(7, "x")])
    added_counts = [
        table.append(df, BatchId(*batch)).added
        for batch in [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]
    ]
    assert added_counts == [1, 0, 1, 1, 0]


def test_commit_from_stale_version_is_rejected(spark, table):
    base_version = table.version()
    table.append(create_df(spark, SCHEMA, [(7, "x")]))
    with pytest.raises(FileExistsError):
        table.publish(replace(base_version, number=base_version.number + 1, loads={}))
    assert table.read().count() == 5


def test_schema_mismatch_is_rejected(spark, table):
    with pytest.raises(ValueError, match="is stored as"):
        ParquetTable(spark, table.path, schema_of(id=BIGINT)).append(spark.range(1))


def test_summary_refresh_reflects_appends_upserts_and_deletes(spark, table, tmp_path):
    def aggregate_by_value(df):
        return df.groupBy("value").agg(
            count("*").alias("rows"), F.sum(coalesce("id", lit(0))).alias("ids")
        )

    totals = ParquetTable(
        spark, str(tmp_path / "totals"), aggregate_by_value(table.read()).schema
    )
    summary = SummaryTable(table, totals, aggregate_by_value, ["value"], count="rows")
    summary.refresh()
    for _ in range(2):
        table.upsert(create_df(spark, SCHEMA, [(2, "a"), (3, None)]), "id")
    summary.refresh()
    summary.refresh()
    assert_rows_equal(totals.read(), [("a", 2, 3), ("n", 1, 0), (None, 1, 3)])
    table.delete(create_df(spark, SCHEMA, [(1, "")]), "id")
    summary.refresh()
    assert_rows_equal(totals.read(), [("a", 1, 2), ("n", 1, 0), (None, 1, 3)])
