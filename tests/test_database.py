from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    list_table_names,
)
from tidemark import Database, DatabaseTable
from tidemark.operators.schema import BIGINT, TEXT, TIME, schema_of
from tidemark.shop import schemas
from tidemark.shop.tables import ORDER_DETAILS

KEYS = schema_of(id=BIGINT)
SCHEMA = schema_of(id=BIGINT, value=TEXT)


def stored(database: Database, schema, rows) -> DatabaseTable:
    table = DatabaseTable(database, "t", schema, "id")
    table.append(create_df(database.spark, schema, rows))
    return table


@pytest.mark.parametrize("connections", [1, 3, 10])
@pytest.mark.parametrize(
    "keys",
    [
        [],
        [0],
        [5] * 30,
        [None, None, -1, 1],
        [-(2**63), *range(-5, 5), 2**63 - 2, 2**63 - 1],
    ],
    ids=["none", "one", "equal", "nulls", "extremes"],
)
def test_parallel_read_returns_each_row_once(database, keys, connections):
    stored(database, KEYS, [(key,) for key in keys])
    database.connections = connections
    assert_rows_equal(database.read_table("t", "id"), [(key,) for key in keys])


def test_parallel_read_balances_partitions_with_skewed_keys(database):
    keys = [
        -(2**62),
        *range(600),
        *range(10**9, 10**9 + 3000, 10),
        *(2**62 + n for n in range(99)),
    ]
    stored(database, KEYS, [(key,) for key in keys])
    partition_counts = (
        database.read_table("t", "id").groupBy(spark_partition_id()).count().collect()
    )
    assert len(partition_counts) == 10
    assert all(85 <= row["count"] <= 115 for row in partition_counts)


def test_rerun_succeeds_when_crash_leaves_orphaned_staging_table(database, monkeypatch):
    stored(database, SCHEMA, [(1, "a")])
    batch_df = create_df(database.spark, SCHEMA, [(1, "b")])
    execute = database.execute

    def crash_on_delete_or_drop(*statements):
        if statements[0].startswith(("DELETE", "DROP")):
            raise SystemExit
        return execute(*statements)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(database, "execute", crash_on_delete_or_drop)
        DatabaseTable(database, "t", SCHEMA, "id", "night").upsert(batch_df, "id")
    [orphaned_table] = set(list_table_names(database)) - {"t"}

    rerun_table = DatabaseTable(database, "t", SCHEMA, "id", "night")
    assert rerun_table.upsert(batch_df, "id") == (1, 1) and orphaned_table.startswith(
        "staging_night_t"
    )
    assert_rows_equal(rerun_table.read(), [(1, "b")])


def test_long_table_names_with_common_prefix_get_distinct_indexes(database):
    for name in ("x" * 58, "x" * 58 + "_held"):
        table = DatabaseTable(database, name, KEYS, "id")
        table.append(database.spark.range(1))
        assert table.written_layout().key == "id"


def test_repeated_task_commit_does_not_duplicate_rows(database, monkeypatch):
    table = stored(database, SCHEMA, [])
    write = database.write
    attempt_counts = [2, 1]

    def write_with_retry(*args):
        for _ in range(attempt_counts.pop(0)):
            write(*args)

    monkeypatch.setattr(database, "write", write_with_retry)
    table.append(create_df(database.spark, SCHEMA, [(1, "a"), (1, "a")]))
    assert_rows_equal(table.read(), [(1, "a"), (1, "a")])


def test_full_partial_and_late_task_retries_do_not_trigger_restaging(
    database, monkeypatch
):
    table = stored(database, KEYS, [(1,)])
    write = database.write
    execute = database.execute
    write_calls = []

    def write_with_retries(df, name, mode):
        write_calls.append((df, name, mode))
        for attempt_df in (df.filter("id = 30"), df, df.filter("_partition = 2")):
            write(attempt_df, name, mode)

    def execute_after_late_commit(*statements):
        if statements[-1].startswith("INSERT"):
            write(*write_calls[0])
        return execute(*statements)

    monkeypatch.setattr(database, "write", write_with_retries)
    monkeypatch.setattr(database, "execute", execute_after_late_commit)
    assert table.upsert(database.spark.range(0, 100, 1, 4), "id") == (100, 1)
    assert_rows_equal(table.read(), [(key,) for key in range(100)])
    assert len(write_calls) == 1


def test_each_task_attempt_gets_a_unique_tag_without_python_udfs(database, monkeypatch):
    table = stored(database, KEYS, [])
    write = database.write
    staged_dfs = []
    monkeypatch.setattr(
        database, "write", lambda df, *args: staged_dfs.append(df) or write(df, *args)
    )
    database.connections = 3
    assert table.append(database.spark.range(0, 30_000, 1, 12)).added == 30_000
    tags = [
        set(collect_sorted_rows(staged_dfs[0].select("_partition", "_attempt")))
        for _ in range(2)
    ]
    assert (
        list(map(len, tags)) == [3, 3]
        and len({attempt for _, attempt in tags[0] | tags[1]}) == 6
    )
    assert "Python" not in get_physical_plan(staged_dfs[0])


def test_handles_reserved_words_and_special_characters_in_column_names(database):
    schema = schema_of(id=BIGINT, **{"select": TEXT, "a b.c": TIME})
    table = stored(database, schema, [(1, "'; DROP TABLE t; --", at("2020-01-01"))])
    assert_rows_equal(table.read(), [(1, "'; DROP TABLE t; --", at("2020-01-01"))])
