"""Test the SQL generated for non-Derby databases against DuckDB, which has its own division and cast semantics."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from itertools import pairwise

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import at
from tidemark import Database, DatabaseTable
from tidemark.operators.schema import BIGINT, TIME, schema_of
from tidemark.sources.dialects import get_dialect
from tidemark.sources.key_ranges import BALANCE_TOLERANCE, find_balanced_upper_bounds

KEY_STRATEGY = st.integers(-(2**63), 2**63 - 1)
KEY_RANGE_STRATEGY = st.builds(
    lambda end, size: range(max(end - size, -(2**63)), end + 1),
    KEY_STRATEGY,
    st.integers(0, 300),
)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.lists(KEY_RANGE_STRATEGY, max_size=5), st.integers(1, 12))
def test_key_ranges_cover_all_keys_and_are_balanced(key_clusters, num_ranges):
    keys = sorted(key for cluster in key_clusters for key in cluster)
    with duckdb.connect() as connection:
        connection.execute("CREATE TABLE t AS SELECT unnest(?::BIGINT[]) AS id", [keys])
        upper_bounds = find_balanced_upper_bounds(
            lambda sql: connection.sql(sql).fetchall(),
            "SELECT * FROM t",
            "id",
            num_ranges,
        )

    assert upper_bounds == sorted(set(upper_bounds))
    assert upper_bounds[-1:] == keys[-1:] and len(upper_bounds) <= num_ranges
    sizes = [
        high - low
        for low, high in pairwise(
            [0, *(bisect_right(keys, key) for key in upper_bounds)]
        )
    ]
    max_key_count = max(Counter(keys).values(), default=0)
    assert all(
        size <= (1 + BALANCE_TOLERANCE) * len(keys) / num_ranges + max_key_count
        for size in sizes
    )


def test_oversized_buckets_at_same_level_are_counted_in_one_query():
    keys = [cluster * 10**6 + n for cluster in range(20) for n in range(1000)]
    statements = []
    with duckdb.connect() as connection:
        connection.execute("CREATE TABLE t AS SELECT unnest(?::BIGINT[]) AS id", [keys])

        def fetch(sql):
            statements.append(sql)
            return connection.sql(sql).fetchall()

        upper_bounds = find_balanced_upper_bounds(fetch, "SELECT * FROM t", "id", 10)

    assert upper_bounds == keys[1999::2000]
    assert len(statements) == 3


def test_standard_sql_upsert_preserves_timestamps_and_nulls():
    database = Database(None, "jdbc:standard:")
    schema = schema_of(id=BIGINT, changed=TIME)
    table = DatabaseTable(database, "a table", schema, "id")
    dialect = database.dialect
    columns = database.select_list(schema, dialect.text_column)
    with duckdb.connect() as connection:
        connection.execute('CREATE TABLE "a table" (id BIGINT, changed TIMESTAMP)')
        connection.execute(f'INSERT INTO "a table" VALUES (1, {dialect.clock})')
        connection.execute(
            dialect.create_empty_copy.format(
                copy="staged", columns=columns, table='"a table"'
            )
        )
        connection.execute(
            "INSERT INTO staged VALUES (1, '2024-03-10 02:30:00.123456'), (2, '')"
        )
        connection.execute(table.delete_statement("staged", "id"))
        connection.execute(table.insert_statement("staged"))
        text_columns = database.select_list(schema, dialect.time_to_text)
        rows = connection.sql(
            f'SELECT {text_columns} FROM "a table" ORDER BY id'
        ).fetchall()
    assert [(key, ts and at(ts)) for key, ts in rows] == [
        (1, at("2024-03-10 02:30:00.123456")),
        (2, None),
    ]


def test_standard_sql_widens_and_renames_column():
    dialect = get_dialect("jdbc:standard:")
    with duckdb.connect() as connection:
        connection.execute("CREATE TABLE t AS SELECT 1::INT AS id")
        for template in dialect.widen_column:
            connection.execute(template.format(table="t", column="id", type="BIGINT"))
        connection.execute(
            dialect.rename_column.format(table="t", old="id", new="wide")
        )
        connection.execute("INSERT INTO t VALUES (?)", [2**40])
        assert connection.sql("SELECT wide FROM t ORDER BY wide").fetchall() == [
            (1,),
            (2**40,),
        ]


def test_identifier_quoting_is_dialect_specific():
    assert get_dialect("jdbc:postgresql://host/shop").quote('a"b') == '"a""b"'
    assert get_dialect("jdbc:mariadb://host/shop").quote("a`b") == "`a``b`"
    with pytest.raises(ValueError):
        get_dialect("postgresql://host/shop")
