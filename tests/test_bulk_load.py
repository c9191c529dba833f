"""Test that a database's native bulk loader produces the same rows as inserts, using only the staged files."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from tests.awkward_shop import AMOUNTS, TEXTS, TIMES
from tests.support import (
    assert_rows_equal,
    create_df,
    sort_rows,
    collect_sorted_rows,
    list_table_names,
)
from tidemark import (
    DatabaseTable,
    DatabaseWarehouse,
    SpecError,
    StagingArea,
    Sync,
    SyncOptions,
)
from tidemark.jobs.workspace import Workspace
from tidemark.shop.data import current_shop, prior_shop
from tidemark.shop.tables import USERS
from tidemark.sources.dialects import Dialect

SCHEMA = "text string, id bigint, amount double, time timestamp_ntz, flag boolean, day date, exact decimal(9, 8)"
ROWS = [
    (
        text,
        n,
        AMOUNTS[n % len(AMOUNTS)],
        TIMES[n % len(TIMES)],
        n % 2 == 0,
        date(2024, 2, 29),
        Decimal("1E-8"),
    )
    for n, text in enumerate(["\ufefffirst", *TEXTS])
] + [(None,) * 7]


@pytest.fixture
def rows(spark):
    return create_df(spark, SCHEMA, ROWS).repartition(3)


@pytest.fixture
def staging(spark, tmp_path, rows) -> StagingArea:
    staging_area = StagingArea(spark, f"{tmp_path}/the shop's 100% area")
    assert staging_area.write(rows, "t", "1", for_loader=True) == len(ROWS)
    return staging_area


def test_bulk_load_matches_inserts(database, staging, rows):
    # Simulate a partial file left by a failed task.
    partial_file = Path(staging.folder("t", "1"), "_temporary/part-00000.txt")
    partial_file.parent.mkdir()
    partial_file.write_text("half a reco")
    loaded, inserted = (
        DatabaseTable(database, name, rows.schema, "id")
        for name in ('it\'s "loaded"', "inserted")
    )
    files = staging.loader_files("t", "1")
    assert len(files.paths) == 3
    assert loaded.append(files) == inserted.append(rows) == (len(ROWS), 0)
    assert (
        loaded.upsert(files, "id")
        == inserted.upsert(rows, "id")
        == (len(ROWS), len(ROWS) - 1)
    )
    assert collect_sorted_rows(loaded.read()) == collect_sorted_rows(inserted.read())
    assert_rows_equal(loaded.read(), [*ROWS, ROWS[-1]])


def test_spark_and_duckdb_read_staged_files_identically(staging, rows):
    staging.write(rows, "t", "2")
    assert staging.loader_files("t", "2") is None
    assert_rows_equal(
        staging.read_runs("t", rows.schema),
        [(*row, run_id) for row in ROWS for run_id in "12"],
    )

    copy_template = "COPY {table} FROM {path} (FORMAT csv, AUTO_DETECT false, NEW_LINE '\\n', ALLOW_QUOTED_NULLS false)"
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE t ({SCHEMA.replace('_ntz', '')})")
        for statement in Dialect(load_files=copy_template).load_statements(
            "t", *staging.loader_files("t", "1")
        ):
            connection.execute(statement)
        assert sort_rows(connection.sql("FROM t").fetchall()) == sort_rows(ROWS)


def test_corrupt_file_aborts_load_and_leaves_no_staging_table(database, staging, rows):
    table = DatabaseTable(database, "t", rows.schema, "id")
    table.append(rows.filter("id = 1"))
    # Deliberately corrupted for the test.
    Path(staging.folder("t", "1"), "part-99999.txt").write_text(
        '"text",not a key,,,,,\n'
    )
    with pytest.raises(Py4JJavaError):
        table.upsert(staging.loader_files("t", "1"), "id")
    assert_rows_equal(table.read(), ROWS[1:2])
    assert list_table_names(database) == ["t"]


def test_bulk_sync_avoids_row_inserts_and_is_replayable(
    spark, small_data, database, monkeypatch
):
    monkeypatch.delattr(type(database), "write")
    workspace = Workspace(spark)
    for shop in (prior_shop(spark, small_data), current_shop(spark, small_data)):
        sync = Sync(
            shop,
            DatabaseWarehouse(database),
            workspace.staging,
            SyncOptions(bulk_load=True),
        )
        [result] = sync.run(USERS)
        workspace.sync(shop).load(USERS, result.run_id)
    assert result.replaced_rows > 0
    assert_rows_equal(
        sync.target(USERS).read(),
        collect_sorted_rows(workspace.sync(shop).target(USERS).read()),
    )
    with pytest.raises(SpecError, match="bulk_load needs a database"):
        replace(sync, warehouse=workspace.warehouse).run(USERS)
