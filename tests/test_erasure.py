from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, create_df
from tidemark import StagingArea
from tidemark.jobs.workspace import Workspace
from tidemark.operators.schema import BIGINT, TEXT, extend_schema, schema_of
from tidemark.plans.erasure import Erasure
from tidemark.storage import Storage

SCHEMA = schema_of(id=BIGINT, user=BIGINT, code=TEXT)

# The codes are synthetic. Order 1 references user 7 only in run 1, and run 3 contains none of that user's orders.
STORED_ROWS = [(1, None, "private-a"), (2, 8, "kept")]
STAGED_ROWS = [
    (1, 7, "private-b", 1),
    (2, 8, "", 1),
    (1, 8, "private-c", 2),
    (2, None, "kept", 3),
]
ERASED_ROWS = [
    (1, None, None, "1"),
    (2, 8, "", "1"),
    (1, None, None, "2"),
    (2, None, "kept", "3"),
]


@pytest.fixture
def erasure(spark, tmp_path) -> Erasure:
    workspace = Workspace(spark, str(tmp_path / "work"))
    workspace.staging.write_runs(
        create_df(spark, extend_schema(SCHEMA, run=BIGINT), STAGED_ROWS),
        "orders",
        "run",
    )
    table = workspace.store("orders", create_df(spark, SCHEMA, STORED_ROWS), "id")
    erasure_log = workspace.table("erased", SCHEMA[:1], "id")
    return Erasure(
        table,
        workspace.staging,
        "orders",
        SCHEMA,
        erasure_log,
        "id",
        "user",
        ["user", "code"],
    )


def read_part_files(directory: Path) -> dict[Path, str]:
    def read_as_text(file: Path) -> str:
        return (
            str(pq.ParquetFile(file).read().to_pylist())
            if file.suffix == ".parquet"
            else file.read_text()
        )

    return {file: read_as_text(file) for file in directory.rglob("part-*")}


def test_erasure_removes_all_copies_and_is_idempotent(spark, tmp_path, erasure):
    users_df = create_df(spark, "user long", [(7,), (None,)])
    unaffected_files = read_part_files(tmp_path / "work/staging/orders/3")
    assert erasure.run(users_df) == []
    files_after = read_part_files(tmp_path)
    assert not any("private" in text for text in files_after.values())
    assert unaffected_files.items() <= files_after.items()
    assert_rows_equal(erasure.table.read(), [(1, None, None), (2, 8, "kept")])
    assert_rows_equal(erasure.staging.read_runs("orders", SCHEMA), ERASED_ROWS)
    erasure.run(users_df)
    assert read_part_files(tmp_path) == files_after


def test_interrupted_directory_swap_loses_no_rows(spark, monkeypatch, erasure):
    users_df = create_df(spark, "user long", [(7,)])
    rename = Storage.rename

    def interrupt_before_swap_in(storage, source, destination):
        if "_replacing-" in source:
            raise KeyboardInterrupt
        rename(storage, source, destination)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Storage, "rename", interrupt_before_swap_in)
        erasure.run(users_df)
    restarted = Erasure(
        **{**vars(erasure), "staging": StagingArea(spark, erasure.staging.root)}
    )
    assert len(restarted.run(users_df)) == 2
    assert_rows_equal(restarted.staging.read_runs("orders", SCHEMA), ERASED_ROWS)
