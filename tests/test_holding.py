"""Test that rows violating table constraints are quarantined and retried without data loss."""

from __future__ import annotations

from dataclasses import replace
from itertools import count

import pytest

from tests.items import ITEMS, ItemsSource, day
from tests.support import assert_rows_equal
from tidemark import ParquetTable, SpecError, Sync, SyncOptions
from tidemark.jobs.workspace import Workspace
from tidemark.plans.limits import max_bytes, required, range_constraint

CONSTRAINED_ITEMS = replace(
    ITEMS,
    limits=(max_bytes("name", 4), required("name"), range_constraint("id", 0, 99)),
)
INITIAL_ROWS = [
    (1, "ééé", day(1)),
    (2, None, day(2)),
    (3, "gone!", day(3)),
    (4, "éé", day(4)),
    (5, "", day(5)),
]
INITIAL_ROWS += [(100, "both!", day(50))]

# Row 1 is corrected without a new update timestamp, row 3 is deleted, and the already loaded row 4 becomes too long.
UPDATED_ROWS = [
    (1, "one", day(1)),
    (2, "still", day(2)),
    (4, "too long", day(6)),
    INITIAL_ROWS[4],
    (6, "six", day(7)),
]
UPDATED_ROWS += [(100, "id", day(50))]
LOADED_ROWS = [
    (1, "one", day(1)),
    (4, "éé", day(4)),
    (5, "", day(5)),
    (6, "six", day(7)),
]
QUARANTINED_ROWS = [
    (2, "still", "too_long"),
    (4, "too long", "too_long"),
    (100, "id", "out_of_range"),
]


@pytest.fixture
def sync(spark) -> Sync:
    return Workspace(spark).sync(ItemsSource(spark, INITIAL_ROWS))


@pytest.mark.parametrize("writes", [1, 2])
def test_interruption_after_any_write_loses_no_rows(sync, monkeypatch, writes):
    sync.run(CONSTRAINED_ITEMS)
    sync.source.rows, publish, write_counter = (
        UPDATED_ROWS,
        ParquetTable.publish,
        count(1),
    )

    def publish_and_interrupt(table, version):
        publish(table, version)
        if next(write_counter) == writes:
            raise KeyboardInterrupt

    monkeypatch.setattr(ParquetTable, "publish", publish_and_interrupt)
    with pytest.raises(KeyboardInterrupt):
        sync.run(CONSTRAINED_ITEMS)
    sync.run(CONSTRAINED_ITEMS)
    assert_rows_equal(sync.target(CONSTRAINED_ITEMS).read(), LOADED_ROWS)
    assert_rows_equal(
        sync.held(CONSTRAINED_ITEMS).read().select("id", "name", "held_reason"),
        QUARANTINED_ROWS,
    )


def test_consecutive_rejected_rows_do_not_stall_row_limited_runs(sync):
    sync.source.rows = [(key, "ok" if key == 5 else None, None) for key in range(1, 6)]
    runs = replace(sync, options=SyncOptions(max_new_rows=2)).drain(CONSTRAINED_ITEMS)
    assert [(run.batch_rows, run.held_rows) for run in runs] == [
        (0, 2),
        (0, 4),
        (1, 4),
        (0, 4),
    ]


def test_constraints_reject_unknown_columns_and_append_mode(sync):
    with pytest.raises(SpecError, match="unknown columns"):
        replace(ITEMS, limits=(required("missing"),))
    with pytest.raises(SpecError, match="twice"):
        replace(sync, options=SyncOptions(append=True)).run(CONSTRAINED_ITEMS)
