from __future__ import annotations

import random
from dataclasses import replace
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error
from pyspark.sql.types import ArrayType

from tests.items import ITEMS, ItemsSource, day
from tests.support import assert_rows_equal, collect_sorted_rows, write_shop
from tidemark import (
    Lookup,
    ParquetTable,
    ParquetWarehouse,
    SpecError,
    StagingArea,
    Sync,
    SyncOptions,
    schema_of,
)
from tidemark.jobs.upkeep.repairs import (
    propagate_user_deletes,
    refresh_lines_of_changed_orders,
)
from tidemark.operators.schema import BIGINT, TEXT, TIME
from tidemark.shop import schemas
from tidemark.shop.data import current_shop, prior_shop
from tidemark.shop.tables import ORDER_DETAILS


@pytest.fixture
def sync(spark, tmp_path) -> Sync:
    source = ItemsSource(
        spark, [(0, "zero", None), (1, "one", day(1)), (5, "five", day(5))]
    )
    return Sync(
        source,
        ParquetWarehouse(spark, f"{tmp_path}/warehouse"),
        StagingArea(spark, f"{tmp_path}/staging"),
    )


def test_incremental_runs_load_only_new_or_changed_rows(sync, tmp_path):
    [first] = sync.run(ITEMS)
    sync.source.rows = [
        (0, "zero", None),
        (1, "uno", day(6)),
        (5, "five", day(5)),
        (6, "six", None),
    ]
    assert_rows_equal(sync.pending(ITEMS), [(1, "uno", day(6)), (6, "six", None)])
    [second], [third] = sync.run(ITEMS), sync.run(ITEMS)

    assert [(run.batch_rows, run.replaced_rows) for run in (first, second, third)] == [
        (3, 0),
        (2, 1),
        (0, 0),
    ]
    assert_rows_equal(sync.target(ITEMS).read(), sync.source.rows)
    assert sync.target(ITEMS).version().number == 2
    assert sync.staging.finished_runs("items") == [
        first.run_id,
        second.run_id,
        third.run_id,
    ]


def test_replaying_staged_runs_rebuilds_target(spark, sync, tmp_path):
    sync.run(ITEMS)
    sync.source.rows = [(1, "uno", day(6))]
    sync.run(ITEMS)
    rebuild_sync = replace(
        sync, warehouse=ParquetWarehouse(spark, f"{tmp_path}/rebuilt")
    )
    for run_id in sync.staging.finished_runs("items"):
        rebuild_sync.load(ITEMS, run_id)
    assert_rows_equal(
        rebuild_sync.target(ITEMS).read(),
        collect_sorted_rows(sync.target(ITEMS).read()),
    )


@pytest.mark.parametrize(
    ("options", "caught"),
    [
        (SyncOptions(), []),
        (SyncOptions(inclusive=True), [5]),
        (SyncOptions(lookback=timedelta(days=2)), [5]),
        (SyncOptions(lookback=timedelta(days=2), inclusive=True), [1, 5]),
    ],
)
def test_lookback_catches_late_commits(sync, options, caught):
    sync.run(ITEMS)
    sync.source.rows = [(1, "late", day(3)), (5, "late", day(5))]
    assert_rows_equal(
        replace(sync, options=options).pending(ITEMS).select("id"),
        [(key,) for key in caught],
    )


@pytest.mark.parametrize("lookback", [timedelta(0), timedelta(days=30)])
def test_capped_runs_converge_to_uncapped_result(sync, lookback):
    sync.run(ITEMS)
    # The first new row has the latest timestamp, so the first run advances the high-water mark past all other changes.
    sync.source.rows = [(0, "a", day(6)), (1, "b", day(7)), (5, "c", day(8))]
    sync.source.rows += [(6, "d", day(20)), (7, "e", day(9)), (8, "f", None)]
    runs = replace(sync, options=SyncOptions(max_new_rows=2, lookback=lookback)).drain(
        ITEMS
    )
    assert runs[0].batch_rows == 5
    assert_rows_equal(sync.target(ITEMS).read(), sync.source.rows)


def test_target_converges_to_source_after_random_writes_and_capped_runs(sync):
    rng = random.Random(1)
    day_counter = count(10)
    rows_by_id = {row[0]: row for row in sync.source.rows}
    for _ in range(4):
        new_keys = [max(rows_by_id) + offset for offset in (1, 3, 4)]
        for key in rng.sample([*new_keys, *rng.sample(sorted(rows_by_id), 2)], 5):
            rows_by_id[key] = (key, f"v{rng.random()}", day(next(day_counter)))
        sync.source.rows = list(rows_by_id.values())
        replace(sync, options=SyncOptions(max_new_rows=rng.randint(1, 3))).run(ITEMS)
    sync.run(ITEMS)
    assert_rows_equal(sync.target(ITEMS).read(), rows_by_id.values())


def test_empty_source_still_creates_target(spark, sync):
    sync.source.rows = []
    sync.run(ITEMS)
    assert_rows_equal(ParquetTable.open(spark, sync.target(ITEMS).path).read(), [])


def test_run_stops_at_first_failing_table(sync):
    failing_spec = replace(
        ITEMS,
        target="failing",
        mapping=lambda df: df.withColumn("name", raise_error("broken")),
    )
    last_spec = replace(ITEMS, target="last")
    with pytest.raises(SparkRuntimeException):
        sync.run(ITEMS, failing_spec, last_spec)
    assert [
        sync.target(spec).read().count() for spec in (ITEMS, failing_spec, last_spec)
    ] == [3, 0, 0]


@pytest.mark.parametrize(
    "change",
    [
        {"source_key": "missing"},
        {"source_key": "name"},
        {"source_changed": "missing"},
        {"mapping": lambda df: df.drop("name")},
        {"mapping": lambda df: df.select("nonsense")},
        {"target": "items"},
        {
            "lookups": {"other": Lookup("missing", "items", "id")},
            "mapping": lambda df, other: df,
        },
    ],
)
def test_nothing_is_written_if_any_spec_fails_validation(sync, tmp_path, change):
    with pytest.raises(SpecError):
        sync.run(ITEMS, replace(ITEMS, **{"target": "other", **change}))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "change",
    [
        {"target_key": "missing"},
        {"target_changed": "missing"},
        {"target_changed": "name"},
        {"target_changed": None},
        {"lookups": {"other": Lookup("id", "unknown", "id")}},
        {"lookups": {"other": Lookup("id", "items", "id", columns=("name",))}},
        {"schema": schema_of(id=BIGINT, changed=TIME, tags=ArrayType(TEXT))},
    ],
)
def test_inconsistent_spec_is_rejected(change):
    with pytest.raises(SpecError):
        replace(ITEMS, **change)


@pytest.mark.parametrize(
    "options",
    [
        {"max_new_rows": 0},
        {"lookback": timedelta(-1)},
        {"append": True, "inclusive": True},
    ],
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError):
        SyncOptions(**options)


def test_lookup_joins_drop_unmatched_lines_and_fan_out_on_duplicate_keys(
    spark, tmp_path
):
    lines = {
        "matches": (1, 1, 1, 1, 10.0),
        "no order": (2, 9, 1, 1, 10.0),
        "no product": (3, 1, 9, 1, 10.0),
        "option of another product": (4, 1, 1, 2, 10.0),
        "code of another collection": (5, 1, 1, 3, 10.0),
        "product without collection": (6, 1, 2, 2, 10.0),
        "two cost rows": (7, 1, 1, 4, None),
    }
    folder = write_shop(
        tmp_path,
        shop_order_details=lines.values(),
        shop_orders=[
            {
                "order_id": 1,
                "total_price": 40.0,
                "discount": 8.0,
                "vat": 25.0,
                "added": day(0),
            }
        ],
        shop_products=[(1, 0), (2, None)],
        shop_product_options=[(1, 1, "A"), (2, 2, "A"), (3, 1, "B"), (4, 1, "C")],
        shop_product_collection=[
            (0, "A", 3.0),
            (1, "B", 3.0),
            (0, "C", None),
            (0, "C", 4.0),
        ],
    )
    assert_rows_equal(
        ORDER_DETAILS.target_rows(current_shop(spark, folder)),
        [
            (1, 1, "A", 0, 3.0, 10.0, 2.0, 2.0, day(0), None),
            (7, 1, "C", 0, 0.0, 0.0, 0.0, 0.0, day(0), None),
            (7, 1, "C", 0, 4.0, 0.0, 0.0, 0.0, day(0), None),
        ],
    )


def test_refresh_recomputes_fact_rows_from_current_orders(spark, small_data, tmp_path):
    assert (
        refresh_lines_of_changed_orders(spark, small_data, f"{tmp_path}/work").count()
        > 0
    )
    prior_df, current_df = (
        ORDER_DETAILS.target_rows(shop(spark, small_data))
        for shop in (prior_shop, current_shop)
    )
    deleted_order_lines_df = prior_df.join(current_df, "order_detail_id", "left_anti")
    expected_df = current_df.join(prior_df, "order_detail_id", "left_semi").union(
        deleted_order_lines_df
    )
    assert_rows_equal(
        ParquetTable.open(spark, f"{tmp_path}/work/warehouse/order_details").read(),
        collect_sorted_rows(expected_df),
    )


def test_job_rejects_existing_working_directory(spark, small_data, tmp_path):
    with pytest.raises(FileExistsError):
        propagate_user_deletes(spark, small_data, str(tmp_path))
