from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import localtimestamp

from tests.support import assert_rows_equal, at, create_df, get_physical_plan, settings
from tidemark.operators import ranks
from tidemark.operators.marks import (
    ChangeFilter,
    HighWaterMark,
    cap_new_rows,
    read_high_water_mark,
)
from tidemark.shop.data import current_shop
from tidemark.shop.tables import ORDERS

SCHEMA = "id bigint, changed timestamp_ntz"
NOON = at("2015-06-01 12:00")
MARK = HighWaterMark(10, NOON)
JUST_AFTER = NOON + timedelta(microseconds=1)
HOUR_BEFORE = NOON - timedelta(hours=1)
SOURCE_ROWS = [
    (0, None),
    (5, JUST_AFTER),
    (6, None),
    (7, HOUR_BEFORE),
    (10, NOON),
    (11, None),
]


@pytest.mark.parametrize(
    ("rows", "mark"),
    [
        (
            [(1, at("2015-03-01")), (9, at("2015-01-01"))],
            HighWaterMark(9, at("2015-03-01")),
        ),
        (
            [(1, None), (9, at("2024-03-10 02:30"))],
            HighWaterMark(9, at("2024-03-10 02:30")),
        ),
        ([(-1, None), (-9, None)], HighWaterMark(-1, None)),
        ([], HighWaterMark()),
    ],
)
def test_read_high_water_mark(spark, rows, mark):
    assert read_high_water_mark(create_df(spark, SCHEMA, rows), "id", "changed") == mark


def test_clock_fallback_applies_only_when_timestamp_is_missing(spark):
    assert MARK.or_clock(spark) == MARK
    fallback = HighWaterMark(1).or_clock(spark).last_updated
    assert abs(
        fallback - spark.range(1).select(localtimestamp()).first()[0]
    ) < timedelta(minutes=5)


@pytest.mark.parametrize(
    ("changes", "taken"),
    [
        (ChangeFilter(MARK, "id", "changed"), {5: "changed", 11: "new"}),
        (
            ChangeFilter(MARK, "id", "changed", inclusive=True),
            {5: "changed", 10: "changed", 11: "new"},
        ),
        (
            ChangeFilter(MARK.rewound(timedelta(hours=1)), "id", "changed"),
            {5: "changed", 10: "changed", 11: "new"},
        ),
        (ChangeFilter(MARK, "id"), {11: "new"}),
        (
            ChangeFilter(HighWaterMark(10), "id", "changed"),
            {5: "changed", 7: "changed", 10: "changed", 11: "new"},
        ),
        (
            ChangeFilter(HighWaterMark(), "id", "changed"),
            {key: "new" for key, _ in SOURCE_ROWS},
        ),
    ],
)
def test_change_filter(spark, changes, taken):
    assert_rows_equal(
        create_df(spark, SCHEMA, SOURCE_ROWS)
        .filter(changes.takes)
        .select("id", changes.reason),
        taken.items(),
    )


def test_high_water_mark_filter_and_projection_are_pushed_down(spark, small_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            ORDERS.target_rows(current_shop(spark, small_data), MARK)
        )
    assert (
        "PushedFilters: [Or(GreaterThan(order_id,10),GreaterThan(updated_at,2015-06-01T12:00))]"
        in plan
    )
    assert "delivery_method" not in plan


@pytest.mark.parametrize("top_k_rows", [100, 0], ids=["top-k", "sorted"])
@pytest.mark.parametrize(
    ("limit", "last_new"), [(1, 11), (2, 12), (3, 12), (4, 20), (50, 20)]
)
def test_cap_keeps_changed_rows_and_never_splits_a_key(
    spark, monkeypatch, top_k_rows, limit, last_new
):
    monkeypatch.setattr(ranks, "TOP_K_ROWS", top_k_rows)
    keys = [3, 4, 10, 20, 12, 11, 12]
    batch_df = create_df(spark, "id bigint", [(key,) for key in keys])
    assert_rows_equal(
        cap_new_rows(batch_df, "id", MARK, limit),
        [(key,) for key in keys if key <= last_new],
    )


def test_cap_is_noop_without_new_rows(spark):
    assert_rows_equal(
        cap_new_rows(create_df(spark, "id bigint", [(3,), (10,)]), "id", MARK, 1),
        [(3,), (10,)],
    )
