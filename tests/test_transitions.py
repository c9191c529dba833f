"""Tests for table spec changes, placeholders and sources with time zones, using hand-computed expected rows."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.support import assert_rows_equal, create_df
from tidemark import Database, TableSpec
from tidemark.functions.money import to_cents
from tidemark.operators.schema import BIGINT, TIME, schema_of
from tidemark.shop.tables import ORDERS

EVENTS = TableSpec(
    source="events",
    source_key="id",
    source_changed="changed",
    target="events",
    target_key="id",
    target_changed="changed",
    schema=schema_of(id=BIGINT, changed=TIME),
    zone="Europe/London",
)


def test_to_cents_rounds_half_away_from_zero(spark):
    expected = {
        1.005: 101,
        0.285: 29,
        -1.005: -101,
        2.675: 268,
        1.115: 112,
        1.0049: 100,
        1e15: 10**17,
        None: 0,
    }
    amounts_df = create_df(spark, "amount double", [(amount,) for amount in expected])
    assert_rows_equal(amounts_df.select("amount", to_cents("amount")), expected.items())


@pytest.mark.parametrize("scheme", ["mysql", "mariadb"])
def test_create_table_uses_microsecond_precision_for_timestamps(spark, scheme):
    statement = Database(spark, f"jdbc:{scheme}://unreachable/shop").create_statement(
        "events", EVENTS.schema
    )
    assert statement == "CREATE TABLE `events` (`id` BIGINT, `changed` DATETIME(6))"
