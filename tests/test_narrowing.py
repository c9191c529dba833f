"""The number of lookup rows read, shuffled and joined scales with the batch size, not the lookup table size."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr

from tests.support import (
    SHOP_FILE_SCHEMAS,
    assert_rows_equal,
    create_df,
    sum_plan_metric,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from tidemark import HighWaterMark, ParquetWarehouse
from tidemark.operators import narrowing
from tidemark.operators.narrowing import MAX_SPANS, find_covering_spans, might_match
from tidemark.plans.extracts import write_extract
from tidemark.shop.data import current_shop
from tidemark.shop.order_lines import priced_lines, read_stock
from tidemark.shop.tables import ORDER_DETAILS
from tidemark.sinks.versions import BatchId
from tidemark.streaming import order_lines
from tidemark.streaming.runner import run_available_now, read_parquet_stream

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# The last 100 order lines reference 50 recent orders, one very old order, and 100 products spread across the catalogue.
LINES, MARK = 80_000, HighWaterMark(79_899)
TABLES = {
    "shop_order_details": (
        LINES,
        {
            "order_detail_id": "id",
            "order_id": "IF(id = 79950, 3, id DIV 2)",
            "product_id": "id * 7919 % 20000",
            "option_id": "id % 2",
            "price": "id % 89",
        },
    ),
    "shop_orders": (
        40_000,
        {"order_id": "id", "total_price": "id % 97", "discount": "id % 5", "vat": "20"},
    ),
    "shop_products": (20_000, {"id": "id", "collection_id": "id % 7"}),
    "shop_product_options": (
        40_000,
        {"id": "id % 2", "product_id": "id DIV 2", "sku": "concat('sku-', id)"},
    ),
    "shop_product_collection": (
        40_000,
        {"collection_id": "id DIV 2 % 7", "sku": "concat('sku-', id)"},
    ),
}
REFERENCED_ROW_COUNTS = {
    "orders": 51,
    "products": 100,
    "product_options": 100,
    "product_collection": 100,
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("large")
    for name, (num_rows, column_exprs) in TABLES.items():
        columns = [
            expr(column_exprs.get(c.name, "NULL")).cast(c.dataType).alias(c.name)
            for c in SHOP_FILE_SCHEMAS[name]
        ]
        num_files = 20 if name == "shop_orders" else 2
        spark.range(0, num_rows, 1, num_files).select(*columns).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return current_shop(spark, str(folder))


@pytest.fixture(scope="module")
def new_lines(shop):
    return shop.extract("order_details", ORDER_DETAILS.change_filter(MARK))


@pytest.fixture(scope="module")
def new_facts(shop) -> list[tuple]:
    facts = collect_sorted_rows(
        ORDER_DETAILS.target_rows(shop).filter(col("order_detail_id") > MARK.last_id)
    )
    assert len(facts) == 100
    return facts


@pytest.mark.parametrize(
    ("keys", "spans"),
    [
        ([None], []),
        ([0, 5, None, 900], [(0, 900)]),
        (
            [-1, *range(10**9, 10**9 + 50), 2**62],
            [(-1, -1), (10**9, 10**9 + 49), (2**62, 2**62)],
        ),
        (
            [10**15 - 10**9, *range(10**15, 10**15 + 50)],
            [(10**15 - 10**9,) * 2, (10**15, 10**15 + 49)],
        ),
        (
            [-(2**63) + (1 << bits) for bits in (0, 14, 32, 50)],
            [(-(2**63) + (1 << b),) * 2 for b in (0, 14, 32, 50)],
        ),
        ([-(2**63), 2**63 - 1], [(-(2**63), -(2**63)), (2**63 - 1, 2**63 - 1)]),
    ],
)
def test_outlier_keys_get_separate_spans(spark, keys, spans):
    assert (
        find_covering_spans(
            create_df(spark, "`a.key` bigint", [(key,) for key in keys]), "a.key"
        )
        == spans
    )


def test_spans_cover_all_keys_within_max_spans(spark):
    keys_df = spark.range(5_000).select(
        expr("shiftright(xxhash64(id), int(id % 60))").alias("key")
    )
    spans = find_covering_spans(keys_df, "key")
    assert len(spans) == MAX_SPANS and sorted(sum(spans, ())) == list(sum(spans, ()))
    assert keys_df.filter(narrowing.in_spans("key", spans)).count() == 5_000


@pytest.mark.parametrize(
    ("word_bits", "most_others"),
    [(narrowing.BLOOM_WORD_BITS, 1), (8, 500), (1, 49_000)],
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, word_bits, most_others
):
    monkeypatch.setattr(narrowing, "BLOOM_WORD_BITS", word_bits)
    df = spark.range(50_000).selectExpr("id", "concat('code', id % 3) AS code")
    keys_df = df.filter("id % 50 = 0").selectExpr("code", "int(id) AS id")
    candidate_ids = [
        row.id for row in might_match(df, keys_df.union(keys_df)).collect()
    ]
    assert sorted(key for key in candidate_ids if key % 50 == 0) == list(
        range(0, 50_000, 50)
    )
    assert len(candidate_ids) <= 1_000 + most_others


def test_key_spans_are_pushed_down_to_orders_scan(shop, new_facts):
    facts_df = ORDER_DETAILS.target_rows(shop, MARK)
    with settings(facts_df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            "And(GreaterThanOrEqual(order_id,39950),LessThanOrEqual(order_id,39999))"
            in get_physical_plan(facts_df)
        )
        assert (
            sum_plan_metric(facts_df, "shop_orders.parquet", "numOutputRows") == 4_000
        )
    assert_rows_equal(facts_df, new_facts)


def test_batch_joins_and_shuffles_only_referenced_lookup_rows(spark, shop, new_facts):
    lookup_counts = {}

    def mapping_spy(lines, **lookups):
        lookup_counts.update({name: df.count() for name, df in lookups.items()})
        return ORDER_DETAILS.mapping(lines, **lookups)

    with settings(spark, NO_BROADCAST_CONF):
        facts_df = replace(ORDER_DETAILS, mapping=mapping_spy).target_rows(shop, MARK)
        assert (
            0 < sum_plan_metric(facts_df, "Exchange", "shuffleRecordsWritten") < 1_000
        )
    assert lookup_counts == REFERENCED_ROW_COUNTS
    assert_rows_equal(facts_df, new_facts)


def test_micro_batch_joins_only_referenced_lookup_rows(
    spark, shop, new_lines, new_facts, tmp_path, monkeypatch
):
    lookup_counts = []

    def priced_lines_spy(lines, orders, stock):
        lookup_counts.extend([orders.count(), stock.count()])
        return priced_lines(lines, orders, stock)

    monkeypatch.setattr(order_lines, "priced_lines", priced_lines_spy)
    sink = order_lines.OrderLineFactSink(
        ParquetWarehouse(spark, str(tmp_path)), shop.table("orders"), read_stock(shop)
    )
    with settings(spark, NO_BROADCAST_CONF):
        sink(new_lines, BatchId("stream", 0))
    assert lookup_counts == [51, 100]
    assert_rows_equal(sink.facts.read(), new_facts)


def test_micro_batch_extract_reproduces_fact_rows(
    spark, shop, new_lines, new_facts, tmp_path
):
    extracts = []

    def sink(lines_df, batch_id):
        extracts.append(
            write_extract(
                ORDER_DETAILS, shop, lines_df, f"{tmp_path}/extracts/{batch_id.number}"
            )
        )

    new_lines.write.parquet(f"{tmp_path}/landing/1")
    run_available_now(
        read_parquet_stream(spark, f"{tmp_path}/landing", new_lines.schema),
        sink,
        f"{tmp_path}/checkpoint",
    )
    [extract] = extracts
    assert {
        name: extract.table(name).count() for name in REFERENCED_ROW_COUNTS
    } == REFERENCED_ROW_COUNTS
    assert all(
        extract.table(name).columns == shop.table(name).columns
        for name in REFERENCED_ROW_COUNTS
    )
    assert_rows_equal(ORDER_DETAILS.target_rows(extract), new_facts)


@pytest.mark.parametrize(
    "key",
    ["id + 1000000000000", "shiftleft(id + 400000000000, 22)"],
    ids=["prefixed", "timed"],
)
def test_outlier_key_among_large_ids_does_not_cause_full_scan(spark, tmp_path, key):
    spark.range(0, 40_000, 1, 20).selectExpr(f"{key} AS id").write.parquet(
        f"{tmp_path}/orders"
    )
    batch_df = (
        spark.range(40_000).filter("id = 3 OR id >= 39950").selectExpr(f"{key} AS id")
    )
    pruned_df = spark.read.parquet(f"{tmp_path}/orders").filter(
        narrowing.in_spans("id", find_covering_spans(batch_df, "id"))
    )
    assert_rows_equal(pruned_df, collect_sorted_rows(batch_df))
    assert sum_plan_metric(pruned_df.select("id"), "Scan", "numOutputRows") == 4_000
