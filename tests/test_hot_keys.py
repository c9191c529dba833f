"""Test jobs on skewed data where one order, product, user and checkout code each account for a third of the rows.

Adaptive query execution (AQE) thresholds are scaled down to the test data and automatic broadcast
joins are disabled, so the query plans match those of a large dataset.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import (
    SHOP_FILE_SCHEMAS,
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
)
from tidemark.jobs import discover_jobs, get_expected_sql
from tidemark.operators import joins, salting, sequences
from tidemark.operators.baskets import find_frequent_pairs
from tidemark.operators.joins import anti_join
from tidemark.shop.data import current_shop
from tidemark.shop.tables import ORDER_DETAILS

SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}

_ORDER_EXPRESSIONS = {
    "order_id": "id",
    "user_id": "IF(id % 3 = 0, 7, id % 2000)",
    "vendortxcode": "IF(id % 3 = 1, 'PP-same', concat('AM-', id DIV 4))",
    "total_price": "id % 97",
    "discount": "id % 5",
    "vat": "20",
    "order_progress_id": "hash(id) % 3",
    "added": "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 HOUR * id",
    "updated_at": "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 MINUTE * (hash(id) % 5000)",
}
TABLES = {
    "shop_users": (
        2_000,
        {"user_id": "id", "gender": "'f'", "created": "TIMESTAMP_NTZ '2023-01-01'"},
    ),
    "shop_orders": (9_000, _ORDER_EXPRESSIONS),
    "shop_order_details": (
        30_000,
        {
            "order_detail_id": "id",
            "order_id": "IF(id % 3 = 0, 1, id % 9001)",
            "product_id": "IF(id % 3 = 1, 11, id % 3001)",
            "option_id": "1",
            "price": "id % 89",
        },
    ),
    "shop_products": (3_000, {"id": "id", "collection_id": "id % 20"}),
    "shop_product_options": (
        3_000,
        {"id": "1", "product_id": "id", "sku": "concat('sku-', id)"},
    ),
    "shop_product_collection": (
        3_000,
        {"collection_id": "id % 20", "sku": "concat('sku-', id)", "cost_price": "1"},
    ),
    "order_extracts": (
        15_000,
        {
            **_ORDER_EXPRESSIONS,
            "extract_id": "id",
            "order_id": "IF(id % 3 = 0, 1, id % 2999)",
            "run_id": "greatest(id % 50, 40)",
        }
        | {"extracted_at": "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 5 MINUTE * id"},
    ),
}


@pytest.fixture(scope="module")
def hot_shop(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("hot")
    for name, schema in SHOP_FILE_SCHEMAS.items():
        row_count, expressions = TABLES.get(name, (0, {}))
        columns = [
            expr(expressions.get(c.name, "NULL")).cast(c.dataType).alias(c.name)
            for c in schema
        ]
        spark.range(0, row_count, 1, 8).select(*columns).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(autouse=True)
def at_scale(spark, monkeypatch):
    monkeypatch.setattr(sequences, "LONG_GROUP_ROWS", 500)
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 10)
    with settings(spark, SKEW_JOIN_CONF):
        yield


def get_skew_join_keys(df) -> set[str]:
    """Return the first join key of each join where AQE split a skewed partition."""
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_physical_plan(df)))


def get_salted_join_keys(df) -> set[str]:
    return set(re.findall(r"Join\S* \[(\w+)#[^]]*_salt#", get_physical_plan(df)))


@pytest.mark.parametrize(
    ("name", "hot_keys"),
    [
        ("order_details_float_money", {"order_id", "product_id"}),
        ("collection_margin", {"order_id", "product_id"}),
        ("lookup_loss_and_fanout", {"order_id", "product_id"}),
        ("repeated_checkouts", {"checkout_id"}),
        ("extract_run_statistics", {"order_id"}),
    ],
)
@pytest.mark.parametrize("salted", [True, False])
def test_hot_key_joins_use_salting_or_aqe_skew_join(
    spark, hot_shop, monkeypatch, name, hot_keys, salted
):
    if not salted:
        monkeypatch.setattr(salting, "HOT_SHARE", 1)
    job = discover_jobs()[name]
    result_df = job(spark, hot_shop)
    assert_tables_equal(result_df, run_sql(get_expected_sql(job), hot_shop))
    assert (
        get_salted_join_keys(result_df) if salted else get_skew_join_keys(result_df)
    ) >= hot_keys


def test_salting_balances_partitions_without_aqe(spark, hot_shop):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        facts_df = ORDER_DETAILS.target_rows(current_shop(spark, hot_shop))
        partition_sizes = [
            row["count"]
            for row in facts_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.08 * sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tmp_path, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN -1 ELSE id END AS key"
    )
    spark.range(1_000).selectExpr("id", key_expr).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    lookup_df = create_df(
        spark,
        "key int, value string",
        [(7, "a"), (7, "b"), (None, "n"), (11, "c"), (12, "d")],
    )
    [hot_keys] = salting.find_hot_keys(df, ["key"], row_id="id")
    assert len(hot_keys.hashes) == 3
    assert_rows_equal(
        hot_keys.join(df, lookup_df, how),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )


def test_item_in_every_basket_is_salted(spark):
    basket_items_df = spark.range(3_000).selectExpr(
        "id AS basket", "explode(array(1001, id % 1000 * 2)) AS item"
    )
    pairs_df = find_frequent_pairs(basket_items_df, 3)
    lower_id_pairs = [(item, 1_001, 3, 3, 3_000, 1.0) for item in range(0, 1_001, 2)]
    assert_rows_equal(
        pairs_df,
        lower_id_pairs
        + [(1_001, item, 3, 3_000, 3, 1.0) for item in range(1_002, 2_000, 2)],
    )
    assert get_salted_join_keys(pairs_df) == {"item_a", "item_b"}


def test_anti_join_uses_aqe_skew_join_despite_key_deduplication(spark, hot_shop):
    lines_df = spark.read.parquet(f"{hot_shop}/shop_order_details.parquet")
    unmatched_df = anti_join(lines_df, lines_df.filter("order_id > 1"), "order_id")
    assert unmatched_df.toArrow().num_rows == lines_df.filter("order_id <= 1").count()
    assert get_skew_join_keys(unmatched_df) == {"order_id"}


@pytest.mark.parametrize(
    "name",
    [
        "order_version_history",
        "order_status_transitions",
        "keyed_upsert",
        "stream_lines_await_orders",
    ],
)
def test_large_group_and_large_batch_code_paths_match_sql(spark, hot_shop, name):
    job = discover_jobs()[name]
    assert_tables_equal(job(spark, hot_shop), run_sql(get_expected_sql(job), hot_shop))


def test_rank_limit_is_applied_before_shuffle(spark, hot_shop):
    plan = get_physical_plan(
        discover_jobs()["top_skus_per_collection"](spark, hot_shop)
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
