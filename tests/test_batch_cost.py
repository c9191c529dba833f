"""Test that a run's reads and rewrites scale with batch size rather than table or backlog size."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

from pyspark.sql.functions import lit, spark_partition_id

from tests.support import at, create_df, collect_sorted_rows, settings, write_shop
from tidemark import DatabaseTable, session
from tidemark.jobs.upkeep.upserts import upsert_touched_months
from tidemark.operators.salting import find_hot_keys
from tidemark.operators.schema import BIGINT, schema_of
from tidemark.shop import schemas
from tidemark.shop.data import current_shop
from tidemark.shop.order_lines import build_stock_with_costs
from tidemark.shop.tables import ORDER_DETAILS


def orders(spark, order_ids, status=1):
    return create_df(
        spark,
        schemas.ORDERS,
        [{"order_id": order_id, "order_progress_id": status} for order_id in order_ids],
    )


def test_emptied_month_partition_has_no_data_files(spark, tmp_path):
    january_order = {
        "order_id": 1,
        "added": at("2024-01-05"),
        "updated_at": at("2024-01-05"),
    }
    february_order = january_order | {
        "added": at("2024-02-05"),
        "updated_at": at("2024-02-05"),
    }
    data_dir = write_shop(
        tmp_path, prior_orders=[january_order], shop_orders=[february_order]
    )
    upsert_touched_months(spark, data_dir, str(tmp_path / "work"))
    files = Path(tmp_path, "work/warehouse/orders_by_month/data").rglob("part-*")
    assert [file.parents[2].name for file in files] == ["order_month=2024-02-01"]


def test_fact_mapping_ignores_extra_source_columns(spark, small_data):
    shop = current_shop(spark, small_data)
    extra_columns = ["price", "sku", "discount", "added", "collection_id", "cost_price"]

    def read_with_extra_columns(name):
        df = shop.table(name)
        return df.withColumns(
            {
                column: lit(None).cast("int")
                for column in extra_columns
                if column not in df.columns
            }
        )

    fact_df = ORDER_DETAILS.mapping(
        read_with_extra_columns("order_details"),
        **{name: read_with_extra_columns(name) for name in ORDER_DETAILS.lookups},
    )
    assert collect_sorted_rows(fact_df) == collect_sorted_rows(
        ORDER_DETAILS.target_rows(shop)
    )


def test_finds_hot_keys_when_input_size_is_unknown(spark, database):
    table = DatabaseTable(database, "lines", schema_of(id=BIGINT, key=BIGINT), "id")
    table.append(spark.range(900).selectExpr("id", "IF(id % 3 = 0, 7, id) AS key"))
    [hot_keys] = find_hot_keys(table.read(), ["key"], row_id="id")
    assert len(hot_keys.hashes) == 1


def test_cost_join_spreads_hot_sku_across_partitions(spark):
    products_df = create_df(spark, "id long, collection_id long", [(1, 1)])
    options = [(1, 1, "hot")]
    costs_df = spark.range(6400).selectExpr(
        "1L AS collection_id", "'hot' AS sku", "1d AS cost_price"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        stock_df = build_stock_with_costs(
            products_df,
            create_df(spark, "id long, product_id long, sku string", options),
            costs_df,
        )
        partition_sizes = [
            count
            for _, count in stock_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6400
    assert max(partition_sizes) < 6400 / 3
