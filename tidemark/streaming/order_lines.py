"""Streaming sinks for order lines. Like the order sinks, they may be interrupted between any two writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemark.functions.nulls import zero_if_null
from tidemark.operators.joins import KeySet, bitmap_anti_join
from tidemark.operators.merge import union_all
from tidemark.operators.narrowing import (
    find_covering_spans,
    in_spans,
    is_large,
    might_match,
)
from tidemark.operators.salting import find_hot_keys
from tidemark.operators.schema import (
    BIGINT,
    DOUBLE,
    TIME,
    conform_to_schema,
    extend_schema,
    schema_of,
)
from tidemark.session import ScratchSpace
from tidemark.shop import schemas
from tidemark.shop.order_lines import STOCK_KEY, line_amounts, priced_lines
from tidemark.shop.tables import ORDER_DETAILS
from tidemark.sinks.parquet import ParquetWarehouse
from tidemark.sinks.versions import BatchId
from tidemark.streaming.sinks import read_once, read_candidate_rows, upsert_latest

_LINE_SCHEMA = schema_of(order_detail_id=BIGINT, order_id=BIGINT, price=DOUBLE)
_PRICED_LINE_SCHEMA = extend_schema(
    _LINE_SCHEMA, extract_id=BIGINT, discount=DOUBLE, vat_value=DOUBLE
)
_ORDER_PRICING_SCHEMA = schema_of(
    order_id=BIGINT,
    extract_id=BIGINT,
    updated_at=TIME,
    total_price=DOUBLE,
    discount=DOUBLE,
    vat=DOUBLE,
)


class OrderLineFactSink:
    """Appends each order line's fact rows to `facts`, or the line itself to `unmatched` if it produces none.

    `orders` and the costed `stock` are static DataFrames, pre-filtered before the join to approximately the rows
    that the micro-batch references. No watermark is applied, so late-arriving lines are also loaded.
    Large batches require the session's shared directory.
    """

    def __init__(
        self, warehouse: ParquetWarehouse, orders: DataFrame, stock_df: DataFrame
    ):
        self.orders = orders
        self.stock = stock_df
        self.facts = warehouse.table(
            ORDER_DETAILS.target, ORDER_DETAILS.schema, "order_detail_id"
        )
        self.unmatched = warehouse.table("unmatched_lines", schemas.ORDER_DETAILS)

    def __call__(self, lines: DataFrame, batch_id: BatchId) -> None:
        with read_once(lines) as cached_lines:
            self._load(cached_lines, batch_id)

    def _load(self, lines: DataFrame, batch_id: BatchId) -> None:
        orders = self.orders.filter(
            in_spans("order_id", find_covering_spans(lines, "order_id"))
        )
        orders, stock_df = (
            might_match(df, lines.select(*join_keys)) if is_large(df) else df
            for df, join_keys in ((orders, ["order_id"]), (self.stock, STOCK_KEY))
        )
        self.facts.append(priced_lines(lines, orders, stock_df), batch_id)
        loaded_facts = read_candidate_rows(self.facts, lines, "order_detail_id")
        with ScratchSpace(lines.sparkSession, "unmatched-lines") as scratch:
            self.unmatched.append(
                bitmap_anti_join(lines, loaded_facts, "order_detail_id", scratch),
                batch_id,
            )


class OrderLineStreamJoinSink:
    """Joins a stream of order lines to a stream of order records, regardless of arrival order or delay.

    Rows from both streams are passed in a single batch. A line is buffered in `waiting` until its order record
    arrives. It is then stored in `lines`, with discount and VAT derived from the order's latest record.
    """

    def __init__(self, warehouse: ParquetWarehouse):
        self.terms = warehouse.table("order_terms", _ORDER_PRICING_SCHEMA, "order_id")
        self.waiting = warehouse.table("waiting_lines", _LINE_SCHEMA, "order_id")
        self.lines = warehouse.table("priced_lines", _PRICED_LINE_SCHEMA, "order_id")

    def __call__(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with read_once(
            batch_df.select("order_detail_id", "price", *_ORDER_PRICING_SCHEMA.names)
        ) as cached_df:
            self._load(cached_df, batch_id)

    def _load(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        order_records = conform_to_schema(
            batch_df.filter(col("extract_id").isNotNull()), _ORDER_PRICING_SCHEMA
        )
        new_lines = conform_to_schema(
            batch_df.filter(col("order_detail_id").isNotNull()), _LINE_SCHEMA
        )
        upsert_latest(
            self.terms,
            order_records,
            "order_id",
            schemas.EXTRACT_SORT_COLUMNS,
            batch_id,
        )
        order_keys = KeySet.of(batch_df, "order_id")
        order_pricing = read_candidate_rows(
            self.terms, batch_df, "order_id", keys=order_keys
        )

        # Recompute all lines of each affected order, so reads of both tables are limited to the batch's key ranges.
        existing_lines = union_all(
            conform_to_schema(table.read(), _LINE_SCHEMA)
            for table in (self.waiting, self.lines)
        )
        amount_columns = {**line_amounts(), "price": zero_if_null("price")}
        with read_once(order_keys.matching(existing_lines)) as lines_to_reprice:
            affected_lines = new_lines.unionByName(lines_to_reprice)
            [hot_order_keys] = find_hot_keys(
                affected_lines, ["order_id"], row_id="order_detail_id"
            )
            priced_df = (
                hot_order_keys.join(affected_lines, order_pricing)
                .dropDuplicates(["order_detail_id"])
                .withColumns(amount_columns)
            )
            self.lines.upsert(priced_df, "order_id", batch_id)

        self.waiting.delete(order_records, "order_id")
        self.waiting.append(
            hot_order_keys.join(new_lines, order_pricing, "left_anti"), batch_id
        )
