"""An in-memory test source with one small table, and its TableSpec."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tests.support import at, create_df
from tidemark import TableSpec, schema_of
from tidemark.operators.schema import BIGINT, TEXT, TIME
from tidemark.sources.base import Source

ITEMS = TableSpec(
    source="items",
    source_key="id",
    source_changed="changed",
    target="items",
    target_key="id",
    target_changed="changed",
    schema=schema_of(id=BIGINT, name=TEXT, changed=TIME),
)


def day(offset: int):
    return at("2024-01-01") + timedelta(days=offset)


@dataclass
class ItemsSource(Source):
    """A single-table source whose rows can be modified by tests."""

    spark: SparkSession
    rows: list[tuple]

    def table(self, name: str) -> DataFrame:
        return create_df(self.spark, ITEMS.schema, self.rows).coalesce(1)

    def extract(self, name: str, changes) -> DataFrame:
        return self.table(name).filter(changes.takes)
