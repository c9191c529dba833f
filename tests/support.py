"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark import Database
from tidemark.shop import schemas

TIME_ZONE = "America/New_York"

SHOP_FILE_SCHEMAS = {
    **{f"shop_{table}": schema for table, schema in schemas.SOURCE_SCHEMAS.items()},
    **{
        f"prior_{table}": schemas.SOURCE_SCHEMAS[table]
        for table in ("users", "orders", "collections")
    },
    "order_extracts": schemas.ORDER_EXTRACTS,
    "staged_orders": schemas.STAGED_RECORDS,
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_arrow_table(
    schema: StructType, rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_shop(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write the shop tables to `data_dir` as Parquet and return its path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(SHOP_FILE_SCHEMAS)
    for name, schema in SHOP_FILE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SHOP_FILE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, using floating-point columns only as tiebreakers."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*[column.to_pylist() for column in table.columns]), table.schema
    )


def sort_rows(rows: Iterable[Sequence], schema: pa.Schema | None = None) -> list[tuple]:
    float_indices = [
        index
        for index, column in enumerate(schema or [])
        if pa.types.is_floating(column.type)
    ]

    def sort_key(row: Sequence) -> list:
        exact_values = [
            value for index, value in enumerate(row) if index not in float_indices
        ]
        return [
            (value is not None, value)
            for value in (*exact_values, *(row[index] for index in float_indices))
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` contains exactly the expected rows, ignoring order."""
    assert sort_rows(collect_sorted_rows(df)) == sort_rows(expected)


def assert_tables_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Doubles use a tolerance to allow for summation order."""
    actual = df.toArrow()
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the last executed physical plan of `df`, or its initial plan if it has not run yet."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_table_names(database: Database) -> list[str]:
    return [
        row[0]
        for row in database.query(
            "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        ).collect()
    ]


def get_input_files(df: DataFrame) -> set[Path]:
    """Return the paths of the files that contribute rows to `df`."""
    return {
        Path(unquote(urlparse(url).path))
        for (url,) in df.select(input_file_name()).distinct().collect()
    }


def corrupt_parquet_data(file: Path) -> None:
    """Overwrite a Parquet file's data, leaving its footer intact, so that reading any row fails."""
    content = file.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    file.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def sum_plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    """Execute `df` and sum `metric` over the plan nodes whose description contains `node_name`."""

    def walk_plan(node: Any) -> Iterator[Any]:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    matching_nodes = [
        node
        for node in walk_plan(df._jdf.queryExecution().executedPlan())
        if node_name in node.simpleString(99)
    ]
    return sum(
        node.metrics().apply(metric).value()
        for node in matching_nodes
        if node.metrics().contains(metric)
    )


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-8)
    return one == other
