"""Helpers for declaring schemas and conforming DataFrames to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return `schema` with `columns` appended."""
    return StructType(schema.fields + schema_of(**columns).fields)


def quoted(name: str) -> str:
    """Quote a column name so that Spark resolves it even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    return expr(quoted(name))


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map column names to type strings, for comparing schemas regardless of column order."""
    return {field.name: field.dataType.simpleString() for field in schema}


def get_columns_of_type(schema: StructType, type_class: type[DataType]) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, type_class)]


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by their literal names, in the order given."""
    return df if df.columns == list(names) else df.selectExpr(*map(quoted, names))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of `df` to match `schema`.

    A missing column raises `ValueError` instead of being filled with nulls.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in actual_types]
    if missing:
        raise ValueError(f"the rows lack the declared columns {missing}")
    df = select_columns(df, schema.names)
    casts = {
        f.name: named(f.name).cast(f.dataType)
        for f in schema
        if f.dataType != actual_types[f.name]
    }
    return df.withColumns(casts) if casts else df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
