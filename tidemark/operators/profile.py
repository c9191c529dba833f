"""Data quality profiling for a table before it is loaded."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    octet_length,
    signum,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from tidemark.functions.nulls import sum_or_zero
from tidemark.operators.schema import named, get_columns_of_type


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact row, null and distinct counts.

    Numeric columns also get `zero_count` and `negative_count`, and string columns get `empty_count` and
    `max_bytes`. The table is scanned once and its values are pre-aggregated before the shuffle.
    """
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    slots = {data_type: f"slot_{i}" for i, data_type in enumerate(data_types)}
    value_counts_df = _count_values(df, slots)

    numeric_cols = [
        col(slot)
        for data_type, slot in slots.items()
        if isinstance(data_type, NumericType)
    ]
    sign = coalesce(*map(signum, numeric_cols), lit(None).cast("double"))
    string_col = (
        col(slots[StringType()]) if StringType() in slots else lit(None).cast("string")
    )
    is_null = reduce(and_, (col(slot).isNull() for slot in slots.values()))

    def count_where(condition: Column, type_class: type[DataType] = DataType) -> Column:
        matches_type = col("column_name").isin(
            get_columns_of_type(df.schema, type_class)
        )
        return when(matches_type, sum_or_zero(when(condition, col("count"))))

    return value_counts_df.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        count_where(is_null).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        count_where(sign == 0, NumericType).alias("zero_count"),
        count_where(sign < 0, NumericType).alias("negative_count"),
        count_where(string_col == "", StringType).alias("empty_count"),
        F.max(octet_length(string_col)).cast("bigint").alias("max_bytes"),
    )


def _count_values(df: DataFrame, slots: Mapping[DataType, str]) -> DataFrame:
    """Unpivot `df` and count the occurrences of each value per `column_name`.

    `slots` maps each data type to its own value column, so all columns are aggregated together without type conversion.
    """

    def to_struct(field: StructField, value: Column) -> Column:
        slot_cols = [
            (value if dtype == field.dataType else lit(None))
            .cast(dtype)
            .alias(slots[dtype])
            for dtype in slots
        ]
        return struct(lit(field.name).alias("column_name"), *slot_cols)

    value_structs = array(*[to_struct(field, named(field.name)) for field in df.schema])
    counts_df = (
        df.select(inline(value_structs)).groupBy("column_name", *slots.values()).count()
    )
    # A null placeholder with a count of zero keeps each column in the result when the table is empty.
    placeholders = array(*[to_struct(field, lit(None)) for field in df.schema])
    return counts_df.unionByName(
        df.sparkSession.range(1).select(inline(placeholders), lit(0).alias("count"))
    )


def check_referential_integrity(
    child_df: DataFrame, parent_df: DataFrame, key_mapping: Mapping[str, str]
) -> DataFrame:
    """Return one row of referential integrity metrics. `key_mapping` maps child columns to parent columns.

    `null_rows` counts rows with a null in the foreign key, `orphan_rows` counts the remaining rows with no parent, and
    `orphan_keys` counts the orphans' distinct keys.
    """
    foreign_keys = list(key_mapping)
    parent_keys_df = parent_df.select(
        *[
            named(parent_key).alias(child_key)
            for child_key, parent_key in key_mapping.items()
        ]
    )
    joined_df = (
        child_df.groupBy(*foreign_keys)
        .count()
        .join(
            parent_keys_df.distinct().withColumn("found", lit(True)),
            foreign_keys,
            "left",
        )
    )
    has_null = reduce(or_, (named(key).isNull() for key in foreign_keys))
    is_orphan = ~has_null & col("found").isNull()
    return joined_df.agg(
        sum_or_zero("count").alias("child_rows"),
        sum_or_zero(when(has_null, col("count"))).alias("null_rows"),
        sum_or_zero(when(is_orphan, col("count"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
