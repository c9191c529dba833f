"""Column expressions and join helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    unhex,
    when,
)

from tidemark.operators.joins import prepare_for_skew_join
from tidemark.operators.schema import named

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of `pattern`, in order. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(stop: Column, step: int = 1) -> Column:
    """Return the array 0, `step`, ... up to but excluding `stop`, or an empty array if `stop` is not positive."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def row_key() -> Column:
    """Return a non-null 128-bit hash of `doc_id` and `text`, which distributes duplicate texts evenly."""
    return unhex(
        md5(concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text"))
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to `docs` as a top-level column."""
    name = temp_column_name()
    packed = docs.withColumn(name, struct_col)
    return packed.withColumns(
        {field: col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def join_findings(
    docs: DataFrame,
    join_key: Column,
    findings: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `docs` to `findings`, matching `join_key` to its `key` column, and add the derived columns.

    `build_columns` receives the matching `findings` row as a struct, which is null for unmatched documents.
    """
    key_col = temp_column_name()
    struct_col = temp_column_name()
    packed = findings.select(
        col("key").alias(key_col),
        struct(*findings.drop("key").columns).alias(struct_col),
    )
    joined = docs.withColumn(key_col, join_key).join(
        prepare_for_skew_join(packed, key_col), key_col, "left"
    )
    return joined.withColumns(build_columns(col(struct_col))).drop(key_col, struct_col)


def pack_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and pack non-text columns into the `others` struct so they are not overwritten."""
    return docs.select(
        "doc_id",
        "text",
        struct(*(named(c) for c in docs.columns if c != "text")).alias("others"),
    )


def unpack_columns(
    packed: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of `docs` on rows derived from `pack_columns(docs)`, keeping their current text."""
    values = {"text": col("text"), **overrides}
    return packed.select(
        *(values.get(name, col("others")[name]).alias(name) for name in docs.columns)
    )
