"""Per-record CSV validation and type casting, so that a malformed record does not affect the others.

Spark's CSV reader accepts stray quotes, padded numbers and partial dates, and does not report which
field failed. Warehouse bulk loaders reject all of these, and so does this module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tidemark.sources.csv_files import NULL_MARKER

MALFORMED_REASON = "shape"

# One RFC 4180 field and its trailing comma. Possessive quantifiers prevent a JVM stack overflow on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)


def parse_records(df: DataFrame, record_column: str, schema: StructType) -> DataFrame:
    """Parse the CSV record in `record_column`, adding one column per schema field and a `reason` column.

    `reason` is null for a valid record. It is `shape` if the record is null, is incorrectly quoted or has
    the wrong number of fields. Otherwise it is the name of the first field that is invalid for its type.
    `\\N`, quoted or not, is parsed as null, as is an empty numeric or timestamp field.
    """
    terminated = concat(record_column, lit(","))
    # Exploding a single-element array makes Spark split the record once instead of once per reference.
    split_df = df.withColumn(
        "_fields",
        explode(array(regexp_extract_all(terminated, lit(_FIELD_PATTERN), 1))),
    )
    fields = col("_fields")
    well_formed = (size(fields) == len(schema)) & (
        array_join(fields, ",") == col(record_column)
    )

    raw_values = {
        column.name: _unquote(get(fields, index)) for index, column in enumerate(schema)
    }
    unquoted_df = split_df.withColumns({**raw_values, "_well_formed": well_formed})

    values, cast_errors = {}, []
    for column in schema:
        raw = col(column.name)
        if isinstance(column.dataType, StringType):
            values[column.name] = when(raw != NULL_MARKER, raw)
        else:
            values[column.name] = _try_cast_field(raw, column.dataType)
            cast_errors.append(
                when(
                    values[column.name].isNull() & ~raw.isin("", NULL_MARKER),
                    column.name,
                )
            )
    reason = when(col("_well_formed"), coalesce(*cast_errors, lit(None))).otherwise(
        MALFORMED_REASON
    )
    return unquoted_df.withColumns({**values, "reason": reason}).drop(
        "_fields", "_well_formed"
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def _try_cast_field(raw: Column, data_type: DataType) -> Column:
    """Cast a raw field to `data_type`, returning null if it is not valid for that type."""
    value = raw.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(_matches(raw, _INTEGER_PATTERN), value)
    if isinstance(data_type, DoubleType | FloatType):
        return when(
            _matches(raw, _DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value
        )
    if isinstance(data_type, TimestampNTZType):
        return when(_matches(raw, _TIMESTAMP_PATTERN), value)
    raise ValueError(
        f"there is no rule for CSV fields of type {data_type.simpleString()}"
    )


def _matches(raw: Column, pattern: str) -> Column:
    return raw.rlike(rf"\A{pattern}\z")
