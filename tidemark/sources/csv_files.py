"""Lossless reading and writing of headerless UTF-8 CSV files.

Fields are quoted per RFC 4180 and mapped to columns by position. Null is written as `\\N`, and the empty
string as `""`. Two kinds of string are escaped with a leading backslash, which is removed on read: strings
that could be mistaken for the null marker, and strings that start with a byte order mark, which a reader
would drop at the start of a file.

Files for database bulk loaders need no such escaping: all strings are quoted, and null is an empty field.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    lit,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.operators.schema import named, get_columns_of_type

NULL_MARKER = r"\N"
DATA_FILE_PREFIX = "part-"
LOADER_FILE_GLOB = f"{DATA_FILE_PREFIX}*.txt"
SUCCESS_MARKER = "_SUCCESS"

# Multiline CSV files are not splittable, so this limits the work per read task.
RECORDS_PER_FILE = 2_000_000

_AMBIGUOUS_TEXT_PATTERN = r"(\\+N\z|\\*\uFEFF)"

# Spark's defaults trim whitespace, escape with backslashes and auto-detect line endings, all of which are lossy.
_CSV_OPTIONS = {
    "header": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_csv(rows: DataFrame, path: str, folder_per: str | None = None) -> int:
    """Write `rows` to a new folder with a success marker and return the row count. Fails if `path` exists."""
    observation = Observation()
    rows = rows.observe(observation, count("*").alias("rows"))
    ntz_casts = {
        name: named(name).cast("string")
        for name in get_columns_of_type(rows.schema, TimestampNTZType)
    }
    writer = rows.withColumns(
        {
            **_replace_in_string_columns(
                rows.schema, rf"\A{_AMBIGUOUS_TEXT_PATTERN}", r"\\$1"
            ),
            **ntz_casts,
        }
    ).write
    if folder_per:
        writer = writer.partitionBy(folder_per)
    _configure_writer(writer).options(**_CSV_OPTIONS).csv(path)
    return observation.get["rows"]


def write_loader_csv(rows: DataFrame, path: str) -> int:
    """Like `write_csv`, but in bulk loader format. Spark's CSV writer cannot quote strings and leave nulls unquoted."""

    def format_field(field: StructField) -> Column:
        value = named(field.name)
        if isinstance(field.dataType, StringType):
            value = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        elif isinstance(field.dataType, TimestampType):
            value = date_format(value, _CSV_OPTIONS["timestampFormat"])
        return coalesce(value.cast("string"), lit(""))

    observation = Observation()
    records_df = rows.observe(observation, count("*").alias("rows")).select(
        concat_ws(",", *map(format_field, rows.schema))
    )
    _configure_writer(records_df.write).text(path, lineSep=_CSV_OPTIONS["lineSep"])
    return observation.get["rows"]


def read_csv(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    path_column: str | None = None,
    for_loader: bool = False,
) -> DataFrame:
    """Read the data files in `folders`. A record that does not match `schema` fails the job."""
    # Spark reads an empty field as its null marker, and also reads `""` as null unless a different marker is set.
    options = (
        _CSV_OPTIONS | {"nullValue": uuid.uuid4().hex} if for_loader else _CSV_OPTIONS
    )
    df = (
        spark.read.schema(schema)
        .options(
            **options,
            multiLine="true",
            mode="FAILFAST",
            pathGlobFilter=f"{DATA_FILE_PREFIX}*",
        )
        .csv(list(folders))
    )
    if path_column:
        df = df.withColumn(path_column, col("_metadata.file_path"))
    return (
        df
        if for_loader
        else df.withColumns(
            _replace_in_string_columns(schema, rf"\A\\{_AMBIGUOUS_TEXT_PATTERN}", "$1")
        )
    )


def _configure_writer(writer: DataFrameWriter) -> DataFrameWriter:
    writer_with_marker = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    return writer_with_marker.option("maxRecordsPerFile", RECORDS_PER_FILE).mode(
        "errorifexists"
    )


def _replace_in_string_columns(
    schema: StructType, pattern: str, replacement: str
) -> dict[str, Column]:
    def replace_matches(column: Column) -> Column:
        # Checking the first character avoids evaluating the regex for almost all values.
        may_match = F.ascii(column).isin(ord("\\"), 0xFEFF)
        return when(may_match, regexp_replace(column, pattern, replacement)).otherwise(
            column
        )

    return {
        name: replace_matches(named(name))
        for name in get_columns_of_type(schema, StringType)
    }
