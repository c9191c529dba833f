"""Self-contained extracts: a batch plus exactly the lookup rows it references.

Target rows can be built from the extract alone, at a cost proportional to the batch, even after the source changes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from tidemark.operators.joins import join_grouped
from tidemark.operators.narrowing import might_match
from tidemark.operators.schema import select_columns, named
from tidemark.plans.spec import TableSpec
from tidemark.sources.base import LookupFilter, Source
from tidemark.sources.parquet import ParquetSource


def write_extract(
    spec: TableSpec, source: Source, batch_df: DataFrame, folder: str
) -> ParquetSource:
    """Write `batch_df` (any source table rows, such as a micro-batch) and its lookup rows to a new `folder`.

    A lookup row is written with all its columns if any batch row matches it, even one unmatched in other lookups.
    Multiple matches do not duplicate it, and existing duplicates are preserved. Null keys never match.
    """
    spark, tables = batch_df.sparkSession, {}

    def write_table(name: str, df: DataFrame) -> None:
        df.write.parquet(f"{folder}/{name}.parquet")
        tables[name] = spark.read.schema(df.schema).parquet(f"{folder}/{name}.parquet")

    write_table(spec.source, batch_df)
    for name, lookup in spec.lookups.items():
        keys_df = _get_referenced_keys(spec, name, tables)
        with source.looking_up(
            name, LookupFilter(lookup.key, keys_df, lookup.scattered, [keys_df])
        ) as lookup_df:
            pruned_df = might_match(lookup_df, keys_df)
            write_table(
                name,
                select_columns(
                    join_grouped(
                        pruned_df, keys_df.distinct(), keys_df.columns, "left_semi"
                    ),
                    pruned_df.columns,
                ),
            )
    return ParquetSource(
        spark, folder, schemas={name: df.schema for name, df in tables.items()}
    )


def _get_referenced_keys(
    spec: TableSpec, lookup_name: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the lookup keys the batch references, by joining the distinct keys of each table on the join path."""
    path_tables = {lookup_name}
    for name in reversed(list(spec.lookups)):
        if name in path_tables:
            path_tables |= {match.table for match in spec.lookups[name].matches}
    join_path = {
        name: lookup.matches
        for name, lookup in spec.lookups.items()
        if name in path_tables
    }

    def qualify_column(table: str, column: str) -> Column:
        return named(f"{table}.{column}")

    def select_distinct_keys(table: str) -> DataFrame:
        join_keys = {
            match.column
            for matches in join_path.values()
            for match in matches
            if match.table == table
        }
        join_keys |= {match.key for match in join_path.get(table, ())}
        return (
            tables[table]
            .select(*(named(key).alias(f"{table}.{key}") for key in sorted(join_keys)))
            .distinct()
        )

    joined_df = select_distinct_keys(spec.source)
    for table, matches in list(join_path.items())[:-1]:
        conditions = [
            qualify_column(table, match.key)
            == qualify_column(match.table, match.column)
            for match in matches
        ]
        joined_df = joined_df.join(select_distinct_keys(table), conditions)
    return joined_df.select(
        *(
            qualify_column(match.table, match.column).alias(match.key)
            for match in join_path[lookup_name]
        )
    )
