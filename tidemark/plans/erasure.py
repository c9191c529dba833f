"""Erase personal data from a table and its staged history, preserving the rows and their amounts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tidemark.operators.joins import join_grouped, semi_join, anti_join
from tidemark.operators.schema import conform_to_schema, named
from tidemark.sinks.parquet import ParquetTable
from tidemark.sinks.staging import StagingArea

_AFFECTED, _FOLDER = "_affected", "_folder"


@dataclass(frozen=True)
class Erasure:
    """Sets the `personal` (PII) columns to null in `table` and in the staged runs of `staged_table`.

    A `key` is affected if any of its rows, in either store, references a data subject in the `person` column.
    All rows with that key are erased, including those with a null `person`. Affected keys are stored in `record`.
    """

    table: ParquetTable
    staging: StagingArea
    staged_table: str
    staged_schema: StructType
    record: ParquetTable
    key: str
    person: str
    personal: Sequence[str]

    def run(self, subjects_df: DataFrame) -> list[str]:
        """Erase the personal data of `subjects_df` and return the superseded copies that remain on disk.

        Copies written through this `table` and `staging` are deleted. Copies from other runs are only
        returned, for their owner to delete. Affected keys are recorded before any row changes, so an
        interrupted erasure loses nothing and can be completed by rerunning it.
        """
        self.staging.finish_replacing(self.staged_table)
        table_df = self.table.read()
        staged_df = self.staging.read_runs(self.staged_table, self.staged_schema)
        combined_df = table_df.select(self.key, self.person).unionByName(
            staged_df.select(self.key, self.person)
        )
        affected_keys_df = (
            semi_join(combined_df, subjects_df, self.person)
            .select(self.key)
            .dropna()
            .distinct()
        )
        self.record.append(anti_join(affected_keys_df, self.record.read(), self.key))

        table_df = self.marked(table_df)
        self.table.upsert(
            self._erased(
                semi_join(table_df, table_df.filter(self._is_due()), self.key)
            ),
            self.key,
        )

        staged_df = self.marked(staged_df).withColumn(_FOLDER, col("run_id"))
        erased_df = self._erased(
            semi_join(staged_df, staged_df.filter(self._is_due()), _FOLDER)
        )
        conformed_df = conform_to_schema(
            erased_df, StructType([*self.staged_schema, staged_df.schema[_FOLDER]])
        )
        self.staging.replace_runs(conformed_df, self.staged_table, _FOLDER)
        return self.table.retire_replaced_files() + self.staging.retire_replaced_runs(
            self.staged_table
        )

    def marked(self, df: DataFrame, flag_column: str = _AFFECTED) -> DataFrame:
        """Add a boolean `flag_column` indicating whether each row's key is recorded as affected."""
        affected_keys_df = (
            self.record.read().distinct().withColumn(flag_column, lit(True))
        )
        return join_grouped(df, affected_keys_df, self.key, "left").fillna(
            {flag_column: False}
        )

    def _is_due(self) -> Column:
        return col(_AFFECTED) & reduce(
            or_, (named(name).isNotNull() for name in self.personal)
        )

    def _erased(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: when(~col(_AFFECTED), named(name)) for name in self.personal}
        )
