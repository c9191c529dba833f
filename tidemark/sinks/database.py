"""Warehouse tables backed by a SQL database."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import java_method, lit, spark_partition_id, xxhash64
from pyspark.sql.types import StructType, TimestampNTZType

from tidemark.functions.nulls import empty_if_null
from tidemark.operators.marks import HighWaterMark
from tidemark.operators.schema import (
    BIGINT,
    conform_to_schema,
    extend_schema,
    named,
    get_columns_of_type,
    create_empty_df,
)
from tidemark.sinks.base import TableLayout, LoadCounts
from tidemark.sinks.staging import LoaderFiles, new_run_id
from tidemark.sources.database import Database
from tidemark.sources.dialects import TIME_TEXT_LENGTH

# Metadata table that records the key column of tables with no index or primary key to infer it from.
KEYS_TABLE = "tidemark_keys"

# The strictest identifier length limit among common databases.
_NAME_BYTES = 63

_PARTITION, _ATTEMPT = "_partition", "_attempt"

# Temporary name prefix for a new column until its backfill completes.
_UNFILLED_PREFIX = "_unfilled_"


class _StagingTable(NamedTuple):
    """A staging table's quoted name (`table`) and a FROM expression that yields each row exactly once (`rows`)."""

    table: str
    rows: str


class DatabaseTable:
    """A database table loaded through a staging table.

    Executors write to the staging table in parallel, or the database's bulk loader populates it from files. A single
    transaction then moves the rows to the target, so a failed load leaves the target unchanged. `key` is the
    integer column used to partition reads, and `run_id` is included in the staging table name.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType,
        key: str,
        run_id: str | None = None,
    ):
        self.database = database
        self.name = name
        self.schema = schema
        self.key = key
        self.run_id = run_id or new_run_id()
        self._dialect = database.dialect
        self._quoted = database.dialect.quote(name)
        # A killed process leaves its staging table behind. The random suffix lets the same run be retried.
        self._staging_name = _truncate_identifier(
            f"staging_{self.run_id}_{name}_{uuid.uuid4().hex[:8]}"
        )

    @classmethod
    def new(
        cls, database: Database, name: str, schema: StructType, key: str
    ) -> DatabaseTable:
        """Return a handle to a new table, raising if it exists so that a job cannot modify existing data."""
        if database.has_table(name):
            raise FileExistsError(f"the database already has a table {name!r}")
        return cls(database, name, schema, key)

    @property
    def has_loader(self) -> bool:
        return self._dialect.load_files is not None

    def read(self) -> DataFrame:
        if not self.database.has_table(self.name):
            return create_empty_df(self.database.spark, self.schema)
        return conform_to_schema(
            self.database.read_table(self.name, self.key), self.schema
        )

    def written_layout(self) -> TableLayout | None:
        """Return the stored layout, resolving the key from the table's key index, primary key or `KEYS_TABLE` entry."""
        if not self.database.has_table(self.name):
            return None
        schema = StructType(
            [
                field
                for field in self._columns()
                if not field.name.startswith(_UNFILLED_PREFIX)
            ]
        )
        return TableLayout(schema, self._written_key())

    def has_repeats(self, column: str) -> bool:
        column = self._dialect.quote(column)
        duplicate_count_sql = f"SELECT COUNT({column}) - COUNT(DISTINCT {column}) AS n FROM {self._quoted}"
        return self.database.query(duplicate_count_sql).first()[0] > 0

    def high_water_mark(
        self, key: str, updated_column: str | None = None, clock_fallback: bool = False
    ) -> HighWaterMark:
        """Compute the high-water mark in the database, fetching only a single row."""
        if not self.database.has_table(self.name):
            return HighWaterMark()
        aggregates = [f"MAX({self._dialect.quote(key)}) AS last_id"]
        if updated_column:
            max_updated_sql = f"MAX({self._dialect.quote(updated_column)})"
            if clock_fallback:
                max_updated_sql = f"COALESCE({max_updated_sql}, {self._dialect.clock})"
            aggregates.append(f"{max_updated_sql} AS last_updated")
        last_id, *last_updated = self.database.query(
            f"SELECT {', '.join(aggregates)} FROM {self._quoted}"
        ).first()
        return HighWaterMark(None if last_id is None else int(last_id), *last_updated)

    def append(self, data: DataFrame | LoaderFiles) -> LoadCounts:
        with self._staged(data, self.schema) as staging:
            return LoadCounts(
                *self.database.execute(self.insert_statement(staging.rows))
            )

    def upsert(self, data: DataFrame | LoaderFiles, key: str) -> LoadCounts:
        with self._staged(data, self.schema, key) as staging:
            statements = self.delete_statement(
                staging.table, key
            ), self.insert_statement(staging.rows)
            deleted_count, inserted_count = self.database.execute(*statements)
        # Record the key so that later runs reject a different key and can skip the duplicate check on this one.
        if self._written_key() is None:
            self.database.execute(*self._listing(key))
        return LoadCounts(inserted_count, deleted_count)

    def delete(self, keys_df: DataFrame, key: str) -> LoadCounts:
        with self._staged(keys_df, StructType([self.schema[key]]), key) as staging:
            return LoadCounts(
                0, *self.database.execute(self.delete_statement(staging.table, key))
            )

    def overwrite(self, data: DataFrame | LoaderFiles) -> None:
        with self._staged(data, self.schema) as staging:
            self.database.execute(
                f"DELETE FROM {self._quoted}", self.insert_statement(staging.rows)
            )

    def migrate(
        self, backfill_df: DataFrame | None, defaults: Mapping[str, str]
    ) -> None:
        """Alter the table in place in a single transaction, transferring only the values for the new columns.

        Even on databases that auto-commit DDL, a new column gets its final name only after it is backfilled.
        """
        stored_schema = self._columns()
        to_sql_type = self.database.column_type
        widened_fields = [
            c
            for c in self.schema
            if c.name in stored_schema.names
            and c.dataType != stored_schema[c.name].dataType
        ]
        statements = [
            template.format(
                table=self._quoted,
                column=self._dialect.quote(field.name),
                type=to_sql_type(field.dataType),
            )
            for field in widened_fields
            for template in self._dialect.widen_column
        ]
        with (
            nullcontext()
            if backfill_df is None
            else self._staged_with_own_types(backfill_df)
        ) as staging:
            self.database.execute(
                *statements,
                *(
                    self._adding(backfill_df, staging, stored_schema, defaults)
                    if staging
                    else []
                ),
            )
        # Databases that widen a column by replacing it also drop its index.
        if self.schema[self.key] in widened_fields and self._written_key() is None:
            self.database.execute(*self._indexing(self.name, self.key))

    def delete_statement(self, staging: str, key: str) -> str:
        key = self._dialect.quote(key)
        return (
            f"DELETE FROM {self._quoted} WHERE {key} IN (SELECT {key} FROM {staging})"
        )

    def insert_statement(self, staging: str) -> str:
        columns = ", ".join(map(self._dialect.quote, self.schema.names))
        select_list = self.database.select_list(self.schema, self._dialect.text_to_time)
        return f"INSERT INTO {self._quoted} ({columns}) SELECT {select_list} FROM {staging}"

    def _columns(self) -> StructType:
        return self.database.query(f"SELECT * FROM {self._quoted}").schema

    def _written_key(self) -> str | None:
        key = self.database.key_of(self.name, _index_name(self.name))
        if key or not self.database.has_table(KEYS_TABLE):
            return key
        keys_table = self._dialect.quote(KEYS_TABLE)
        name_literal = self._dialect.text(self.name)
        key_row = self.database.query(
            f"SELECT key_column FROM {keys_table} WHERE table_name = {name_literal}"
        ).first()
        return key_row[0] if key_row else None

    def _listing(self, key: str) -> list[str]:
        """Build the statements that record `key` in `KEYS_TABLE`, replacing any entry for the same table name."""
        keys_table = self._dialect.quote(KEYS_TABLE)
        name_literal = self._dialect.text(self.name)
        create_sql = f"CREATE TABLE {keys_table} (table_name VARCHAR(255), key_column VARCHAR(255))"
        return [
            *([] if self.database.has_table(KEYS_TABLE) else [create_sql]),
            f"DELETE FROM {keys_table} WHERE table_name = {name_literal}",
            f"INSERT INTO {keys_table} VALUES ({name_literal}, {self._dialect.text(key)})",
        ]

    def _adding(
        self,
        backfill_df: DataFrame,
        staging: _StagingTable,
        stored_schema: StructType,
        defaults: Mapping[str, str],
    ) -> list[str]:
        """Build the statements that add the new columns under temporary names, backfill them and rename them."""
        quote, table = self._dialect.quote, self._quoted
        temp_names = {
            field: quote(_UNFILLED_PREFIX + field.name)
            for field in backfill_df.schema
            if field.name != self.key
        }
        lookup_sql = f"FROM {staging.rows} WHERE staged.{quote(self.key)} = {table}.{quote(self.key)}"
        assignments = (
            f"{name} = (SELECT {self.database.select_list(StructType([field]), self._dialect.text_to_time)} {lookup_sql})"
            for field, name in temp_names.items()
        )
        return [
            *(
                f"ALTER TABLE {table} ADD COLUMN {name} {self.database.column_type(field.dataType)}"
                for field, name in temp_names.items()
                if _UNFILLED_PREFIX + field.name not in stored_schema.names
            ),
            f"UPDATE {table} SET {', '.join(assignments)}",
            *(
                f"UPDATE {table} SET {name} = {self._dialect.text(defaults[field.name])} WHERE {name} IS NULL"
                for field, name in temp_names.items()
                if field.name in defaults
            ),
            *(
                self._dialect.rename_column.format(
                    table=table, old=name, new=quote(field.name)
                )
                for field, name in temp_names.items()
            ),
        ]

    @contextmanager
    def _staged(
        self, data: DataFrame | LoaderFiles, schema: StructType, key: str | None = None
    ) -> Iterator[_StagingTable]:
        """Yield a staging table loaded with `data`, using the target's column types but storing timestamps as text."""
        if not self.database.has_table(self.name):
            key_statements = self._indexing(self.name, self.key) or self._listing(
                self.key
            )
            self.database.execute(
                self.database.create_statement(self.name, self.schema), *key_statements
            )
        columns = [self.database.select_list(schema, self._dialect.text_column)]
        if isinstance(data, DataFrame):
            data = conform_to_schema(data, schema)
            columns += [
                f"CAST(0 AS DECIMAL(19)) AS {self._dialect.quote(name)}"
                for name in (_PARTITION, _ATTEMPT)
            ]
        staging_table = self._dialect.quote(self._staging_name)
        create_sql = self._dialect.create_empty_copy.format(
            copy=staging_table, columns=", ".join(columns), table=self._quoted
        )
        yield from self._filled(create_sql, data, key)

    @contextmanager
    def _staged_with_own_types(self, df: DataFrame) -> Iterator[_StagingTable]:
        staging_schema = extend_schema(
            df.schema, **{_PARTITION: BIGINT, _ATTEMPT: BIGINT}
        )
        create_sql = self.database.create_statement(
            self._staging_name, staging_schema, f"VARCHAR({TIME_TEXT_LENGTH})"
        )
        yield from self._filled(create_sql, df, self.key)

    def _filled(
        self, create_sql: str, data: DataFrame | LoaderFiles, key: str | None
    ) -> Iterator[_StagingTable]:
        name = self._staging_name
        quoted_name = self._dialect.quote(self._staging_name)
        self.database.execute(create_sql)
        try:
            if isinstance(data, DataFrame):
                source_sql = f"(SELECT * FROM {quoted_name} WHERE {self._insert(name, data)}) staged"
            else:
                self.database.execute(
                    *self._dialect.load_statements(name, data.prefix, data.paths)
                )
                source_sql = quoted_name
            if key and (index_statements := self._indexing(name, key)):
                self.database.execute(*index_statements)
            yield _StagingTable(quoted_name, source_sql)
        finally:
            self.database.execute(f"DROP TABLE {quoted_name}")

    def _insert(self, name: str, df: DataFrame) -> str:
        """Insert `df` and return a SQL predicate that selects each row exactly once.

        A task can commit twice if its executor is lost right after the commit, or under speculative execution. Rows
        are therefore tagged with their partition and attempt IDs, and one complete attempt is kept per partition.
        The predicate also excludes attempts that commit later.
        """
        timestamp_columns = get_columns_of_type(df.schema, TimestampNTZType)
        formatted_df = df.withColumns(
            {
                column: empty_if_null(named(column).cast("string"))
                for column in timestamp_columns
            }
        )
        partitioned_df = formatted_df.coalesce(self.database.connections).withColumn(
            _PARTITION, spark_partition_id()
        )
        self.database.write(
            partitioned_df.withColumn(_ATTEMPT, _task_attempt_id()), name, "append"
        )

        table, partition_col, attempt_col = map(
            self._dialect.quote, (name, _PARTITION, _ATTEMPT)
        )
        counts_sql = f"SELECT COUNT(*) AS n, {attempt_col}, {partition_col} FROM {table} GROUP BY {partition_col}, {attempt_col}"
        attempt_counts = sorted(self.database.query(counts_sql).collect())
        # Without transactions, a failed attempt leaves partial output, so keep the attempt with the most rows.
        attempt_by_partition = {
            partition_id: str(int(attempt_id))
            for _, attempt_id, partition_id in attempt_counts
        }
        predicate = (
            f"{attempt_col} IN ({', '.join(attempt_by_partition.values()) or -1})"
        )
        if len(attempt_counts) > len(attempt_by_partition):
            self.database.execute(f"DELETE FROM {table} WHERE NOT ({predicate})")
        return predicate

    def _indexing(self, table: str, key: str) -> list[str]:
        """Return the CREATE INDEX statement for `key`, or an empty list if the dialect does not need indexes."""
        index, table, key = map(self._dialect.quote, (_index_name(table), table, key))
        return (
            [f"CREATE INDEX {index} ON {table} ({key})"]
            if self._dialect.needs_indexes
            else []
        )


def _task_attempt_id() -> Column:
    """Return a 64-bit ID shared by all rows of a task attempt, computed in the JVM to avoid Python serialization.

    Each attempt has its own TaskContext and runs in a thread named after the attempt.
    """
    task_context = java_method(lit("org.apache.spark.TaskContext"), lit("get"))
    return xxhash64(
        task_context, java_method(lit("java.lang.Thread"), lit("currentThread"))
    )


def _index_name(table: str) -> str:
    return _truncate_identifier(f"key_of_{table}")


def _truncate_identifier(name: str) -> str:
    """Truncate an overlong identifier, appending a checksum to avoid collisions between names with the same prefix."""
    encoded = name.encode()
    suffix = f"_{zlib.crc32(encoded):08x}"
    return (
        name
        if len(encoded) <= _NAME_BYTES
        else encoded[: _NAME_BYTES - len(suffix)].decode(errors="ignore") + suffix
    )


@dataclass(frozen=True)
class DatabaseWarehouse:
    database: Database

    def table(
        self, name: str, schema: StructType, key: str, run_id: str | None = None
    ) -> DatabaseTable:
        return DatabaseTable(self.database, name, schema, key, run_id)
