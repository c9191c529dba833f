"""Reading from SQL databases over JDBC."""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, nullcontext
from itertools import batched, pairwise
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, spark_partition_id
from pyspark.sql.types import (
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.functions.times import to_utc_instant
from tidemark.operators.schema import named, get_columns_of_type
from tidemark.sources.dialects import Dialect, get_dialect
from tidemark.sources.key_ranges import find_balanced_upper_bounds

DEFAULT_CONNECTIONS = 10
EVERY_ROW, NO_ROW = "1 = 1", "1 = 0"

# The maximum IN list size supported by all common databases.
KEYS_PER_STATEMENT = 1_000

_DEFAULT_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}


class Database:
    """A JDBC database client. Requires a classic Spark session, as transactions open a connection in the JVM.

    `options` are Spark JDBC options, such as `driver`, `user` and `password`. They are only passed to
    connections and never appear in SQL statements or in `repr`. `connections` is the maximum number of
    concurrent connections per read or write.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
        dialect: Dialect | None = None,
    ):
        if connections < 1:
            raise ValueError("connections must be at least 1")
        self.spark = spark
        self.connections = connections
        self.dialect = dialect or get_dialect(url)
        self._url = url
        self._options = dict(options or {})

    def with_options(self, **options: str) -> Database:
        """Return a copy of this client with additional JDBC options."""
        return Database(
            self.spark,
            self._url,
            self._options | options,
            self.connections,
            self.dialect,
        )

    def query(self, sql: str, predicates: Sequence[str] = ()) -> DataFrame:
        """Run `sql` in the database and return the result with the column types the database reports.

        `predicates` are disjoint conditions on the result columns. Each is read over its own connection.
        """
        df = self._read(sql, predicates)
        # `try_cast` converts the all-zero dates that some databases allow to null.
        ntz_casts = {
            name: named(name).try_cast("timestamp_ntz")
            for name in get_columns_of_type(df.schema, TimestampNTZType)
        }
        instant_casts = {
            name: to_utc_instant(named(name).try_cast("timestamp_ntz"))
            for name in get_columns_of_type(df.schema, TimestampType)
        }
        if not ntz_casts and not instant_casts:
            return df
        projection = self.select_list(
            df.schema, self.dialect.time_to_text, self.dialect.instant_to_utc
        )
        return self._read(
            f"SELECT {projection} FROM ({sql}) typed", predicates
        ).withColumns(ntz_casts | instant_casts)

    def read_table(
        self,
        table: str,
        key: str,
        condition: str = EVERY_ROW,
        bounds_table: str | None = None,
    ) -> DataFrame:
        """Read the rows of `table` that match `condition` in parallel, fetching each row once.

        The read is partitioned on the integer column `key` into ranges of similar row count. The last range ends at
        the maximum key at call time, so rows added later are left for the next read. If given, `bounds_table` must
        contain all matching keys. The ranges are then computed from it, and `condition` is only evaluated on fetch.
        """
        key = self.dialect.quote(key)
        query = f"SELECT * FROM {self.dialect.quote(table)} WHERE {condition}"
        bounds_query = (
            f"SELECT {key} FROM {self.dialect.quote(bounds_table)}"
            if bounds_table
            else query
        )
        upper_bounds = find_balanced_upper_bounds(
            lambda sql: self.query(sql).collect(), bounds_query, key, self.connections
        )
        first_predicate = " OR ".join(
            [*(f"{key} <= {high}" for high in upper_bounds[:1]), f"{key} IS NULL"]
        )
        return self.query(
            query,
            [
                first_predicate,
                *(
                    f"{key} > {low} AND {key} <= {high}"
                    for low, high in pairwise(upper_bounds)
                ),
            ],
        )

    def read_keys(self, table: str, key: str, values: Sequence[int]) -> DataFrame:
        """Read the rows of `table` whose `key` is in the distinct, sorted `values`, batched across connections."""
        key, batch_size = self.dialect.quote(key), min(
            KEYS_PER_STATEMENT, math.ceil(len(values) / self.connections)
        )
        predicates = (
            [_build_key_predicate(key, batch) for batch in batched(values, batch_size)]
            if values
            else [NO_ROW]
        )
        return self.query(
            f"SELECT * FROM {self.dialect.quote(table)}", predicates
        ).coalesce(self.connections)

    def read_codes(
        self,
        table: str,
        key: str,
        values: Sequence[int],
        column: str,
        codes: Sequence[str],
    ) -> DataFrame:
        """Read a superset of the `read_keys` rows whose string `column` is in `codes`, returning each row once.

        The codes are hash-partitioned across queries. A database that ignores case, accents or padding may return
        the same row for several queries, so each row is kept only in the partition that its own code hashes to.
        """
        key = self.dialect.quote(key)
        code_expr = self.dialect.comparable_text.format(self.dialect.quote(column))
        buckets: list[list[str]] = [
            [] for _ in range(len(codes) // KEYS_PER_STATEMENT + 1)
        ]
        for code in codes:
            buckets[zlib.crc32(code.encode()) % len(buckets)].append(
                self.dialect.text(code)
            )
        predicates = [
            " OR ".join(
                f"{code_expr} IN ({', '.join(batch)})"
                for batch in batched(bucket, KEYS_PER_STATEMENT)
            )
            or NO_ROW
            for bucket in buckets
        ]
        df = self.query(
            f"SELECT * FROM {self.dialect.quote(table)} WHERE {_build_key_predicate(key, values)}",
            predicates,
        )
        matches_partition = (
            crc32(named(column).cast("binary")) % len(buckets) == spark_partition_id()
        )
        return df.filter(matches_partition).coalesce(self.connections)

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        """Insert `df` using Spark's JDBC writer, which commits each partition separately."""
        options = {
            **_DEFAULT_OPTIONS,
            **self._options,
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self._url, self.dialect.quote(table), mode, options)

    def execute(self, *statements: str) -> list[int]:
        """Run `statements` in a single transaction and return the affected row count of each."""
        with self.transaction() as statement:
            return [statement.executeUpdate(sql) for sql in statements]

    @contextmanager
    def transaction(self) -> Iterator[Any]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def column_type(self, data_type: DataType, time_type: str | None = None) -> str:
        """Return the SQL type Spark maps `data_type` to. NTZ timestamps use `time_type` or a microsecond type."""
        if isinstance(data_type, TimestampNTZType):
            return time_type or self.dialect.time_type
        jvm = self.spark._jvm.org.apache.spark.sql
        jvm_type = jvm.types.DataType.fromJson(data_type.json())
        spark_dialect = jvm.jdbc.JdbcDialects.get(self._url)
        return jvm.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            jvm_type, spark_dialect
        ).databaseTypeDefinition()

    def create_statement(
        self, table: str, schema: StructType, time_type: str | None = None
    ) -> str:
        """Build the CREATE TABLE statement for `schema`."""
        columns = ", ".join(
            f"{self.dialect.quote(c.name)} {self.column_type(c.dataType, time_type)}"
            for c in schema
        )
        return f"CREATE TABLE {self.dialect.quote(table)} ({columns})"

    def key_of(self, table: str, index_name: str) -> str | None:
        """Return the column of the named index, falling back to the primary key. None if missing or composite."""
        with closing(self._connect()) as connection:
            table_id = (connection.getCatalog(), connection.getSchema(), table)
            metadata = connection.getMetaData()
            index_info = _read_result_set(
                metadata.getIndexInfo(*table_id, False, True),
                "INDEX_NAME",
                "COLUMN_NAME",
            )
            columns = [column for name, column in index_info if name == index_name]
            columns = columns or [
                column
                for (column,) in _read_result_set(
                    metadata.getPrimaryKeys(*table_id), "COLUMN_NAME"
                )
            ]
        return columns[0] if len(columns) == 1 else None

    def has_table(self, name: str) -> bool:
        """Return whether a table with exactly this name exists in the connection's default schema."""
        # The name is treated as a LIKE pattern, where `_` matches any single character.
        pattern = name.replace("\\", "_")
        with closing(self._connect()) as connection:
            tables = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), pattern, None
            )
            return (name,) in _read_result_set(tables, "TABLE_NAME")

    def select_list(
        self,
        schema: StructType,
        time_template: str,
        instant_template: str | None = None,
    ) -> str:
        """Build the SELECT list for `schema`, applying `time_template` to NTZ timestamp columns.

        If `instant_template` is given, it is applied to timezone-aware timestamps, followed by `time_template`.
        """

        def build_select_expr(field: StructField) -> str:
            name = self.dialect.quote(field.name)
            if isinstance(field.dataType, TimestampNTZType):
                return f"{time_template.format(name)} AS {name}"
            if isinstance(field.dataType, TimestampType) and instant_template:
                return (
                    f"{time_template.format(instant_template.format(name))} AS {name}"
                )
            return name

        return ", ".join(map(build_select_expr, schema))

    def _read(self, sql: str, predicates: Sequence[str]) -> DataFrame:
        options = {**_DEFAULT_OPTIONS, **self._options}
        return self.spark.read.jdbc(
            self._url,
            f"({sql}) fetched",
            predicates=list(predicates) or None,
            properties=options,
        )

    def _connect(self) -> Any:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            if name != "driver":
                properties.setProperty(name, value)
        if "driver" not in self._options:
            return java.sql.DriverManager.getConnection(self._url, properties)
        # DriverManager cannot see classes added with `--jars`, so use the context class loader.
        class_loader = java.lang.Thread.currentThread().getContextClassLoader()
        return (
            class_loader.loadClass(self._options["driver"])
            .newInstance()
            .connect(self._url, properties)
        )


def _build_key_predicate(key: str, values: Sequence[int]) -> str:
    """Build a predicate covering the distinct, sorted `values`: BETWEEN if contiguous or too many to list, else IN."""
    if not values:
        return NO_ROW
    if values[-1] - values[0] == len(values) - 1 or len(values) > KEYS_PER_STATEMENT:
        return f"{key} BETWEEN {values[0]:d} AND {values[-1]:d}"
    return f"{key} IN ({', '.join(f'{value:d}' for value in values)})"


def _read_result_set(result_set: Any, *columns: str) -> list[tuple[str, ...]]:
    """Read `columns` from a JDBC result set as strings, then close it."""
    with closing(result_set):
        return [
            tuple(map(result_set.getString, columns))
            for _ in iter(result_set.next, False)
        ]


@contextmanager
def given_or_embedded(
    spark: SparkSession, database: Database | None
) -> Iterator[Database]:
    """Yield `database` if given, otherwise a temporary embedded database."""
    with nullcontext(database) if database else embedded_database(spark) as db:
        yield db


@contextmanager
def embedded_database(
    spark: SparkSession, connections: int = DEFAULT_CONNECTIONS
) -> Iterator[Database]:
    """Yield a new in-memory Derby database that is dropped on exit, for testing jobs without a server.

    It runs in the driver JVM, so executors in other processes cannot access it.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "an embedded database needs a local session; on a cluster, pass a real database"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url, connections=connections)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as a connection failure.
            if error.java_exception.getSQLState() != "08006":
                raise
