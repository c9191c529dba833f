"""SQL dialects: templates for the syntax that differs between databases.

Timestamps without a time zone are read and written as strings. JDBC timestamps are converted through
the JVM time zone, which shifts them and makes the repeated hour of a DST transition ambiguous.
Timezone-aware timestamps are transferred as UTC strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

TIME_TEXT_LENGTH = len("2000-01-01 00:00:00.000000")


@dataclass(frozen=True)
class Dialect:
    """SQL templates for a database, defaulting to standard SQL. `{0}` is a placeholder for an expression.

    `load_files` bulk loads CSV files written by `write_loader_csv` into `{table}`; `{table_name}` is the table name
    as a string literal. A template that uses `{path}` runs once per file. One that uses `{prefix}`, a path prefix
    that matches only these files, runs once in total. The files must be accessible to the database.
    """

    quote_mark: str = '"'
    time_to_text: str = f"CAST({{0}} AS CHAR({TIME_TEXT_LENGTH}))"
    text_to_time: str = "CAST(NULLIF({0}, '') AS TIMESTAMP)"
    text_column: str = f"CAST({{0}} AS VARCHAR({TIME_TEXT_LENGTH}))"
    comparable_text: str = "{0}"
    instant_to_utc: str = "({0} AT TIME ZONE 'UTC')"
    utc_to_instant: str = "({0} AT TIME ZONE 'UTC')"
    time_type: str = "TIMESTAMP(6)"
    first_rows: str = "FETCH FIRST {0} ROWS ONLY"
    clock: str = "LOCALTIMESTAMP"
    create_empty_copy: str = (
        "CREATE TABLE {copy} AS SELECT {columns} FROM {table} WHERE 1 = 0"
    )
    widen_column: tuple[str, ...] = (
        "ALTER TABLE {table} ALTER COLUMN {column} SET DATA TYPE {type}",
    )
    rename_column: str = "ALTER TABLE {table} RENAME COLUMN {old} TO {new}"
    load_files: str | None = None
    needs_indexes: bool = False
    backslash_escapes: bool = False

    def quote(self, name: str) -> str:
        """Quote and escape `name` as a SQL identifier."""
        quote_char = self.quote_mark
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def text(self, value: str) -> str:
        """Quote and escape `value` as a SQL string literal."""
        escaped = value.replace("\\", "\\\\") if self.backslash_escapes else value
        return "'" + escaped.replace("'", "''") + "'"

    def load_statements(
        self, table: str, prefix: str, paths: Sequence[str]
    ) -> list[str]:
        if self.load_files is None:
            raise ValueError("this dialect has no statement that loads files")
        params = {
            "table": self.quote(table),
            "table_name": self.text(table),
            "prefix": self._path(prefix),
        }
        return list(
            dict.fromkeys(
                self.load_files.format(**params, path=self._path(path))
                for path in paths
            )
        )

    def _path(self, path: str) -> str:
        """Convert a local or S3 Hadoop URI to a path literal that the database understands."""
        return self.text(path.removeprefix("file:").replace("s3a://", "s3://", 1))


def _derby_time_to_text() -> str:
    """Build a timestamp-to-string template from Derby's date part functions, as its casts use the JVM time zone."""
    year = "SUBSTR(CHAR(10000 + YEAR({0})), 2, 4)"
    month, day, hour, minute = (
        f"SUBSTR(CHAR(100 + {field}({{0}})), 2, 2)"
        for field in ("MONTH", "DAY", "HOUR", "MINUTE")
    )
    second = "SUBSTR(CHAR(CAST(100.0000005 + SECOND({0}) AS DECIMAL(9, 6))), 2, 9)"
    return " || ".join(
        [year, "'-'", month, "'-'", day, "' '", hour, "':'", minute, "':'", second]
    )


_BACKTICK_DIALECT = Dialect(
    quote_mark="`",
    text_to_time="CAST(NULLIF({0}, '') AS DATETIME(6))",
    text_column=f"CAST({{0}} AS CHAR({TIME_TEXT_LENGTH}))",
    instant_to_utc="CONVERT_TZ({0}, @@session.time_zone, '+00:00')",
    utc_to_instant="CONVERT_TZ({0}, '+00:00', @@session.time_zone)",
    time_type="DATETIME(6)",
    first_rows="LIMIT {0}",
    clock="LOCALTIMESTAMP(6)",
    widen_column=("ALTER TABLE {table} MODIFY COLUMN {column} {type}",),
    needs_indexes=True,
    backslash_escapes=True,
)

# Keyed by the subprotocol that follows `jdbc:` in the URL. Other databases fall back to standard SQL.
_DIALECTS = {
    "derby": Dialect(
        time_to_text=_derby_time_to_text(),
        text_to_time="TIMESTAMP(NULLIF({0}, ''))",
        # Strings may be stored as CLOBs, which Derby cannot compare.
        comparable_text="CAST({0} AS VARCHAR(32672))",
        # Derby has no timezone-aware type, so columns that are read as instants store UTC.
        instant_to_utc="{0}",
        utc_to_instant="{0}",
        time_type="TIMESTAMP",
        clock="CURRENT_TIMESTAMP",
        create_empty_copy="CREATE TABLE {copy} AS SELECT {columns} FROM {table} WITH NO DATA",
        # Derby cannot change a column's type, so the column is replaced.
        widen_column=(
            'ALTER TABLE {table} ADD COLUMN "_widened" {type}',
            'UPDATE {table} SET "_widened" = {column}',
            "ALTER TABLE {table} DROP COLUMN {column} RESTRICT",
            'RENAME COLUMN {table}."_widened" TO {column}',
        ),
        rename_column="RENAME COLUMN {table}.{old} TO {new}",
        load_files="CALL SYSCS_UTIL.SYSCS_IMPORT_TABLE(NULL, {table_name}, {path}, ',', '\"', 'UTF-8', 0)",
        needs_indexes=True,
    ),
    "mariadb": _BACKTICK_DIALECT,
    "mysql": _BACKTICK_DIALECT,
    "postgresql": Dialect(
        load_files="COPY {table} FROM {path} (FORMAT csv, ENCODING 'UTF8')",
        needs_indexes=True,
    ),
}


def get_dialect(url: str) -> Dialect:
    scheme, _, rest = url.partition(":")
    if scheme != "jdbc":
        raise ValueError("a database URL must start with 'jdbc:'")
    return _DIALECTS.get(rest.partition(":")[0], Dialect())
