"""Declarative specification of a synced table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.functions.times import to_local_time
from tidemark.operators.joins import semi_join
from tidemark.operators.marks import ChangeFilter, HighWaterMark, KeySpans
from tidemark.operators.narrowing import is_large, might_match
from tidemark.operators.schema import (
    INT,
    conform_to_schema,
    extend_schema,
    select_columns,
    named,
    get_columns_of_type,
)
from tidemark.plans.limits import Constraint
from tidemark.session import materialize
from tidemark.sinks.staging import validate_folder_name
from tidemark.sources.base import LookupFilter, Source

# Materializes a DataFrame by writing it and reading it back. `ScratchSpace.keep` does so for the duration of a run.
Keep = Callable[[DataFrame], DataFrame]
materialize_extract: Keep = partial(materialize, purpose="extract")


class SpecError(ValueError):
    """Raised when a table spec is inconsistent or incompatible with its source."""


class Match(NamedTuple):
    """An equi-join condition between a lookup's `key` and `column` of `table` (the source or an earlier lookup)."""

    key: str
    table: str
    column: str


class Lookup(NamedTuple):
    """Defines how a lookup table is joined: by a `Match` on its integer column `key`, plus any in `also`.

    Before the join, the lookup is pruned to approximately the rows a batch needs, and to `columns` if specified.
    `scattered` means a batch's keys are spread across the table rather than clustered like those of recent rows.
    """

    key: str
    table: str
    column: str
    columns: tuple[str, ...] = ()
    also: tuple[Match, ...] = ()
    scattered: bool = False

    @property
    def matches(self) -> list[Match]:
        return [Match(self.key, self.table, self.column), *self.also]

    def keys_in(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Return the join keys of each referencing table, `table` first, aliased to the lookup's column names."""
        return [
            tables[name].select(
                *(named(m.column).alias(m.key) for m in self.matches if m.table == name)
            )
            for name in dict.fromkeys(match.table for match in self.matches)
        ]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True, kw_only=True)
class TableSpec:
    """Defines how a source table maps to a warehouse table.

    The key is a monotonically increasing integer, and the change column is a wall-clock timestamp set
    when a row changes. Both are named for the source and the target, and `mapping` must preserve their
    values. A table without change columns is insert-only.

    `mapping` transforms source rows into rows with the columns of `schema`. It receives the tables
    named in `lookups` as keyword arguments. If it uses only some of the source table's columns,
    list them in `source_columns`.

    The source may use timezone-aware timestamps, including for its change column, if `zone` is set to
    the warehouse's time zone. They are converted to local time in that zone before the mapping runs.

    A mapped row that violates a constraint in `limits` does not fail the load. It is held and retried in later runs.
    """

    source: str
    source_key: str
    source_changed: str | None = None
    target: str
    target_key: str
    target_changed: str | None = None
    schema: StructType
    mapping: Callable[..., DataFrame] = unchanged
    lookups: Mapping[str, Lookup] = field(default_factory=dict)
    source_columns: tuple[str, ...] = ()
    zone: str | None = None
    limits: tuple[Constraint, ...] = ()

    def __post_init__(self) -> None:
        validate_folder_name(self.target)
        if (self.source_changed is None) != (self.target_changed is None):
            raise SpecError(
                f"{self.target}: name the change column on both sides or on neither"
            )
        if len(set(self.schema.names)) < len(self.schema.names):
            raise SpecError(f"{self.target}: the schema repeats a column")
        for column in self.schema:
            if not isinstance(column.dataType, AtomicType) or isinstance(
                column.dataType, BinaryType
            ):
                raise SpecError(
                    f"{self.target}: column {column.name!r} has a type that CSV cannot hold"
                )
        if unknown_columns := [
            rule.column for rule in self.limits if rule.column not in self.schema.names
        ]:
            raise SpecError(
                f"{self.target}: the limits name the unknown columns {unknown_columns}"
            )
        self._check_lookups()
        self._check_mark_columns(
            "the target", self.schema, self.target_key, self.target_changed
        )

    @property
    def insert_only(self) -> bool:
        return self.source_changed is None

    def check(self, source: Source) -> None:
        """Validate the source schemas against this spec without reading any rows."""
        source_df = self._localized(source.table(self.source))
        self._check_mark_columns(
            "the source", source_df.schema, self.source_key, self.source_changed
        )
        lookups = {name: self._localized(source.table(name)) for name in self.lookups}
        tables = {**lookups, self.source: source_df}
        for name, lookup in self.lookups.items():
            for match in lookup.matches:
                if (
                    match.key not in lookups[name].columns
                    or match.column not in tables[match.table].columns
                ):
                    raise SpecError(
                        f"{self.target}: the source lacks a column of {match}"
                    )
        try:
            conform_to_schema(
                self.mapping(
                    source_df.limit(0),
                    **{name: lookups[name].limit(0) for name in lookups},
                ),
                self.schema,
            )
        except (AnalysisException, ValueError) as error:
            raise SpecError(
                f"{self.target}: the mapping does not give the declared schema: {error}"
            ) from error

    def stamped(self, column: str, value: int) -> TableSpec:
        """Return a copy of this spec with an extra `column` set to a constant `value`, such as the run number."""

        def map_with_constant(rows: DataFrame, **lookups: DataFrame) -> DataFrame:
            return self.mapping(rows, **lookups).withColumn(column, lit(value))

        return replace(
            self,
            schema=extend_schema(self.schema, **{column: INT}),
            mapping=map_with_constant,
        )

    def change_filter(
        self,
        mark: HighWaterMark,
        inclusive: bool = False,
        key_spans: KeySpans | None = None,
    ) -> ChangeFilter:
        """Build a filter that selects the source rows past `mark`."""
        return ChangeFilter(
            mark, self.source_key, self.source_changed, inclusive, key_spans
        )

    def source_mark(self, source: Source, mark: HighWaterMark) -> HighWaterMark:
        """Convert the target's high-water mark to the source's timestamp type."""
        is_tz_aware = self.zone and self.source_changed in get_columns_of_type(
            source.table(self.source).schema, TimestampType
        )
        return mark.as_instant(self.zone) if is_tz_aware else mark

    def target_rows(
        self,
        source: Source,
        mark: HighWaterMark | None = None,
        inclusive: bool = False,
        key_spans: KeySpans | None = None,
        keep: Keep = materialize_extract,
    ) -> DataFrame:
        """Return the source rows past `mark`, or the full table if it is omitted, mapped to the target schema.

        With `key_spans`, only rows in those key ranges are extracted, along with the lookup rows they need.
        """
        change_filter = ChangeFilter(
            HighWaterMark(), self.source_key, key_spans=key_spans
        )
        if mark:
            change_filter = self.change_filter(
                self.source_mark(source, mark), inclusive, key_spans
            )
        is_full_load = change_filter.mark.last_id is None and key_spans is None
        return self._mapped(
            source, source.extract(self.source, change_filter), keep, is_full_load
        )

    def rows_with_keys(
        self, source: Source, keys_df: DataFrame, keep: Keep = materialize_extract
    ) -> DataFrame:
        """Fetch, map and materialize the rows whose target key is in `keys_df`, ignoring the high-water mark."""
        keys_df = keys_df.select(named(self.target_key).alias(self.source_key))
        with source.looking_up(
            self.source, LookupFilter(self.source_key, keys_df)
        ) as candidates_df:
            matched_df = semi_join(
                might_match(candidates_df, keys_df), keys_df, self.source_key
            )
            # Each lookup re-evaluates these rows, so materialize them to avoid rescanning a large table.
            if source.stands_still and self.lookups and is_large(candidates_df):
                matched_df = keep(matched_df)
            return keep(self._mapped(source, matched_df, keep))

    def _mapped(
        self, source: Source, rows: DataFrame, keep: Keep, is_full_load: bool = False
    ) -> DataFrame:
        """Map source `rows` to the target schema. A full load needs nearly all lookup rows, so it reads them all."""

        def project_and_localize(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
            return self._localized(select_columns(df, columns) if columns else df)

        # Snapshot the batch before its lookups, so that no row is extracted without the lookup rows it references.
        snapshot = unchanged if source.stands_still or not self.lookups else keep
        tables = {
            self.source: (
                rows := snapshot(project_and_localize(rows, self.source_columns))
            )
        }
        for name, lookup in self.lookups.items():
            if is_full_load:
                all_rows_filter = ChangeFilter(HighWaterMark(), lookup.key)
                tables[name] = snapshot(
                    project_and_localize(
                        source.extract(name, all_rows_filter), lookup.columns
                    )
                )
                continue
            key_dfs = lookup.keys_in(tables)
            with source.looking_up(
                name, LookupFilter(lookup.key, key_dfs[0], lookup.scattered, key_dfs)
            ) as lookup_df:
                projected_df = project_and_localize(lookup_df, lookup.columns)
                # Materialize a large table after pruning, so it is scanned once and join planning uses its actual size.
                tables[name] = (
                    keep(reduce(might_match, key_dfs, projected_df))
                    if is_large(projected_df)
                    else snapshot(projected_df)
                )
        return conform_to_schema(
            self.mapping(rows, **{name: tables[name] for name in self.lookups}),
            self.schema,
        )

    def _localized(self, rows: DataFrame) -> DataFrame:
        tz_columns = (
            get_columns_of_type(rows.schema, TimestampType) if self.zone else []
        )
        return (
            rows.withColumns(
                {name: to_local_time(named(name), self.zone) for name in tz_columns}
            )
            if tz_columns
            else rows
        )

    def _check_lookups(self) -> None:
        columns_by_table = {self.source: self.source_columns}
        for name, lookup in self.lookups.items():
            for match in lookup.matches:
                if match.table not in columns_by_table:
                    raise SpecError(
                        f"{self.target}: lookup {name!r} must be reached from one of {list(columns_by_table)}"
                    )
                for column, columns in (
                    (match.key, lookup.columns),
                    (match.column, columns_by_table[match.table]),
                ):
                    if columns and column not in columns:
                        raise SpecError(
                            f"{self.target}: lookup {name!r} needs {column!r} among {columns}"
                        )
            columns_by_table[name] = lookup.columns

    def _check_mark_columns(
        self, side: str, schema: StructType, key: str, change_column: str | None
    ) -> None:
        types = {column.name: column.dataType for column in schema}
        # JDBC reports unsigned 64-bit keys as decimals with scale 0.
        if not (
            isinstance(types.get(key), IntegralType)
            or getattr(types.get(key), "scale", None) == 0
        ):
            raise SpecError(f"{self.target}: {side} has no integer key column {key!r}")
        if change_column is not None and not isinstance(
            types.get(change_column), TimestampNTZType
        ):
            hint = (
                "; a zoned one needs `zone`"
                if isinstance(types.get(change_column), TimestampType)
                else ""
            )
            raise SpecError(
                f"{self.target}: {side} has no TIMESTAMP_NTZ change column {change_column!r}{hint}"
            )
