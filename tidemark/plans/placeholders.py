"""Maintain referential integrity between a child and a parent table without a cross-table transaction."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidemark.operators.joins import KeySet, semi_join, anti_join
from tidemark.operators.marks import ChangeFilter, read_high_water_mark
from tidemark.operators.schema import BIGINT, conform_to_schema, extend_schema, named
from tidemark.plans.spec import SpecError, TableSpec
from tidemark.plans.sync import Sync, build_incremental_batch
from tidemark.sinks.staging import new_run_id

IS_PLACEHOLDER = "is_placeholder"

_REFERENCE_COLUMN = "_reference"


@dataclass(frozen=True)
class PlaceholderSync:
    """Syncs a `parent` table and a `child` table whose source column `reference` is a foreign key to the parent.

    A parent that is referenced but not yet loaded gets a placeholder row, filled with `defaults` and otherwise
    null. The parent's schema must include a boolean `is_placeholder` column, which its mapping sets to false.
    The child's mapping must pass unknown columns through.
    """

    parent: TableSpec
    child: TableSpec
    reference: str
    defaults: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.parent.limits or self.child.limits:
            raise SpecError("tables with limits cannot be synced with placeholders")

    def run(self, sync: Sync) -> None:
        """Sync parents, then children. An interrupted run leaves no orphan rows, and a rerun completes it."""
        sync.check(self.parent, self.child)
        run_id = new_run_id()
        self._load_parents(sync, run_id)
        self._load_children(sync, run_id)

    def _load_parents(self, sync: Sync, run_id: str) -> None:
        """Load rows past the high-water mark of the real parents, plus late-arriving rows that replace placeholders."""
        spec, key = self.parent, self.parent.target_key
        target_df = sync.target(spec).read()
        mark = read_high_water_mark(
            target_df.filter(~col(IS_PLACEHOLDER)), key, spec.target_changed
        )
        batch_df = build_incremental_batch(spec, sync.source, mark, sync.options)
        placeholder_keys = KeySet.of(target_df.filter(col(IS_PLACEHOLDER)), key)
        if not placeholder_keys.is_empty and mark.last_id is not None:
            # Only add rows behind the high-water mark, to avoid duplicating rows already in the batch.
            candidates_df = spec.target_rows(
                sync.source,
                key_spans=(
                    (placeholder_keys.low, min(placeholder_keys.high, mark.last_id)),
                ),
            )
            batch_filter = ChangeFilter(
                mark.rewound(sync.options.lookback),
                key,
                spec.target_changed,
                sync.options.inclusive,
            )
            late_df = candidates_df.filter(~batch_filter.takes.eqNullSafe(True))
            batch_df = batch_df.unionByName(
                semi_join(late_df, placeholder_keys.batch, key)
            )
        sync.staging.write(batch_df, spec.target, run_id)
        sync.load(spec, run_id)

    def _load_children(self, sync: Sync, run_id: str) -> None:
        """Stage the batch with its source foreign keys, add placeholders for missing parents, then load the batch."""

        def map_with_foreign_key(df: DataFrame, **lookups: DataFrame) -> DataFrame:
            return self.child.mapping(
                df.withColumn(_REFERENCE_COLUMN, named(self.reference)), **lookups
            )

        spec = replace(
            self.child,
            schema=extend_schema(self.child.schema, **{_REFERENCE_COLUMN: BIGINT}),
            mapping=map_with_foreign_key,
        )
        sync.staging.write(
            build_incremental_batch(
                spec, sync.source, sync.mark(self.child), sync.options
            ),
            spec.target,
            run_id,
        )
        staged_df = sync.staged(spec, run_id)
        parent_table = sync.target(self.parent, run_id)
        key = self.parent.target_key

        foreign_keys_df = (
            staged_df.select(col(_REFERENCE_COLUMN).alias(key)).dropna().distinct()
        )
        defaults = {
            name: lit(self.defaults.get(name))
            for name in self.parent.schema.names
            if name != key
        }
        placeholders_df = anti_join(
            foreign_keys_df, parent_table.read(), key
        ).withColumns(defaults | {IS_PLACEHOLDER: lit(True)})
        placeholder_run_id = f"{run_id}-placeholders"
        sync.staging.write(
            conform_to_schema(placeholders_df, self.parent.schema),
            self.parent.target,
            placeholder_run_id,
        )
        parent_table.append(sync.staged(self.parent, placeholder_run_id))
        sync.target(self.child, run_id).upsert(
            staged_df.drop(_REFERENCE_COLUMN), spec.target_key
        )
