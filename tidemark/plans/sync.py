"""Incremental sync: read the high-water mark, extract the rows past it, then map, stage and load them."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame

from tidemark.operators.marks import MIN_KEY, ChangeFilter, HighWaterMark, cap_new_rows
from tidemark.operators.schema import named
from tidemark.plans.holding import HeldRowsHandler, build_held_rows_schema
from tidemark.plans.spec import Keep, SpecError, TableSpec, materialize_extract
from tidemark.session import ScratchSpace
from tidemark.sinks.base import TableLayout, LoadCounts, Target, Warehouse
from tidemark.sinks.database import DatabaseTable
from tidemark.sinks.staging import StagingArea, validate_folder_name, new_run_id
from tidemark.sources.base import Source

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncOptions:
    """Options that control which rows a run extracts and how it loads them.

    append: append the batch instead of upserting it, so that the target keeps every row version.
    lookback: reread changes from this long before the high-water mark, to catch late commits.
    inclusive: also extract changes whose timestamp equals the high-water mark.
    max_new_rows: defer new rows over this limit to later runs. Changed rows are never deferred.
        The amount a run fetches then scales with this limit rather than with the backlog.
    clock_fallback: if the target has rows but no change timestamp, extract changes from the warehouse's
        current time onward. By default, every row with a change timestamp is extracted in that case.
    bulk_load: have a SQL warehouse read the staged files with its native loader instead of sending it rows.
    """

    append: bool = False
    lookback: timedelta = timedelta(0)
    inclusive: bool = False
    max_new_rows: int | None = None
    clock_fallback: bool = False
    bulk_load: bool = False

    def __post_init__(self) -> None:
        if self.lookback < timedelta(0):
            raise ValueError("lookback cannot be negative")
        if self.max_new_rows is not None and self.max_new_rows < 1:
            raise ValueError("max_new_rows must be at least 1")
        if self.append and (self.lookback or self.inclusive):
            raise ValueError(
                "lookback and inclusive read rows again, which append would store twice"
            )


@dataclass(frozen=True)
class SyncResult:
    """The result of syncing one table. `mark` is the pre-run high-water mark, and `held_rows` counts rejected rows."""

    table: str
    run_id: str
    mark: HighWaterMark
    batch_rows: int
    replaced_rows: int
    held_rows: int = 0


@dataclass(frozen=True)
class Sync:
    """Copies new and changed rows from a source to a warehouse.

    The sync is stateless. Each run starts from the target's high-water mark and loads are atomic,
    so an interrupted run can be completed by rerunning it. Rows that violate a table's constraints are
    quarantined in `<table>_held`, in the same warehouse unless `hold_in` specifies another.
    """

    source: Source
    warehouse: Warehouse
    staging: StagingArea
    options: SyncOptions = SyncOptions()
    hold_in: Warehouse | None = None

    def check(self, *specs: TableSpec) -> None:
        """Validate the specs against the source, the warehouse and each other. Nothing is written."""
        if duplicate_targets := [
            name
            for name, count in Counter(spec.target for spec in specs).items()
            if count > 1
        ]:
            raise SpecError(f"more than one declaration loads {duplicate_targets}")
        for spec in specs:
            spec.check(self.source)
            target, layout = self.target(spec), self.written_layout(spec)
            if layout and (
                missing_columns := [
                    name
                    for name in spec.schema.names
                    if name not in layout.schema.names
                ]
            ):
                raise SpecError(
                    f"{spec.target}: the target lacks {missing_columns}; `evolve` adds and fills them"
                )
            if self.options.bulk_load and not (
                isinstance(target, DatabaseTable) and target.has_loader
            ):
                raise SpecError(
                    f"{spec.target}: bulk_load needs a database whose dialect has `load_files`"
                )
            if self.options.append and spec.limits:
                raise SpecError(
                    f"{spec.target}: held rows are read again, which append could store twice"
                )

    def written_layout(self, spec: TableSpec) -> TableLayout | None:
        """Return the target's stored layout. Raise if its key differs from the spec's, as an upsert would lose rows.

        A table with no recorded key is assumed to use the spec's key, provided that column has no duplicates.
        """
        target, key = self.target(spec), spec.target_key
        layout = target.written_layout()
        if layout and (layout.key not in (None, key) or key not in layout.schema.names):
            raise SpecError(
                f"{spec.target}: the key cannot change from {layout.key!r} to {key!r}"
            )
        if (
            layout
            and layout.key is None
            and not self._appends(spec)
            and target.has_repeats(key)
        ):
            raise SpecError(
                f"{spec.target}: the key cannot change to {key!r}, whose values repeat in the target"
            )
        return layout

    def run(self, *specs: TableSpec, run_id: str | None = None) -> list[SyncResult]:
        """Validate all tables, then sync them in the order given.

        A failure aborts the run. Tables synced before the failure stay loaded.
        """
        run_id = validate_folder_name(run_id or new_run_id())
        self.check(*specs)
        return [self._run_table(spec, run_id) for spec in specs]

    def drain(
        self, *specs: TableSpec, run_column: str | None = None
    ) -> list[SyncResult]:
        """Drain each table's backlog by syncing repeatedly until a run makes no progress.

        This does not terminate if writes to the source never pause for the duration of a run.
        With `run_column`, the targets store the 1-based run number in a column of that name.
        """

        def with_run_number(spec: TableSpec, run_number: int) -> TableSpec:
            return spec.stamped(run_column, run_number) if run_column else spec

        self.check(*(with_run_number(spec, 1) for spec in specs))
        results = []
        for spec in specs:
            runs = [self._run_table(with_run_number(spec, 1), new_run_id())]
            while _made_progress(runs):
                runs.append(
                    self._run_table(with_run_number(spec, len(runs) + 1), new_run_id())
                )
            results += runs
        return results

    def target(self, spec: TableSpec, run_id: str | None = None) -> Target:
        return self.warehouse.table(spec.target, spec.schema, spec.target_key, run_id)

    def held(self, spec: TableSpec, run_id: str | None = None) -> Target:
        """Return the table of rows rejected by the last run, untruncated and with `held_reason` and `held_since`."""
        warehouse = self.hold_in or self.warehouse
        return warehouse.table(
            f"{spec.target}_held", build_held_rows_schema(spec), spec.target_key, run_id
        )

    def mark(self, spec: TableSpec) -> HighWaterMark:
        clock_fallback = self.options.clock_fallback and not spec.insert_only
        return self.target(spec).high_water_mark(
            spec.target_key, spec.target_changed, clock_fallback
        )

    def pending(self, spec: TableSpec) -> DataFrame:
        """Return the rows past the high-water mark that the next run would extract (a dry run)."""
        return build_incremental_batch(spec, self.source, self.mark(spec), self.options)

    def staged(self, spec: TableSpec, run_id: str) -> DataFrame:
        """Read the rows staged by a run."""
        return self.staging.read(spec.target, run_id, spec.schema)

    def load(self, spec: TableSpec, run_id: str) -> LoadCounts:
        """Load the files staged by a run. This is idempotent unless `append` is set."""
        self.written_layout(spec)
        return self._load(spec, run_id, self.options.append)

    def _run_table(self, spec: TableSpec, run_id: str) -> SyncResult:
        mark = self.mark(spec)
        with ScratchSpace(self.staging.spark, "batch") as scratch:
            if spec.limits:
                result = self._run_within_limits(spec, run_id, mark, scratch.keep)
            else:
                batch_df = build_incremental_batch(
                    spec, self.source, mark, self.options, scratch.keep
                )
                result = self._stage_and_load(spec, run_id, mark, batch_df)
        log.info("%s", result)
        return result

    def _run_within_limits(
        self, spec: TableSpec, run_id: str, mark: HighWaterMark, keep: Keep
    ) -> SyncResult:
        handler = HeldRowsHandler(spec, self.held(spec, run_id), self.source, keep)
        options = self.options
        if options.max_new_rows:
            # Exclude held rows from the limit, or enough consecutive ones would stall the sync.
            options = replace(
                options, max_new_rows=options.max_new_rows + handler.count_beyond(mark)
            )
        accepted_df, rejected_df = handler.sift(
            build_incremental_batch(spec, self.source, mark, options, keep), run_id
        )
        result = self._stage_and_load(spec, run_id, mark, accepted_df)
        handler.release_all_but(rejected_df)
        return replace(result, held_rows=rejected_df.count())

    def _stage_and_load(
        self, spec: TableSpec, run_id: str, mark: HighWaterMark, batch_df: DataFrame
    ) -> SyncResult:
        staged_count = self.staging.write(
            batch_df, spec.target, run_id, self.options.bulk_load
        )
        counts = LoadCounts()
        # An empty batch is loaded only to create a target that does not exist yet.
        if staged_count or mark.last_id is None:
            counts = self._load(spec, run_id, self._appends(spec))
        return SyncResult(spec.target, run_id, mark, counts.added, counts.removed)

    def _appends(self, spec: TableSpec) -> bool:
        """Return whether to append. Insert-only batches have only new keys, so need no upsert unless rows were held."""
        return self.options.append or (spec.insert_only and not spec.limits)

    def _load(self, spec: TableSpec, run_id: str, append: bool) -> LoadCounts:
        files = (
            self.staging.loader_files(spec.target, run_id)
            if self.options.bulk_load
            else None
        )
        staged = files or self.staged(spec, run_id)
        target = self.target(spec, run_id)
        return (
            target.append(staged) if append else target.upsert(staged, spec.target_key)
        )


def _made_progress(runs: list[SyncResult]) -> bool:
    """Return whether the last run made progress. A lookback always finds rows, so also check that the mark advanced."""
    if len(runs) == 1:
        return bool(runs[0].batch_rows or runs[0].held_rows)
    previous, latest = runs[-2:]
    mark_unchanged = previous.batch_rows > 0 and latest.mark == previous.mark
    return latest.held_rows > previous.held_rows or (
        latest.batch_rows > 0 and not mark_unchanged
    )


def build_incremental_batch(
    spec: TableSpec,
    source: Source,
    mark: HighWaterMark,
    options: SyncOptions,
    keep: Keep = materialize_extract,
) -> DataFrame:
    """Extract and map the rows that `options` select from `source`, given the target's high-water mark."""
    start_mark = spec.source_mark(source, mark).rewound(options.lookback)
    max_new_rows = options.max_new_rows
    if max_new_rows is None:
        return spec.target_rows(source, start_mark, options.inclusive, keep=keep)

    # The limit applies to mapped rows, or a range of rows dropped by the lookup joins would stall the sync.
    # Fetch slightly more than the limit, and double the fetch size until enough rows remain after mapping.
    fetch_size = max_new_rows + max_new_rows // 4
    is_new = ChangeFilter(mark, spec.target_key).is_new
    while True:
        last_key = source.nth_new_key(
            spec.source, spec.change_filter(start_mark), fetch_size
        )
        key_spans = None if last_key is None else ((MIN_KEY, last_key),)
        batch_df = keep(
            spec.target_rows(source, start_mark, options.inclusive, key_spans, keep)
        )
        if (
            last_key is None
            or batch_df.filter(is_new & named(spec.target_key).isNotNull()).count()
            >= max_new_rows
        ):
            return cap_new_rows(batch_df, spec.target_key, mark, max_new_rows)
        fetch_size *= 2
