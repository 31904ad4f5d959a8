"""Incremental refresh of target tables from source snapshots."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import DataValidationError
from tillhouse.functions.casts import reporting_unfit_values
from tillhouse.operators.calendar import parse_snapshot_metadata
from tillhouse.operators.conform import conform_snapshot
from tillhouse.operators.delivery import MergeSource
from tillhouse.plans.loading.attempt import LoadAttempt
from tillhouse.plans.loading.audit import LoadAudit
from tillhouse.plans.loading.extract import extract_snapshot
from tillhouse.plans.loading.keys import backfill_foreign_keys
from tillhouse.plans.loading.load import (
    PrePublishHook,
    prepare_merge_source,
    load_snapshot,
    validate_snapshot_order,
)
from tillhouse.plans.loading.outcomes import LoadOutcome, get_last_successful_load
from tillhouse.session import side_by_side
from tillhouse.sources.snapshots import SnapshotFolder, Source
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import Target, View
from tillhouse.targets import STAR_TARGETS


def refresh(
    source: Source,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    *,
    targets: Sequence[Target] = STAR_TARGETS,
    land: bool = True,
    workers: int | None = None,
    guard: PrePublishHook | None = None,
) -> list[LoadOutcome]:
    """Load all unprocessed snapshots up to `run_time` into the targets, oldest first.

    Each snapshot time is one run, which extracts the views available at that time and then loads
    their targets. Dimensions load before the facts that look up their keys. Progress is stored with
    each target, so rerunning after a crash resumes without repeating any load.

    Neither a failed merge nor an invalid snapshot blocks other loads. A snapshot is invalid if it
    has the wrong columns or values, violates the target's rules, or arrives out of order. Its
    target is left unchanged, and later calls retry it until a newer snapshot has been loaded.

    Args:
        run_time: Inclusive upper bound on snapshot times. Defaults to the latest available.
        land: Pass each snapshot through CSV files and a staging table. If False, the snapshot is
            read in place several times, so it must not change during the refresh, and it is
            validated while the previous snapshot is still being merged.
        workers: Maximum number of tables to process concurrently. Defaults to all of them.
        guard: Hook called before each load is published. It can raise to abort the refresh.

    Returns:
        The outcomes of the loads completed by this call. They are also added to the audit table.

    Raises:
        FailedLoadsError: At the end, if any snapshot was invalid. These failures are also audited.
    """
    outcomes: list[LoadOutcome] = []
    pending_runs = _get_pending_runs(
        source, warehouse, targets, run_time or datetime.max
    )
    if not pending_runs:
        LoadAudit(warehouse).catch_up(targets)
        _resolve_late_arriving_keys(warehouse, targets)
        return outcomes
    with LoadAttempt(warehouse, targets) as attempt:
        queue = [
            _SnapshotRun(source, warehouse, attempt, *run, land, workers, guard)
            for run in pending_runs
        ]
        for run, next_run in zip_longest(queue, queue[1:]):
            prefetch_tasks = next_run.examinations() if next_run else []
            outcomes += side_by_side(
                warehouse.spark, [run.load_all, *prefetch_tasks], workers
            )[0]
        _resolve_late_arriving_keys(warehouse, targets)
    return outcomes


def load_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, *targets: Target
) -> Warehouse:
    """Refresh the targets directly from a snapshot folder, skipping landing and staging."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh(SnapshotFolder(spark, source_dir), warehouse, targets=targets, land=False)
    return warehouse


def _get_pending_runs(
    source: Source, warehouse: Warehouse, targets: Sequence[Target], run_time: datetime
) -> list[tuple[datetime, list[Target]]]:
    audit = LoadAudit(warehouse)
    listing_tasks = (partial(source.snapshot_times, target.view) for target in targets)
    targets_by_time = defaultdict(list)
    for target, times in zip(targets, side_by_side(warehouse.spark, listing_tasks)):
        table = warehouse.target(target)
        for time in set(times) - parse_snapshot_metadata(table.note):
            is_superseded_failure = time < get_last_successful_load(
                table
            ).snapshot_ts and audit.has_failed(target, time)
            if time <= run_time and not is_superseded_failure:
                targets_by_time[time].append(target)
    return sorted(targets_by_time.items())


def _resolve_late_arriving_keys(
    warehouse: Warehouse, targets: Sequence[Target]
) -> None:
    for target in targets:
        if target.foreign_keys:
            backfill_foreign_keys(warehouse, target)


@dataclass(frozen=True)
class _SnapshotRun:
    """The extracts and loads for one snapshot time. Steps return None for an invalid snapshot."""

    source: Source
    warehouse: Warehouse
    attempt: LoadAttempt
    time: datetime
    targets: Sequence[Target]
    land: bool
    workers: int | None
    guard: PrePublishHook | None
    _examined: dict[Target, MergeSource | DataValidationError] = field(
        default_factory=dict
    )

    def examinations(self) -> list[Callable[[], None]]:
        """Return tasks that can run ahead of this run. Landing cannot, as it overwrites staging."""
        return (
            []
            if self.land
            else [partial(self._examine, target) for target in self.targets]
        )

    def load_all(self) -> list[LoadOutcome]:
        """Load all targets, extracting each view once even if it feeds several of them."""
        run_parallel = partial(side_by_side, self.warehouse.spark, workers=self.workers)
        targets_by_view = defaultdict(list)
        for target in filter(self._is_in_order, self.targets):
            targets_by_view[target.view].append(target)
        staged_views = zip(
            targets_by_view,
            run_parallel(
                partial(self._stage, view, targets_by_view[view])
                for view in targets_by_view
            ),
        )
        dfs_by_target = {
            target: df
            for view, df in staged_views
            if df is not None
            for target in targets_by_view[view]
        }
        outcomes = []
        for has_foreign_keys in (False, True):
            batch = [
                target
                for target in dfs_by_target
                if bool(target.foreign_keys) == has_foreign_keys
            ]
            outcomes += run_parallel(
                partial(self._load, target, dfs_by_target[target]) for target in batch
            )
        return [outcome for outcome in outcomes if outcome]

    def _examine(self, target: Target) -> None:
        """Prepare the merge source early, deferring validation errors for the load to audit."""
        try:
            with reporting_unfit_values():
                conformed_df = conform_snapshot(
                    self.source.snapshot(target.view, self.time), target.view
                )
                self._examined[target] = prepare_merge_source(conformed_df, target)
        except DataValidationError as error:
            self._examined[target] = error

    def _is_in_order(self, target: Target) -> bool | None:
        with self._delivering([target]):
            validate_snapshot_order(self.warehouse.target(target), self.time)
            return True

    def _stage(self, view: View, targets: Sequence[Target]) -> DataFrame | None:
        with self._delivering(targets):
            snapshot_df = self.source.snapshot(view, self.time)
            if self.land:
                return extract_snapshot(self.warehouse, view, snapshot_df, self.time)
            return conform_snapshot(snapshot_df, view)

    def _load(self, target: Target, df: DataFrame) -> LoadOutcome | None:
        with self._delivering([target]):
            attempt_number = self.attempt.number
            prefetched = self._examined.pop(target, None)
            if isinstance(prefetched, DataValidationError):
                raise prefetched
            return load_snapshot(
                self.warehouse,
                target,
                df,
                self.time,
                attempt_number,
                self.guard,
                examined=prefetched,
            )

    def _delivering(self, targets: Sequence[Target]) -> AbstractContextManager[None]:
        return self.attempt.delivering(
            targets,
            self.time,
            lambda: self.source.snapshot(targets[0].view, self.time).count(),
        )
