"""Merge a single snapshot into a target table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.errors import LateSnapshotError
from tillhouse.operators.calendar import (
    parse_snapshot_metadata,
    build_snapshot_metadata,
)
from tillhouse.operators.delivery import MergeSource, prepare_delivery, to_target_schema
from tillhouse.operators.joins import split_by_candidate_keys, union_by_name
from tillhouse.operators.matching import match_columns, match_bucket, with_match_key
from tillhouse.operators.merge import (
    CLOSED,
    UPDATED,
    MergeComparison,
    compare,
    is_closed,
    to_key_only_candidates,
    open_audit_values,
    apply_updates_and_closures,
)
from tillhouse.operators.resent import skip_unchanged_groups
from tillhouse.plans.loading import keys
from tillhouse.plans.loading.outcomes import (
    AMBIGUOUS,
    LOADED,
    LoadOutcome,
    get_last_successful_load,
)
from tillhouse.plans.loading.pruning import BOUNDS, prune_partitions
from tillhouse.plans.loading.quarantine import Quarantine
from tillhouse.session import side_by_side
from tillhouse.sources.tables import PartitionPaths, Table
from tillhouse.sources.warehouse import LOAD_NO, Warehouse
from tillhouse.specs import Target

log = logging.getLogger(__name__)

AMBIGUOUS_MERGE_MESSAGE = "two source rows would update the same stored row"

# Fact table metadata key that records whether each partition may contain a hot key.
HOT_KEYS = "crowded"

# Up to this many target rows, a full comparison is cheaper than filtering out unchanged rows first.
FEW_ROWS = 5_000

# Called after a load is written but before it is published. Raising aborts the load.
PrePublishHook = Callable[[LoadOutcome], None]


class _WriteResult(NamedTuple):
    """Unpublished partitions and the metrics observed while writing them."""

    parts: PartitionPaths
    rows: int = 0
    updated: int = 0
    closed: int = 0
    all_closed: int = 0
    unlinked: int = 0
    lowest: int | str | None = None
    highest: int | str | None = None


def validate_snapshot_order(table: Table, as_of: datetime) -> None:
    """Raise `LateSnapshotError` if the target table has loaded a snapshot newer than `as_of`."""
    latest_ts = get_last_successful_load(table).snapshot_ts
    if as_of < latest_ts:
        raise LateSnapshotError(
            f"the snapshot of {as_of} arrived after that of {latest_ts}"
        )


def prepare_merge_source(conformed: DataFrame, target: Target) -> MergeSource:
    """Prepare a conformed snapshot for merging, without reading or modifying the warehouse."""
    return prepare_delivery(to_target_schema(conformed, target), target)


def load_snapshot(
    warehouse: Warehouse,
    target: Target,
    conformed: DataFrame,
    as_of: datetime,
    attempt: int = 1,
    guard: PrePublishHook | None = None,
    *,
    name: str | None = None,
    includes: Collection[datetime] = (),
    examined: MergeSource | None = None,
) -> LoadOutcome:
    """Upsert a conformed snapshot into a target, and close dimension rows missing from the source.

    The target is created if it does not exist, and is updated atomically. Rejected rows go to the
    load's quarantine. If two source rows would update the same target row, the merge is rejected
    before writing: nothing is inserted or updated, missing ids are still closed, and the outcome is
    `ambiguous`. For a fact table, only partitions that may contain the snapshot's ids are read, and
    only changed partitions are rewritten.

    Args:
        name: The name used for the outcome and quarantine. Defaults to the target's `load_name`.
        includes: Timestamps of earlier snapshots that this one supersedes, to be marked as loaded.
        examined: The result of `prepare_merge_source` for this snapshot, if already computed.
    """
    name, table = name or target.load_name, warehouse.target(target)
    validate_snapshot_order(table, as_of)
    merge_source, unresolved = side_by_side(
        warehouse.spark,
        [
            lambda: examined or prepare_merge_source(conformed, target),
            partial(keys.find_unlinked, warehouse, target, table),
        ],
    )
    loader = _TargetLoader(warehouse, target, table, merge_source, as_of)
    comparison = loader.compare()
    stale_partitions = {**loader.parts_to_revise(comparison), **unresolved.linkable}
    rewritten, inserted, _ = side_by_side(
        warehouse.spark,
        [
            partial(loader.write_revised, stale_partitions, comparison),
            partial(loader.write_inserted, comparison),
            lambda: Quarantine(warehouse, target, name).record(merge_source, as_of),
        ],
    )

    existing_count = get_last_successful_load(table).target_rows
    unresolved_count = sum(
        n for label, n in unresolved.remaining.items() if label not in stale_partitions
    )
    outcome = LoadOutcome(
        load_name=name,
        snapshot_ts=as_of,
        attempt=attempt,
        outcome=AMBIGUOUS if comparison.is_ambiguous else LOADED,
        message=AMBIGUOUS_MERGE_MESSAGE if comparison.is_ambiguous else None,
        source_rows=merge_source.census.source_rows,
        rejected_rows=merge_source.census.rejected_rows,
        inserted_rows=inserted.rows,
        updated_rows=rewritten.updated,
        closed_rows=rewritten.closed,
        unchanged_rows=existing_count - rewritten.updated - rewritten.closed,
        target_rows=existing_count + inserted.rows,
        all_closed_rows=rewritten.all_closed,
        unlinked_rows=unresolved_count + rewritten.unlinked + inserted.unlinked,
    )
    if guard:
        guard(outcome)
    new_bounds = dict.fromkeys(inserted.parts, (inserted.lowest, inserted.highest))
    new_hot_key_flags = dict.fromkeys(inserted.parts, merge_source.crowded is not None)
    metadata = {
        **outcome.to_note(),
        **build_snapshot_metadata(
            {*parse_snapshot_metadata(table.note), *includes, as_of}
        ),
        BOUNDS: {**table.note.get(BOUNDS, {}), **new_bounds} if target.is_fact else {},
        HOT_KEYS: (
            {**table.note.get(HOT_KEYS, {}), **new_hot_key_flags}
            if target.is_fact
            else {}
        ),
    }
    table.swap(stale_partitions, {**rewritten.parts, **inserted.parts}, metadata)
    log.log(logging.WARNING if outcome.merge_failed else logging.INFO, "%s", outcome)
    return outcome


@dataclass(frozen=True)
class _TargetLoader:
    """Runs the compare and write steps of a single load."""

    warehouse: Warehouse
    target: Target
    table: Table
    delivery: MergeSource
    as_of: datetime

    def compare(self) -> MergeComparison:
        merge_source, target = self.delivery, self.target
        bounds = merge_source.census.id_bounds[match_columns(target)[0]]
        candidate_partitions = prune_partitions(
            self.table, bounds, match_bucket(target), merge_source.rows
        )
        if not candidate_partitions:
            return MergeComparison(merge_source.rows, merge_source.offers.limit(0))
        partition_col = F.col(LOAD_NO) if target.is_fact else F.lit(0)
        may_have_hot_keys = any(
            self.table.note.get(HOT_KEYS, {}).get(label, True)
            for label in candidate_partitions
        )
        existing_df = self.table.read(candidate_partitions)
        if (
            target.is_fact
            and get_last_successful_load(self.table).target_rows > FEW_ROWS
        ):
            candidates_df, existing_df = skip_unchanged_groups(
                merge_source, existing_df, target
            )
            merge_source = replace(merge_source, offers=candidates_df)
        return compare(
            merge_source, existing_df, target, partition_col, may_have_hot_keys
        )

    def parts_to_revise(self, comparison: MergeComparison) -> PartitionPaths:
        if not self.target.is_fact:
            return self.table.parts
        changed_labels = (
            () if comparison.is_ambiguous else comparison.changed_partitions
        )
        return {label: self.table.parts[label] for label in changed_labels}

    def write_revised(
        self, parts: PartitionPaths, comparison: MergeComparison
    ) -> _WriteResult:
        if not parts:
            return _WriteResult({})
        candidates_df = (
            to_key_only_candidates(comparison.offers)
            if comparison.is_ambiguous
            else comparison.offers
        )
        existing_df = self.table.read(parts)
        closable = self.delivery.closable
        target, unaffected_dfs = self.target, []
        if target.is_fact:
            existing_df, unaffected_df = self._affected(existing_df, candidates_df)
            unaffected_dfs = [unaffected_df]
        updated_df = apply_updates_and_closures(
            existing_df, candidates_df, target, self.as_of, closable
        )
        return self._write(
            union_by_name(
                [
                    keys.with_foreign_keys(updated_df, self.warehouse, target),
                    *unaffected_dfs,
                ]
            ),
            F.count_if(UPDATED).alias("updated"),
            F.count_if(CLOSED).alias("closed"),
            F.count_if(is_closed(target)).alias("all_closed"),
        )

    def write_inserted(self, comparison: MergeComparison) -> _WriteResult:
        if comparison.is_ambiguous:
            return _WriteResult({})
        target = self.target
        id_bounds = self.delivery.census.id_bounds
        inserts_df = keys.with_ranked_keys(
            comparison.new_rows, self.table, target, id_bounds
        )
        inserts_df = keys.with_mapped_keys(
            inserts_df, self.warehouse, target, id_bounds
        )
        inserts_df = keys.with_foreign_keys(inserts_df, self.warehouse, target)
        audit_columns = {
            **open_audit_values(target, self.as_of),
            LOAD_NO: F.lit(self.table.version),
        }
        return self._write(
            with_match_key(inserts_df, target).withColumns(audit_columns),
            F.count("*").alias("rows"),
            *keys.min_max_aggregates(match_columns(target)[0]),
        )

    def _affected(
        self, existing_df: DataFrame, offers: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Separate fact rows that may change or gain a foreign key from those that need no join."""
        target = self.target
        is_unresolved = keys.has_unresolved_foreign_key(self.target)
        splits = split_by_candidate_keys(
            with_match_key(existing_df, target), offers, match_columns(target)
        )
        matched_df, unmatched_df = (df.select(existing_df.columns) for df in splits)
        return matched_df.union(
            unmatched_df.filter(is_unresolved)
        ), unmatched_df.filter(~is_unresolved)

    def _write(self, rows: DataFrame, *metrics: Column) -> _WriteResult:
        """Write rows and observe metrics in the write stage, where retried tasks count only once."""
        observation = Observation()
        observed_df = rows.observe(
            observation,
            *metrics,
            F.count_if(keys.has_unresolved_foreign_key(self.target)).alias("unlinked"),
        )
        return _WriteResult(
            self.table.write(observed_df.select(self.table.schema.names)),
            **observation.get,
        )
