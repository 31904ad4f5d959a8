"""Quarantine tables for rows rejected while loading a target."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.delivery import MergeSource
from tillhouse.operators.joins import lookup_join, split_by_candidate_keys
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import SNAPSHOT_TS, Target, layout
from tillhouse.views import TEXT, TIME


class Quarantine:
    """The `quarantine/<name>` table and the tracking tables needed to replay its rows.

    Attributes:
        rows: Rejected rows with the target's column names and types, plus `reason` and `snapshot_ts`.
    """

    def __init__(
        self, warehouse: Warehouse, target: Target, name: str | None = None
    ) -> None:
        self._warehouse, self._target = warehouse, target
        self._name = f"quarantine/{name or target.load_name}"
        self._ids = {key: target.schema[key].dataType for key in target.match_on}
        self.rows = warehouse.table(
            self._name, layout(**target.fed_types, reason=TEXT, snapshot_ts=TIME)
        )

    @cached_property
    def overtaken(self) -> Table:
        """Quarantined keys and each later snapshot that accepted them (validated facts only)."""
        schema = layout(**self._ids, snapshot_ts=TIME)
        return self._warehouse.table(f"{self._name}_overtaken", schema)

    @cached_property
    def settled(self) -> Table:
        """The snapshot timestamps and merge keys resolved by a replay, with their `outcome`."""
        schema = layout(snapshot_ts=TIME, **self._ids, outcome=TEXT)
        return self._warehouse.table(f"{self._name}_settled", schema)

    def record(self, merge_source: MergeSource, as_of: datetime) -> None:
        """Write a load's rejected rows, replacing any left by a failed attempt at the same load."""
        merge_keys = list(self._ids)
        label = as_of.isoformat()
        snapshot_ts = timestamp_literal(as_of)
        if self._target.is_fact and self._target.rules.screen and self.rows.parts:
            quarantined_keys_df = self.rows.read().select(merge_keys).distinct()
            candidates_df, _ = split_by_candidate_keys(
                merge_source.rows.select(merge_keys), self.rows.read(), merge_keys
            )
            accepted_keys_df = lookup_join(
                candidates_df, quarantined_keys_df, merge_keys, "left_semi"
            )
            self.overtaken.append(
                accepted_keys_df.withColumn(SNAPSHOT_TS, snapshot_ts), label
            )
        if merge_source.census.rejected_rows or label in self.rows.parts:
            self.rows.append(
                merge_source.set_aside.withColumn(SNAPSHOT_TS, snapshot_ts), label
            )
