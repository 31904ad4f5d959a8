"""The audit table, with one row per completed or failed load."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampNTZType

from tillhouse.functions.constants import create_literal_df
from tillhouse.plans.loading.outcomes import AMBIGUOUS, LOADED, LoadOutcome
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import Target, layout

SCHEMA = layout(
    load_name=StringType(),
    snapshot_ts=TimestampNTZType(),
    attempt=IntegerType(),
    outcome=StringType(),
    message=StringType(),
    source_rows=LongType(),
    rejected_rows=LongType(),
    inserted_rows=LongType(),
    updated_rows=LongType(),
    closed_rows=LongType(),
    unchanged_rows=LongType(),
    target_rows=LongType(),
    all_closed_rows=LongType(),
    unlinked_rows=LongType(),
)

# Row counts describing a load's effect on its target. The last is the sum of the others.
ROW_COUNT_COLUMNS = (
    "inserted_rows",
    "updated_rows",
    "closed_rows",
    "unchanged_rows",
    "target_rows",
)


class LoadAudit:
    """The `audit/loads` table, which stores one `LoadOutcome` per row.

    Each load commits its outcome to the target's metadata, and this table collects it from there.
    If a job crashes before the audit row is written, the next `catch_up` call appends it.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._table = warehouse.table("audit/loads", SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def applied(self, targets: Iterable[Target]) -> DataFrame:
        """Return the targets' committed regular loads; `merge_failed` flags ambiguous merges."""
        matches_target = F.col("load_name").isin(
            [target.load_name for target in targets]
        )
        loads_df = self.read().filter(
            matches_target & F.col("outcome").isin(LOADED, AMBIGUOUS)
        )
        return loads_df.withColumn("merge_failed", F.col("outcome") == AMBIGUOUS)

    def has_failed(self, target: Target, snapshot_ts: datetime) -> bool:
        """Return whether a failed load is recorded for this target and snapshot."""
        return f"{target.load_name} {snapshot_ts}" in self._table.note.get(
            "failures", ()
        )

    def begin_attempt(self) -> int:
        """Record the start of a job attempt and return its 1-based number."""
        attempt = self._table.note.get("attempts", 0) + 1
        self._table.publish(
            self._table.parts, {**self._table.note, "attempts": attempt}
        )
        return attempt

    def catch_up(
        self, targets: Iterable[Target], failures: Sequence[LoadOutcome] = ()
    ) -> None:
        """Append `failures` and any of the targets' load outcomes that are not yet recorded."""
        metadata = self._table.note
        seen_versions = dict(metadata.get("seen_versions", {}))
        outcomes = [failure.to_note() for failure in failures]
        for target in targets:
            table = self._warehouse.target(target)
            outcomes += table.notes_after(seen_versions.get(target.table, 0))
            seen_versions[target.table] = table.version
        if outcomes:
            new_failures = {
                f"{failure.load_name} {failure.snapshot_ts}" for failure in failures
            }
            all_failures = sorted(new_failures.union(metadata.get("failures", ())))
            new_partitions = self._table.write(
                create_literal_df(self._warehouse.spark, outcomes, SCHEMA)
            )
            self._table.swap(
                (),
                new_partitions,
                {**metadata, "seen_versions": seen_versions, "failures": all_failures},
            )
