"""Status and row counts of successful and failed loads."""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields
from datetime import datetime

from tillhouse.errors import DataValidationError
from tillhouse.sources.tables import TableMetadata, Table
from tillhouse.specs import SNAPSHOT_TS

LOADED = "loaded"
AMBIGUOUS = "ambiguous"


@dataclass(frozen=True)
class LoadOutcome:
    """One row of the audit table, committed atomically with the target so the two stay consistent.

    Attributes:
        outcome: `loaded`, `ambiguous` for a rejected merge, or a `DataValidationError`'s outcome.
        message: The failure reason, or null on success.
        closed_rows: The number of rows closed by this load.
        all_closed_rows: The total number of closed rows in the target after this load.
        unlinked_rows: The number of target rows that still have an unresolved foreign key.
    """

    load_name: str
    snapshot_ts: datetime
    attempt: int
    outcome: str = LOADED
    message: str | None = None
    source_rows: int = 0
    rejected_rows: int = 0
    inserted_rows: int = 0
    updated_rows: int = 0
    closed_rows: int = 0
    unchanged_rows: int = 0
    target_rows: int = 0
    all_closed_rows: int = 0
    unlinked_rows: int = 0

    @property
    def merge_failed(self) -> bool:
        return self.outcome == AMBIGUOUS

    def to_note(self) -> TableMetadata:
        return {**asdict(self), SNAPSHOT_TS: self.snapshot_ts.isoformat()}

    @classmethod
    def from_note(cls, metadata: TableMetadata) -> LoadOutcome:
        field_values = {field.name: metadata[field.name] for field in fields(cls)}
        return cls(
            **{
                **field_values,
                SNAPSHOT_TS: datetime.fromisoformat(metadata[SNAPSHOT_TS]),
            }
        )


def get_last_successful_load(table: Table) -> LoadOutcome:
    """Return the table's latest committed load, or an empty outcome dated `datetime.min` if none."""
    return (
        LoadOutcome.from_note(table.note)
        if table.note
        else LoadOutcome("", datetime.min, 0)
    )


def build_failure_outcome(
    name: str,
    snapshot_ts: datetime,
    attempt: int,
    error: DataValidationError,
    source_rows: int,
    table: Table,
) -> LoadOutcome:
    """Build the outcome of a failed load that left the target table unchanged."""
    last_load = get_last_successful_load(table)
    return LoadOutcome(
        name,
        snapshot_ts,
        attempt,
        error.outcome,
        str(error),
        source_rows,
        unchanged_rows=last_load.target_rows,
        target_rows=last_load.target_rows,
        all_closed_rows=last_load.all_closed_rows,
        unlinked_rows=last_load.unlinked_rows,
    )
