"""Ordered snapshot timestamps of a table, for looking up the previous or next snapshot."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import nested_literal
from tillhouse.functions.dates import timestamp_literal
from tillhouse.specs import SNAPSHOT_TS


@dataclass(frozen=True)
class SnapshotCalendar:
    """The distinct snapshot timestamps of a table, in ascending order.

    There is one per warehouse run, regardless of table size. They are embedded in query plans as
    literals, so looking up an adjacent snapshot needs neither a join nor a global window.
    """

    times: list[datetime]

    @classmethod
    def of(cls, history_df: DataFrame) -> SnapshotCalendar:
        return cls(
            sorted(ts for (ts,) in history_df.select(SNAPSHOT_TS).distinct().collect())
        )

    @property
    def newest(self) -> datetime | None:
        return self.times[-1] if self.times else None

    def as_array(self) -> Column:
        return _time_array(self.times)

    def after(self, timestamp: str | Column) -> Column:
        """Return the timestamp of the next snapshot, or null for the latest."""
        return _map_timestamp(timestamp, self.times[:-1], self.times[1:])

    def before(self, timestamp: str | Column) -> Column:
        """Return the timestamp of the previous snapshot, or null for the earliest."""
        return _map_timestamp(timestamp, self.times[1:], self.times[:-1])


def in_snapshots(timestamps: Collection[datetime]) -> Column:
    """Return a predicate that matches rows in any of the given snapshots."""
    return F.col(SNAPSHOT_TS).isin([timestamp_literal(ts) for ts in sorted(timestamps)])


def build_snapshot_metadata(timestamps: Collection[datetime]) -> dict[str, list[str]]:
    """Build the metadata that records which snapshots a stored table reflects."""
    return {"snapshots": [ts.isoformat() for ts in sorted(timestamps)]}


def parse_snapshot_metadata(metadata: Mapping) -> set[datetime]:
    """Return the timestamps recorded by `build_snapshot_metadata`, or an empty set if absent."""
    return set(map(datetime.fromisoformat, metadata.get("snapshots", ())))


def _time_array(timestamps: Sequence[datetime]) -> Column:
    return nested_literal([ts.isoformat() for ts in timestamps], "array<timestamp_ntz>")


def _map_timestamp(
    timestamp: str | Column, keys: Sequence[datetime], values: Sequence[datetime]
) -> Column:
    return F.try_element_at(
        F.map_from_arrays(_time_array(keys), _time_array(values)), timestamp
    )
