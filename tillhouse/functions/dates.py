"""Date and time helpers. Warehouse timestamps are naive, so the session time zone has no effect."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end timestamp for a row that is still valid.
OPEN_END_TS = datetime(2199, 12, 31, 23, 59, 59, 999999)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal. `lit` alone would apply the system time zone."""
    return F.lit(None if timestamp is None else timestamp.isoformat(" ")).cast(
        "timestamp_ntz"
    )


def day_start(time_col: str) -> Column:
    return F.to_date(time_col).cast("timestamp_ntz")


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would shift times that fall in a DST gap."""
    return F.timestamp_add("HOUR", F.hour(time_col), day_start(time_col))


def week_start(time_col: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = F.to_date(time_col)
    return F.date_sub(day, F.weekday(day))
