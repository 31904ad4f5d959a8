"""Deterministic selection of one row per group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import OPEN_END_TS, timestamp_literal


def latest_first_sort_key(time_col: str) -> Column:
    """Return an ascending sort key that puts the latest timestamp first."""
    return timestamp_literal(OPEN_END_TS) - F.col(time_col)


def first_row(*columns: str, newest: str | None = None) -> Column:
    """Aggregate a group to a struct of its first row's `columns`, ordered ascending, nulls last.

    If `newest` is set, only rows with the latest timestamp in that column are considered. A plain
    `min` is partially aggregated before the shuffle, so a large group never ends up in one task.
    """
    sort_keys = [latest_first_sort_key(newest).alias("_age")] if newest else []
    for name in columns:
        sort_keys += [F.isnull(name).alias(f"_no_{name}"), name]
    return F.min(F.struct(*sort_keys))
