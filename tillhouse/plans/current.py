"""Current state of the source, derived from all snapshots. Used as input by most reports."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import views
from tillhouse.functions.logic import all_not_null
from tillhouse.functions.ordering import first_row
from tillhouse.operators.calendar import (
    in_snapshots,
    parse_snapshot_metadata,
    build_snapshot_metadata,
)
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.operators.versions import get_current_rows, get_latest_rows
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import SNAPSHOT_TS, View


def business_date() -> Column:
    """Return the business date of a sales line."""
    return F.to_date("business_dt").alias("business_date")


def gross_amount() -> Column:
    """Return the amount of a sales line before discount."""
    return F.col("sales_amount") + F.coalesce("sales_discount", F.lit(0.0))


def get_current_lines(
    source: SnapshotFolder, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the distinct rows for each transaction and item from its latest snapshot.

    Lines that have aged out of the view remain current. Rows with a null id are excluded. If
    `warehouse_dir` is set, lines are persisted to `history/current_lines` and only unprocessed
    snapshots are read.
    """
    history = source.history(views.SALES)
    if warehouse_dir is None:
        return get_current_rows(history, views.SALES.key)
    warehouse = Warehouse(source.spark, warehouse_dir)
    lines_table = KeyedTable(
        warehouse, "history/current_lines", history.schema, views.SALES.key
    )
    follow_snapshots(lines_table, history, source.snapshot_times(views.SALES))
    return lines_table.read().drop(SNAPSHOT_TS)


def follow_snapshots(
    stored: KeyedTable, history: DataFrame, times: Collection[datetime]
) -> None:
    """Upsert the latest rows per key into `stored`, reading only unprocessed snapshots.

    Keys absent from those snapshots are unchanged, even if the source no longer retains them.
    Stored rows with a null `snapshot_ts` are superseded by any matching row in `history`.
    """
    processed = parse_snapshot_metadata(stored.table.note)
    if pending := set(times) - processed:
        new_rows = history.filter(in_snapshots(pending))
        latest_rows = get_latest_rows(
            union_by_name([new_rows, stored.matching(new_rows)]), stored.key
        )
        stored.table.publish(
            stored.parts_with_replaced(latest_rows),
            build_snapshot_metadata(processed | pending),
        )


def get_location_parents(source: SnapshotFolder, *bridges: View) -> DataFrame:
    """Return one row per location with its parent id from each bridge.

    Uses the smallest parent id in the latest snapshot that has one for the location, or null if
    no snapshot does.
    """
    parent_cols = [views.parent_id(bridge) for bridge in bridges]
    latest_parents = (
        history.filter(all_not_null("loc_id", parent_col))
        .groupBy("loc_id")
        .agg(first_row(parent_col, newest=SNAPSHOT_TS)[parent_col].alias(parent_col))
        for parent_col, history in zip(parent_cols, source.histories(bridges).values())
    )
    return (
        union_by_name(latest_parents)
        .groupBy("loc_id")
        .agg(*(F.min(name).alias(name) for name in parent_cols))
    )


def with_location_parents(
    df: DataFrame, source: SnapshotFolder, *bridges: View
) -> DataFrame:
    """Add the parent ids of each row's location, preserving the row count."""
    return lookup_join(df, get_location_parents(source, *bridges), "loc_id")
