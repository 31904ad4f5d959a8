"""Row count reconciliation across the source, landing files and staging tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillhouse import views
from tillhouse.functions.constants import create_literal_df
from tillhouse.operators.calendar import (
    parse_snapshot_metadata,
    build_snapshot_metadata,
)
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.loading.extract import extract_snapshot, get_staging_tables
from tillhouse.session import side_by_side
from tillhouse.sources.snapshots import SnapshotFolder, Source
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import SNAPSHOT_TS, View, layout
from tillhouse.views import TEXT, TIME

COUNT_COLUMNS = (
    "source_rows",
    "landed_rows",
    "staged_rows",
    "staged_nulls",
    "rejected_rows",
)
SCHEMA = layout(
    table_name=TEXT,
    snapshot_ts=TIME,
    landing_path=TEXT,
    **dict.fromkeys(COUNT_COLUMNS, LongType()),
)


def reconcile_extracts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract all ten views for each unprocessed snapshot and record the row counts at each stage.

    Counts are read back from the landing files and stored tables after every run and appended to
    `audit/extracts`. Source rows, landed rows, and staged plus rejected rows should be equal.
    """
    source = SnapshotFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    audit_table = warehouse.table("audit/extracts", SCHEMA)
    times_per_view = side_by_side(
        spark, (partial(source.snapshot_times, view) for view in views.LIVE_VIEWS)
    )
    for time in sorted(
        set().union(*times_per_view) - parse_snapshot_metadata(audit_table.note)
    ):
        pending_views = [
            view
            for view, times in zip(views.LIVE_VIEWS, times_per_view)
            if time in times
        ]
        extract_tasks = (
            partial(_extract_and_count, source, warehouse, view, time)
            for view in pending_views
        )
        new_parts = audit_table.write(
            create_literal_df(spark, side_by_side(spark, extract_tasks), SCHEMA)
        )
        audit_table.swap(
            (),
            new_parts,
            build_snapshot_metadata({*parse_snapshot_metadata(audit_table.note), time}),
        )
    return audit_table.read()


def _extract_and_count(
    source: Source, warehouse: Warehouse, view: View, time: datetime
) -> dict:
    snapshot_df = source.snapshot(view, time)
    extract_snapshot(warehouse, view, snapshot_df, time)
    landing = warehouse.landing(view.name, view.columns)
    staging_table, rejects_table = get_staging_tables(warehouse, view)
    null_count = sum(F.isnull(name).cast("int") for name in view.columns).alias(
        "staged_nulls"
    )
    indicator_dfs = [
        snapshot_df.select(F.lit(1).alias("source_rows")),
        landing.read().select(F.lit(1).alias("landed_rows")),
        staging_table.read().select(F.lit(1).alias("staged_rows"), null_count),
        rejects_table.read().select(F.lit(1).alias("rejected_rows")),
    ]
    totals = union_by_name(indicator_dfs).agg(*map(F.sum, COUNT_COLUMNS)).first()
    return {
        "table_name": view.name,
        SNAPSHOT_TS: time.isoformat(),
        "landing_path": landing.path.removeprefix(f"{warehouse.root.path}/"),
        **{name: count or 0 for name, count in zip(COUNT_COLUMNS, totals)},
    }
