"""Build the sales history from the source view and backfill it from landed files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.operators.conform import accepted, conform_history
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.current import follow_snapshots
from tillhouse.plans.loading.landed_files import stage_files
from tillhouse.scratch import materialize
from tillhouse.session import side_by_side
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import SNAPSHOT_TS, layout
from tillhouse.views import LANDED_RECORDS_TABLE, SALES, TEXT, TIME

# `snapshot_ts` is null for lines backfilled from files.
LINES_SCHEMA = layout(**SALES.types, snapshot_ts=TIME, origin=TEXT)


def backfill_sales_from_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the sales history with lines that exist only in the landed files.

    The view takes precedence: a file line is added only if its transaction and item never appeared
    in the view. Lines already in the history are skipped, so repeated uploads and reruns are
    idempotent. Invalid records are quarantined. The view's snapshots are read incrementally, so
    its lines are retained after their snapshots expire from the source.
    """
    source = SnapshotFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    history = KeyedTable(warehouse, "history/sales_lines", LINES_SCHEMA, SALES.key)
    accepted_df = accepted(conform_history(source.history(SALES), SALES))
    view_lines_df = accepted_df.withColumn("origin", F.lit("view"))
    staged_df, _ = side_by_side(
        spark,
        [
            partial(stage_files, warehouse, source.table(LANDED_RECORDS_TABLE), SALES),
            partial(
                follow_snapshots, history, view_lines_df, source.snapshot_times(SALES)
            ),
        ],
    )

    landed_df = staged_df.filter(all_not_null(*SALES.key)).select(SALES.columns)
    existing_df = history.near(landed_df)
    is_from_view = F.col("origin") == "view"
    backfilled_df = existing_df.filter(~is_from_view)
    new_df = lookup_join(
        landed_df.distinct(),
        backfilled_df,
        SALES.columns,
        "left_anti",
        match_nulls=True,
    )
    view_keys_df = existing_df.filter(is_from_view).select(*SALES.key).distinct()
    missing_df = materialize(lookup_join(new_df, view_keys_df, SALES.key, "left_anti"))
    if not missing_df.isEmpty():
        history.table.publish(
            history.parts_with_added(missing_df.withColumn("origin", F.lit("file")))
        )
    return history.read().drop(SNAPSHOT_TS)
