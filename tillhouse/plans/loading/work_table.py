"""The sales work table: sales lines from every snapshot, cast for downstream transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from tillhouse import views
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.conform import (
    accepted,
    conform_snapshot,
    conform_history,
    rejected,
)
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import SNAPSHOT_TS, layout

SCHEMA = layout(
    **{**views.SALES.types, "txn_dt": DateType(), "business_dt": DateType()},
    loaded_ts=views.TIME,
)


def append_sales_work_table(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Truncate the work table, then append each sales snapshot to it by column position.

    Casting to the table's schema truncates timestamps to dates and rounds quantities. Lines with an
    over-length transaction type are quarantined. Appends never rewrite existing rows.
    """
    source = SnapshotFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    rejected_df = rejected(conform_history(source.history(views.SALES), views.SALES))
    warehouse.save("quarantine/sales_work", rejected_df)

    work_table = warehouse.table("work/sales", SCHEMA)
    work_table.truncate()
    for time in source.snapshot_times(views.SALES):
        valid_df = accepted(
            conform_snapshot(source.snapshot(views.SALES, time), views.SALES)
        )
        work_table.append(valid_df.withColumn(SNAPSHOT_TS, timestamp_literal(time)))
    return work_table.read()
