"""Change data capture between sales snapshots, which the fact table does not record.

Both output tables track their processed snapshots in metadata, so later runs are incremental.
"""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import views
from tillhouse.errors import MissingSnapshotError
from tillhouse.functions.dates import OPEN_END_TS, timestamp_literal
from tillhouse.functions.logic import all_not_null
from tillhouse.functions.money import total
from tillhouse.operators.calendar import (
    SnapshotCalendar,
    in_snapshots,
    parse_snapshot_metadata,
    build_snapshot_metadata,
)
from tillhouse.operators.joins import union_by_name
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import SNAPSHOT_TS, layout
from tillhouse.views import FLAG, ID, MEASURE, TEXT, TIME

CHANGE_FEED_TABLE = "history/sales_changes"
CHANGES_SCHEMA = layout(
    snapshot_ts=TIME,
    txn_id=ID,
    item_id=ID,
    change_type=TEXT,
    amount_before=MEASURE,
    amount_after=MEASURE,
)
STATUS_SCHEMA = layout(
    txn_id=ID,
    first_seen_ts=TIME,
    last_seen_ts=TIME,
    business_dt=TIME,
    rec_close_flg=FLAG,
    rec_end_ts=TIME,
    close_reason=TEXT,
)

# Number of trading days before each snapshot that the sales view retains.
VIEW_RETENTION_DAYS = 42


def sales_change_feed(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the lines inserted, updated or deleted in each snapshot, with their amounts.

    Lines are compared as sets of distinct rows, so exact duplicates are not changes. The feed is
    partitioned by snapshot, so consumers can read, and `upsert_change_feed` can rebuild, a single
    partition. A late-arriving snapshot also triggers a rebuild of the next snapshot's changes.
    """
    source = SnapshotFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    processed = parse_snapshot_metadata(
        warehouse.table(CHANGE_FEED_TABLE, CHANGES_SCHEMA, SNAPSHOT_TS).note
    )
    if pending := set(source.snapshot_times(views.SALES)) - processed:
        snapshot_pairs = pairwise(sorted(pending | processed))
        successors = {later for earlier, later in snapshot_pairs if earlier in pending}
        upsert_change_feed(source, warehouse, *(pending | successors))
    return warehouse.table(CHANGE_FEED_TABLE).read()


def upsert_change_feed(
    source: SnapshotFolder, warehouse: Warehouse, *times: datetime
) -> None:
    """Upsert the feed partitions for `times`, reading only those snapshots and their predecessors.

    Raises `MissingSnapshotError` without writing if the source no longer has a required snapshot.
    """
    feed = warehouse.table(CHANGE_FEED_TABLE, CHANGES_SCHEMA, SNAPSHOT_TS)
    available = set(source.snapshot_times(views.SALES))
    processed = parse_snapshot_metadata(feed.note)
    calendar = SnapshotCalendar(sorted(available | processed))
    required = {
        *times,
        *(earlier for earlier, later in pairwise(calendar.times) if later in times),
    }
    if missing := required - available:
        raise MissingSnapshotError(
            f"the change feed needs the sales snapshot of {min(missing)}"
        )

    sales = source.history(views.SALES).filter(in_snapshots(required))
    changes = (
        _compute_changes(sales, calendar)
        .filter(in_snapshots(times))
        .hint("rebalance", SNAPSHOT_TS)
    )
    stale_partitions = [
        partition
        for partition in feed.parts
        if datetime.fromisoformat(partition) in times
    ]
    feed.swap(
        stale_partitions,
        feed.write(changes),
        build_snapshot_metadata({*processed, *times}),
    )


def soft_close_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the status of every known transaction, soft-deleting those no longer in the source.

    The close reason is `aged_out` if the business date fell outside the view's retention window,
    and `voided` otherwise. A transaction that reappears is reopened. Rows are never hard-deleted,
    even if the source no longer retains the snapshots that contained them.
    """
    source = SnapshotFolder(spark, source_dir)
    table = Warehouse(spark, warehouse_dir).table(
        "history/transaction_status", STATUS_SCHEMA
    )
    if pending := set(source.snapshot_times(views.SALES)) - parse_snapshot_metadata(
        table.note
    ):
        calendar = SnapshotCalendar(
            sorted(pending | parse_snapshot_metadata(table.note))
        )
        new_rows = (
            source.history(views.SALES)
            .filter(in_snapshots(pending) & F.isnotnull("txn_id"))
            .withColumns(
                {
                    "first_seen_ts": F.col(SNAPSHOT_TS),
                    "last_seen_ts": F.col(SNAPSHOT_TS),
                }
            )
        )
        status = _build_transaction_status(
            union_by_name([table.read(), new_rows]), calendar
        )
        table.publish(table.write(status), build_snapshot_metadata(calendar.times))
    return table.read().drop("business_dt")


def _build_transaction_status(df: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Return one row per transaction, with the maximum `business_dt` from its latest snapshot."""
    closed_at = calendar.after("last_seen_ts")
    aged_out = (
        F.datediff(F.to_date(closed_at), F.to_date("business_dt")) > VIEW_RETENTION_DAYS
    )
    return (
        df.groupBy("txn_id")
        .agg(
            F.min("first_seen_ts").alias("first_seen_ts"),
            F.max(F.struct("last_seen_ts", "business_dt")).alias("last"),
        )
        .select("txn_id", "first_seen_ts", "last.*")
        .withColumns(
            {
                "rec_close_flg": closed_at.isNotNull(),
                "rec_end_ts": F.coalesce(closed_at, timestamp_literal(OPEN_END_TS)),
                "close_reason": F.when(aged_out, "aged_out").when(
                    closed_at.isNotNull(), "voided"
                ),
            }
        )
    )


def _compute_changes(sales: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Diff each snapshot against its predecessor using two aggregations and no join.

    Collects the snapshots that contain each distinct row, then explodes the row to those
    snapshots and their immediate successors, where it may have been deleted.
    """
    line_key = views.SALES.key
    row_snapshots = F.col("held_in")
    snapshot_ts = F.col(SNAPSHOT_TS)
    snapshots_to_diff = F.array_compact(
        F.array_union(row_snapshots, F.transform(row_snapshots, calendar.after))
    )
    in_previous = F.coalesce(
        F.array_contains(row_snapshots, calendar.before(snapshot_ts)), F.lit(False)
    )
    presence = (
        sales.filter(all_not_null(*line_key))
        .groupBy(*views.SALES.columns)
        .agg(F.collect_set(SNAPSHOT_TS).alias("held_in"))
        .withColumn(SNAPSHOT_TS, F.explode(snapshots_to_diff))
        .withColumns(
            {
                "before": in_previous,
                "after": F.array_contains(row_snapshots, snapshot_ts),
            }
        )
    )
    change_type = (
        F.when(~F.bool_or("before"), "insert")
        .when(~F.bool_or("after"), "delete")
        .when(F.bool_or(F.col("before") != F.col("after")), "update")
    )
    return (
        presence.groupBy(SNAPSHOT_TS, *line_key)
        .agg(
            change_type.alias("change_type"),
            _aggregate_amount("before"),
            _aggregate_amount("after"),
        )
        .filter(F.isnotnull("change_type"))
    )


def _aggregate_amount(side: str) -> Column:
    amount = total(F.when(F.col(side), F.col("sales_amount")))
    return F.when(F.bool_or(side), amount).alias(f"amount_{side}")
