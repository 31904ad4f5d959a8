"""Streaming aggregations over sales line items that may be redelivered or corrected later."""

from __future__ import annotations

from abc import abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StructType

from tillhouse import views
from tillhouse.functions.dates import hour_start, week_start
from tillhouse.functions.logic import all_not_null
from tillhouse.functions.money import to_decimal, round_to_cents
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.plans.current import business_date, get_location_parents
from tillhouse.scratch import materialize
from tillhouse.sources.keyed import IS_CHANGED, ID_RANGE, IS_STORED, KeyedTable
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.sources.tables import TableMetadata, PartitionPaths
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import SNAPSHOT_TS, layout
from tillhouse.streaming.job import BATCH_NO, StreamJob
from tillhouse.views import ID, TIME


class RunningTotals(StreamJob):
    """Updates totals incrementally from changes to a ledger, a state table of rows already counted.

    A batch takes effect when its totals are committed, with its batch ID and ledger parts in the
    commit metadata. If the batch is replayed after that, only the ledger needs to be committed.

    Attributes:
        summed: The additive measure columns of the totals. All other columns are grouping keys.
    """

    input_schema = views.SALES_HISTORY_SCHEMA
    ledger_schema: ClassVar[StructType]
    totals_schema: ClassVar[StructType]
    totals_partition: ClassVar[str | None] = None
    summed: ClassVar[tuple[str, ...]]

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        table = f"streams/{self.name}"
        self.ledger = KeyedTable(
            warehouse, f"{table}_ledger", self.ledger_schema, views.SALES.key
        )
        self.totals = warehouse.table(table, self.totals_schema, self.totals_partition)

    @abstractmethod
    def post(self, sales_df: DataFrame) -> tuple[PartitionPaths, DataFrame]:
        """Merge sales into the ledger; return its uncommitted parts and the deltas to the totals."""

    def fold(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.totals.note.get(BATCH_NO, -1):
            ledger_parts, deltas_df = self.post(
                batch_df.filter(all_not_null(*views.SALES.key))
            )
            metadata = {BATCH_NO: batch_id, "ledger_parts": ledger_parts}
            self._adjust(deltas_df.select(self.totals_schema.names), metadata)
        self.ledger.table.publish(self.totals.note["ledger_parts"])

    def _adjust(self, deltas_df: DataFrame, metadata: TableMetadata) -> None:
        """Apply deltas to the affected partitions, and drop groups with no line items left."""
        affected_parts = self.totals.parts_holding(deltas_df)
        updated_df = (
            union_by_name([self.totals.read(affected_parts), deltas_df])
            .groupBy(*(name for name in deltas_df.columns if name not in self.summed))
            .agg(*(F.sum(name).alias(name) for name in self.summed))
            .filter(F.col("line_count") > 0)
        )
        self.totals.swap(affected_parts, self.totals.write(updated_df), metadata)


class HourlySales(RunningTotals):
    """Counts line items and transactions per location and hour of sale.

    Redelivered line items are deduplicated. A line item corrected to another hour or location is
    counted in both the old and the new group.
    """

    name = "hourly_sales"
    ledger_schema = layout(txn_id=ID, item_id=ID, loc_id=ID, hour_start=TIME)
    totals_schema = layout(
        week=DateType(),
        loc_id=ID,
        hour_start=TIME,
        line_count=LongType(),
        txn_count=LongType(),
    )
    totals_partition = "week"
    summed = ("line_count", "txn_count")

    def post(self, sales_df: DataFrame) -> tuple[PartitionPaths, DataFrame]:
        # Emit two markers per row: one for the line item, one with a null item_id for its transaction.
        markers_df = sales_df.filter(F.isnotnull("txn_dt")).select(
            "txn_id",
            F.explode(F.array("item_id", F.lit(None))).alias("item_id"),
            "loc_id",
            hour_start("txn_dt").alias("hour_start"),
        )
        ledger_df = self.ledger.folded(markers_df, _deduplicate_markers)
        deltas_df = ledger_df.filter(IS_CHANGED).withColumns(
            {
                "week": week_start("hour_start"),
                "line_count": F.isnotnull("item_id").cast("long"),
                "txn_count": F.isnull("item_id").cast("long"),
            }
        )
        return self.ledger.parts_with_ranges(ledger_df), deltas_df

    def result(self) -> DataFrame:
        return self.totals.read().drop("week")


class RegionSales(RunningTotals):
    """Maintains daily sales per region. A correction retracts the line item's previous contribution.

    Args:
        regions: One row per `loc_id` with its `region_id`. The ledger stores the region that each
            line item was counted in, so retractions apply to that region even if this table changes.
    """

    name = "region_sales"
    ledger_schema = StructType([*views.SALES_HISTORY_SCHEMA, *layout(region_id=ID)])
    totals_schema = layout(
        region_id=ID,
        business_date=DateType(),
        line_count=LongType(),
        sales_amount=DecimalType(38, 8),
    )
    summed = ("line_count", "sales_amount")

    def __init__(self, warehouse: Warehouse, regions: DataFrame) -> None:
        super().__init__(warehouse)
        self._regions = regions

    @classmethod
    def using(cls, source: SnapshotFolder, warehouse: Warehouse) -> RegionSales:
        """Create the job from the current location-to-region mapping in the source's bridge table."""
        return cls(
            warehouse, materialize(get_location_parents(source, views.REGION_LOC))
        )

    def post(self, sales_df: DataFrame) -> tuple[PartitionPaths, DataFrame]:
        current_df = self.ledger.folded(
            sales_df, _get_current_lines, partial(_get_current_lines, hot=True)
        )
        changed_df = lookup_join(
            current_df.filter(IS_CHANGED).drop("region_id"), self._regions, "loc_id"
        )
        merged_df = union_by_name(
            [
                current_df.filter(~F.col(IS_CHANGED)),
                changed_df.hint("rebalance", ID_RANGE),
            ]
        )
        ledger = self.ledger.table
        parts = self.ledger.parts_with_ranges(merged_df)
        # Retract and re-add rewritten ranges in full. Sums are exact, so unchanged rows cancel out.
        added_df = ledger.read(dict(parts.items() - ledger.parts.items()))
        retracted_df = ledger.read(dict(ledger.parts.items() - parts.items()))
        return parts, union_by_name(
            [_to_signed_deltas(added_df, 1), _to_signed_deltas(retracted_df, -1)]
        )

    def result(self) -> DataFrame:
        return self.totals.read().withColumn(
            "sales_amount", round_to_cents("sales_amount")
        )


def _deduplicate_markers(marks: DataFrame) -> DataFrame:
    return marks.groupBy(marks.drop(IS_STORED).columns).agg(
        (~F.max(IS_STORED)).alias(IS_CHANGED)
    )


def _get_current_lines(rows: DataFrame, hot: bool = False) -> DataFrame:
    """Return each line item's distinct latest-snapshot rows, with `IS_CHANGED` set if any is new."""
    key = [ID_RANGE, *views.SALES.key]
    versions_df = rows.groupBy(*key, *views.SALES.attributes, SNAPSHOT_TS).agg(
        F.max(IS_STORED).alias(IS_STORED), F.max("region_id").alias("region_id")
    )
    ts_aggs = {
        "_newest": F.max(SNAPSHOT_TS),
        "_newest_unseen": F.max(F.when(~F.col(IS_STORED), F.col(SNAPSHOT_TS))),
    }
    if hot:
        max_ts_df = versions_df.groupBy(key).agg(
            *(agg.alias(name) for name, agg in ts_aggs.items())
        )
        with_max_ts_df = lookup_join(versions_df, max_ts_df, key, "inner")
    else:
        window = Window.partitionBy(key)
        with_max_ts_df = versions_df.withColumns(
            {name: agg.over(window) for name, agg in ts_aggs.items()}
        )
    current_df = with_max_ts_df.filter(F.col(SNAPSHOT_TS) == F.col("_newest"))
    return current_df.withColumn(IS_CHANGED, F.equal_null(*ts_aggs)).drop(
        IS_STORED, *ts_aggs
    )


def _to_signed_deltas(sales_df: DataFrame, sign: int) -> DataFrame:
    return sales_df.select(
        "region_id",
        business_date(),
        F.lit(sign).alias("line_count"),
        to_decimal(sign * F.col("sales_amount")).alias("sales_amount"),
    )
