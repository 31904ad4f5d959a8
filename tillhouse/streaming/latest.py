"""Streaming jobs that keep the latest row per key, regardless of arrival order."""

from __future__ import annotations

from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import targets, views
from tillhouse.functions.logic import all_not_null
from tillhouse.functions.ordering import first_row
from tillhouse.operators.conform import accepted, conform_history, rejected
from tillhouse.operators.delivery import NULL_ID_REASON, to_target_schema
from tillhouse.session import side_by_side
from tillhouse.sources.keyed import IS_CHANGED, ID_RANGE, IS_STORED, KeyedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import REJECT_REASON, SNAPSHOT_TS, Target, layout
from tillhouse.streaming.job import StreamJob
from tillhouse.views import TEXT, TIME


class LatestRows(StreamJob):
    """Upserts the row with the latest `snapshot_ts` per key, breaking ties by lowest attribute values.

    The selection is a min aggregation, so arrival order, duplicates and batch boundaries do not
    affect it. Rows with a null ID or a string over its length limit go to `quarantine/<name>`.

    Attributes:
        like: The batch target whose column names, types and conversions are applied to the rows.
    """

    like: ClassVar[Target]

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        view = self.like.view
        column_types = {name: self.like.schema[name].dataType for name in view.columns}
        schema = layout(**column_types, first_seen_ts=TIME, last_seen_ts=TIME)
        self.latest = KeyedTable(warehouse, f"streams/{self.name}", schema, view.key)
        self.quarantine = warehouse.table(
            f"quarantine/{self.name}",
            layout(**view.types, snapshot_ts=TIME, reason=TEXT),
        )

    def fold(self, batch_df: DataFrame, batch_id: int) -> None:
        view = self.like.view
        reason = F.when(all_not_null(*view.key), F.col(REJECT_REASON)).otherwise(
            NULL_ID_REASON
        )
        conformed_df = conform_history(batch_df, view).withColumn(REJECT_REASON, reason)
        side_by_side(
            self.warehouse.spark,
            [
                partial(
                    self.quarantine.append, rejected(conformed_df), label=str(batch_id)
                ),
                partial(
                    self._upsert, accepted(to_target_schema(conformed_df, self.like))
                ),
            ],
        )

    def _upsert(self, df: DataFrame) -> None:
        snapshot_ts = F.col(SNAPSHOT_TS)
        incoming_df = df.withColumns(
            {"first_seen_ts": snapshot_ts, "last_seen_ts": snapshot_ts}
        )
        merged_df = self.latest.folded(incoming_df, self._newest)
        self.latest.table.publish(self.latest.parts_with_ranges(merged_df))

    def _newest(self, df: DataFrame) -> DataFrame:
        view = self.like.view
        row_state = F.struct(*view.attributes, "first_seen_ts", "last_seen_ts")
        latest_row = first_row(*view.attributes, newest="last_seen_ts")
        return (
            df.groupBy(ID_RANGE, *view.key)
            .agg(
                *(latest_row[name].alias(name) for name in view.attributes),
                F.min("first_seen_ts").alias("first_seen_ts"),
                F.max("last_seen_ts").alias("last_seen_ts"),
                F.max(F.when(F.col(IS_STORED), row_state)).alias("_before"),
            )
            .withColumn(IS_CHANGED, ~F.equal_null("_before", row_state))
            .drop("_before")
        )


class SalesUpsert(LatestRows):
    """Keeps the sales fact table current. A late-arriving older row never overwrites a newer one."""

    name = "sales"
    input_schema = views.SALES_HISTORY_SCHEMA
    like = targets.SALES

    def result(self) -> DataFrame:
        return self.latest.read().select(
            *views.SALES.columns,
            F.col("txn_dt").alias("day_key"),
            F.col("last_seen_ts").alias(SNAPSHOT_TS),
        )


class LocationDimension(LatestRows):
    """Keeps each location's latest attributes, closing locations missing from the latest snapshot.

    A snapshot may span micro-batches, so the close flag is computed at read time.
    """

    name = "locations"
    input_schema = views.LOCATION_HISTORY_SCHEMA
    like = targets.LOCATION

    def result(self) -> DataFrame:
        locations_df = self.latest.read()
        latest_snapshot_ts = locations_df.agg(F.max("last_seen_ts")).scalar()
        return locations_df.withColumn(
            "rec_close_flg", F.col("last_seen_ts") < latest_snapshot_ts
        )
