"""Streaming ingestion of landed sales CSV records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import views
from tillhouse.functions.money import total
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.records import PARSE_ERROR
from tillhouse.plans.loading.landed_files import parse_view_records, get_record_tables
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob


class LandedSales(StreamJob):
    """Appends each record exactly once: to staging if it parses, else to quarantine with its error."""

    name = "landed_sales"
    input_schema = views.LANDED_RECORDS_SCHEMA

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.staging, self.quarantine = get_record_tables(
            warehouse, self.name, views.SALES
        )

    def fold(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_view_records(batch_df, views.SALES)
        valid_parts, invalid_parts = self.staging.write_diverting(
            parsed_df, F.isnotnull(PARSE_ERROR), self.quarantine, label=str(batch_id)
        )
        self.quarantine.swap((), invalid_parts)
        self.staging.swap((), valid_parts)

    def result(self) -> DataFrame:
        """Return the staged and quarantined row counts and the staged sales amount per file."""
        records_df = union_by_name([self.staging.read(), self.quarantine.read()])
        return records_df.groupBy("file_name").agg(
            F.count_if(F.isnull(PARSE_ERROR)).alias("staged_rows"),
            F.count(PARSE_ERROR).alias("quarantined_rows"),
            total("sales_amount").alias("sales_amount"),
        )
