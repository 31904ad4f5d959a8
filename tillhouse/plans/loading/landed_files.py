"""Stage and audit the CSV files landed by an earlier export, which may contain invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import views
from tillhouse.functions.text import ascii_upper
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.records import PARSE_ERROR, PARSE_ERROR_TYPES, parse_records
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import View, layout
from tillhouse.views import TEXT

POSITION_COLUMNS = ("file_name", "line_no")

# The header row that the export writes for each view.
HEADERS = {
    views.SALES: "TXN_DT,BUSINESS_DT,TXN_ID,ITEM_ID,LOC_ID,TXN_TYP,"
    "SALES_AMOUNT,SALES_QUANTITY,SALES_COST,SALES_DISCOUNT",
    views.LOCATION: "LOC_ID,LOC_NAME,LOC_DESC,LOC_IS_ACTIVE_FLG,LOC_START_DATE,LOC_IS_OPEN",
}


def parse_view_records(records: DataFrame, view: View) -> DataFrame:
    """Parse a view's non-header records into typed columns, with any parse error in `problem`."""
    return parse_records(
        _filter_view_records(records, view).filter(F.col("line_no") > 1), view
    )


def get_record_tables(
    warehouse: Warehouse, name: str, view: View
) -> tuple[Table, Table]:
    """Get or create the staging table for valid records and the quarantine for invalid ones."""
    position_types = {
        column: views.LANDED_RECORDS_SCHEMA[column].dataType
        for column in POSITION_COLUMNS
    }
    return (
        warehouse.table(f"staging/{name}", layout(**position_types, **view.types)),
        warehouse.table(
            f"quarantine/{name}", layout(**position_types, line_text=TEXT, problem=TEXT)
        ),
    )


def stage_files(warehouse: Warehouse, records: DataFrame, view: View) -> DataFrame:
    """Overwrite a view's file staging and quarantine tables, parsing each record once.

    Returns the union of both tables, with each record's position, values and `problem`.
    """
    parsed_df = parse_view_records(records, view)
    staging, quarantine = get_record_tables(warehouse, f"{view.name}_files", view)
    valid_partitions, invalid_partitions = staging.write_diverting(
        parsed_df, F.isnotnull(PARSE_ERROR), quarantine
    )
    quarantine.publish(invalid_partitions)
    staging.publish(valid_partitions)
    return union_by_name([staging.read(), quarantine.read().drop("line_text")])


def stage_sales_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the landed sales files by column position, and quarantine invalid records."""
    records = SnapshotFolder(spark, source_dir).table(views.LANDED_RECORDS_TABLE)
    return stage_files(Warehouse(spark, warehouse_dir), records, views.SALES)


def stage_location_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the landed location files by column position, and quarantine invalid records."""
    records = SnapshotFolder(spark, source_dir).table(views.LANDED_RECORDS_TABLE)
    return stage_files(Warehouse(spark, warehouse_dir), records, views.LOCATION)


def audit_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each landed file would pass an all-or-nothing load.

    Includes error counts by type and the line number of the first error. A header mismatch is
    reported but does not block a load, since columns are mapped by position.
    """
    records = SnapshotFolder(spark, source_dir).table(views.LANDED_RECORDS_TABLE)
    line_no = F.col("line_no")
    parse_error = F.col(PARSE_ERROR)
    validation_df = union_by_name(
        parse_records(_filter_view_records(records, view), view).select(
            "view_name",
            *POSITION_COLUMNS,
            ((line_no == 1) & (ascii_upper("line_text") == header)).alias(
                "is_known_header"
            ),
            F.when(line_no > 1, parse_error).alias(PARSE_ERROR),
        )
        for view, header in HEADERS.items()
    )
    return validation_df.groupBy("view_name", "file_name").agg(
        F.count_if(line_no > 1).alias("record_count"),
        F.bool_or("is_known_header").alias("header_matches"),
        *(
            F.count_if(parse_error == error_type).alias(f"{error_type}_errors")
            for error_type in PARSE_ERROR_TYPES
        ),
        F.min(F.when(parse_error.isNotNull(), line_no)).alias("first_error_line"),
        (F.count(parse_error) == 0).alias("loadable"),
    )


def _filter_view_records(records: DataFrame, view: View) -> DataFrame:
    return records.filter(F.col("view_name") == view.name.upper())
