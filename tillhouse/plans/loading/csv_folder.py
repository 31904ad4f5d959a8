"""Load a folder of CSV files into staging, accepting or rejecting each file as a whole."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse import views
from tillhouse.functions.money import total
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.records import PARSE_ERROR, parse_records
from tillhouse.plans.loading.extract import build_staging_metadata, get_staging_tables
from tillhouse.plans.loading.landed_files import POSITION_COLUMNS
from tillhouse.scratch import materialize
from tillhouse.sources.csv_records import read_records
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import View


def stage_csv_folder(
    warehouse: Warehouse,
    view: View | str,
    folder: str,
    snapshot_ts: datetime | None = None,
) -> DataFrame:
    """Overwrite a view's staging table with the CSV files in a folder and its subfolders.

    Each file's header is skipped, and `parse_records` maps fields to columns by position. A file
    with a malformed record or a type mismatch is marked `failed` and none of its records are
    staged. In the remaining files, records that exceed a text length limit go to
    `quarantine/<view>_csv`. The input files are not modified.

    Args:
        view: A view, or the case-insensitive name of one in `views.LIVE_VIEWS`.
        snapshot_ts: The effective timestamp for later loads. Defaults to the current time.

    Returns:
        The `audit/<view>_csv` table, with each file's `status` and control totals.
    """
    view = views.BY_NAME[view.lower()] if isinstance(view, str) else view
    is_data_row = F.col("line_no") > 1
    parse_error = F.col(PARSE_ERROR)
    parsed_df = materialize(
        parse_records(read_records(warehouse.spark, folder), view)
        .withColumn(PARSE_ERROR, F.when(is_data_row, parse_error))
        .withColumn("line_text", F.when(parse_error == "length", F.col("line_text")))
    )
    status = (
        F.when(F.bool_or(parse_error != "length"), "failed")
        .when(F.bool_or(is_data_row), "loaded")
        .otherwise("empty")
    )
    file_status_df = materialize(
        parsed_df.groupBy("file_name").agg(status.alias("status"))
    )
    loaded_files_df = file_status_df.filter(F.col("status") == "loaded").select(
        "file_name"
    )
    records_df = lookup_join(
        parsed_df.filter(is_data_row), loaded_files_df, "file_name", "left_semi"
    )

    too_long_df = records_df.filter(parse_error.isNotNull()).select(
        *POSITION_COLUMNS, "line_text", PARSE_ERROR
    )
    warehouse.save(f"quarantine/{view.name}_csv", too_long_df)
    staging, rejects = get_staging_tables(warehouse, view)
    staged_partitions = staging.write(
        records_df.filter(parse_error.isNull()).select(view.columns)
    )
    rejects.truncate()
    staging.publish(staged_partitions, build_staging_metadata(snapshot_ts))

    totals_df = records_df.groupBy("file_name").agg(*_control_totals(view))
    report_df = file_status_df.join(totals_df, "file_name", "left").fillna(0)
    audit_df = report_df.select(F.lit(view.name.upper()).alias("view_name"), "*")
    return warehouse.save(f"audit/{view.name}_csv", audit_df)


def _control_totals(view: View) -> list[Column]:
    """Return the per-file control total aggregates. Records with a parse error have null values."""

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in view.columns else F.lit(None)

    string_columns = [
        name for name, data_type in view.types.items() if data_type == StringType()
    ]
    char_count = sum(
        (F.coalesce(F.length(name), F.lit(0)) for name in string_columns), F.lit(0)
    )
    return [
        F.count_if(F.isnull(PARSE_ERROR)).alias("staged_rows"),
        F.count(PARSE_ERROR).alias("rejected_rows"),
        F.count_distinct(col_or_null("loc_id")).alias("loc_count"),
        F.sum(char_count).alias("text_chars"),
        total(col_or_null("sales_amount")).alias("sales_amount"),
    ]
