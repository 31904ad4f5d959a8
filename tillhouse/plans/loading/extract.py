"""Full extracts of source views into typed staging tables, via landed CSV files."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import views
from tillhouse.errors import MissingTableError
from tillhouse.functions.dates import utc_now
from tillhouse.operators.calendar import (
    parse_snapshot_metadata,
    build_snapshot_metadata,
)
from tillhouse.operators.conform import accepted, cast_by_position, conform_snapshot
from tillhouse.operators.joins import union_by_name
from tillhouse.sources.database import Database
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.sources.tables import TableMetadata, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import REJECT_REASON, View, layout


class StagedSnapshot(NamedTuple):
    """The accepted and rejected rows of a view's latest extract, with its snapshot timestamp."""

    view: View
    accepted: DataFrame
    rejected: DataFrame
    time: datetime

    def conformed(self) -> DataFrame:
        """Conform staged rows to the view by position, and union the rejects for quarantining."""
        return union_by_name(
            [conform_snapshot(self.accepted, self.view), self.rejected]
        )


def extract_snapshot(
    warehouse: Warehouse,
    view: View,
    snapshot_df: DataFrame,
    snapshot_ts: datetime | None = None,
) -> DataFrame:
    """Land a snapshot as CSV, then overwrite `staging/<view>` and `rejects/<view>` from the files.

    Duplicates and nulls are preserved. Rows that exceed a text length limit are rejected. A column
    count or type mismatch fails the run and leaves both tables unchanged. No shuffle is needed.
    `snapshot_ts` defaults to the current time and is stored for loads that read staging later.

    Returns the union of both tables. Rejected rows have a non-null `reason`.
    """
    landing = warehouse.landing(view.name, view.columns)
    landing.replace(snapshot_df)
    conformed_df = conform_snapshot(landing.read(), view)

    staging, rejects = get_staging_tables(warehouse, view)
    staged_partitions, rejected_partitions = staging.write_diverting(
        conformed_df, F.isnotnull(REJECT_REASON), rejects
    )
    rejects.publish(rejected_partitions)
    staging.publish(staged_partitions, build_staging_metadata(snapshot_ts))
    return union_by_name([staging.read(), rejects.read()])


def get_staging_tables(warehouse: Warehouse, view: View) -> tuple[Table, Table]:
    """Return a view's staging and rejects tables, creating them if they do not exist."""
    return warehouse.table(
        f"staging/{view.name}", layout(**view.types)
    ), _get_rejects_table(warehouse, view)


def build_staging_metadata(snapshot_ts: datetime | None) -> TableMetadata:
    return build_snapshot_metadata([snapshot_ts or utc_now()])


def read_staged(warehouse: Warehouse, view: View) -> StagedSnapshot:
    """Read a view's staged snapshot, or raise `MissingTableError` if it has never been staged."""
    staging = warehouse.table(f"staging/{view.name}")
    if staging.version == 1:
        raise MissingTableError(f"no extract of {view.name} has finished")
    snapshot_ts = max(parse_snapshot_metadata(staging.note), default=utc_now())
    return StagedSnapshot(
        view, staging.read(), _get_rejects_table(warehouse, view).read(), snapshot_ts
    )


def _get_rejects_table(warehouse: Warehouse, view: View) -> Table:
    return warehouse.table(
        f"rejects/{view.name}", layout(**view.types, reason=views.TEXT)
    )


def land_from_database(
    warehouse: Warehouse, database: Database, view: View
) -> DataFrame:
    """Read a view over parallel connections and land all of its columns, regardless of schema.

    Returns the landed rows with the database's column types and lowercase column names.
    """
    source_df = database.snapshot(view)
    schema = layout(
        **{field.name.lower(): field.dataType for field in source_df.schema}
    )
    landing = warehouse.landing(view.name, schema.names)
    landing.replace(source_df)
    return cast_by_position(landing.read(), schema)


def extract_latest_snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, view: View
) -> DataFrame:
    """Extract a view's latest snapshot and return the staged rows."""
    source = SnapshotFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return accepted(
        extract_snapshot(
            warehouse, view, source.snapshot(view), source.calendar(view).newest
        )
    )


def extract_location(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the locations, casting their two flags to booleans."""
    return extract_latest_snapshot(spark, source_dir, warehouse_dir, views.LOCATION)


def extract_region(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the regions."""
    return extract_latest_snapshot(spark, source_dir, warehouse_dir, views.REGION)


def extract_district(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the districts."""
    return extract_latest_snapshot(spark, source_dir, warehouse_dir, views.DISTRICT)


def extract_channel(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the sales channels."""
    return extract_latest_snapshot(spark, source_dir, warehouse_dir, views.CHANNEL)


def extract_area(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the location-to-area mappings, with the area's description and flag."""
    return extract_latest_snapshot(spark, source_dir, warehouse_dir, views.AREA)


def extract_org_loc(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the location-to-organisation mappings, with their description and flag."""
    return extract_latest_snapshot(spark, source_dir, warehouse_dir, views.ORG_LOC)


def extract_region_loc(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the location-to-region mappings."""
    return extract_latest_snapshot(spark, source_dir, warehouse_dir, views.REGION_LOC)


def extract_district_loc(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the location-to-district mappings."""
    return extract_latest_snapshot(spark, source_dir, warehouse_dir, views.DISTRICT_LOC)


def extract_channel_loc(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the location-to-channel mappings."""
    return extract_latest_snapshot(spark, source_dir, warehouse_dir, views.CHANNEL_LOC)


def extract_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the sales lines, with quantities rounded to whole units."""
    return extract_latest_snapshot(spark, source_dir, warehouse_dir, views.SALES)
