"""Jobs that load the star schema and the legacy hierarchy using the classic merge rules.

Each job applies unprocessed source snapshots to its target table, oldest first, and returns the
target. Under these rules:

- Rows with over-length strings are quarantined. All others are merged, including duplicates and
  rows with null ids.
- A new row's surrogate key is the snapshot's maximum id plus the row's rank among the new rows.
- A change to or from null is not detected unless another column also changes.
- If two source rows would update the same target row, the snapshot inserts and updates nothing.
- Dimension rows missing from a snapshot are soft-deleted, unless the snapshot contains a null id.

`tillhouse.plans.loading.synced` maintains the same tables without these pitfalls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import targets
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.loading.audit import ROW_COUNT_COLUMNS, LoadAudit
from tillhouse.plans.loading.refresh import load_history, refresh
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import SNAPSHOT_TS, Target


def load_target(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, target: Target
) -> DataFrame:
    """Refresh one target and return its rows."""
    return load_history(spark, source_dir, warehouse_dir, target).read(target)


def load_location(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the location dimension: overwrite changes, insert new ids, soft-delete missing ones."""
    return load_target(spark, source_dir, warehouse_dir, targets.LOCATION)


def load_region(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the region dimension."""
    return load_target(spark, source_dir, warehouse_dir, targets.REGION)


def load_district(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the district dimension."""
    return load_target(spark, source_dir, warehouse_dir, targets.DISTRICT)


def load_channel(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sales channel dimension."""
    return load_target(spark, source_dir, warehouse_dir, targets.CHANNEL)


def load_area(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the location-to-area table, matched and keyed on the area only."""
    return load_target(spark, source_dir, warehouse_dir, targets.AREA)


def load_org_loc(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the location-to-organisation table, matched and keyed on the organisation only."""
    return load_target(spark, source_dir, warehouse_dir, targets.ORG_LOC)


def load_region_loc(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the location-to-region bridge table, matched and keyed on the region only."""
    return load_target(spark, source_dir, warehouse_dir, targets.REGION_LOC)


def load_district_loc(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the location-to-district bridge table, matched and keyed on the district only."""
    return load_target(spark, source_dir, warehouse_dir, targets.DISTRICT_LOC)


def load_channel_loc(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the location-to-channel bridge table, matched and keyed on the channel only."""
    return load_target(spark, source_dir, warehouse_dir, targets.CHANNEL_LOC)


def load_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the sales fact, using the concatenation of its two ids as the merge key.

    Updates overwrite a line's dates, location, type and measures. Its four keys are set only on
    insert, and lines are never deleted.
    """
    return load_target(spark, source_dir, warehouse_dir, targets.SALES)


def load_legacy_area(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the legacy area dimension. Only a name change updates or reactivates a row."""
    return load_target(spark, source_dir, warehouse_dir, targets.LEGACY_AREA)


def load_legacy_region(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the legacy region dimension, storing names in upper case."""
    return load_target(spark, source_dir, warehouse_dir, targets.LEGACY_REGION)


def load_legacy_district(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the legacy district dimension. A district's region is never updated after insert."""
    return load_target(spark, source_dir, warehouse_dir, targets.LEGACY_DISTRICT)


def load_legacy_location(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the legacy location dimension, including the stockholding indicator."""
    return load_target(spark, source_dir, warehouse_dir, targets.LEGACY_LOCATION)


def refresh_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land, stage and load all ten views for every snapshot, and summarise the target tables.

    Returns one row per target with its row count, soft-deleted row count, surrogate key statistics
    (distinct count, min and max) and number of failed merges.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    refresh(SnapshotFolder(spark, source_dir), warehouse)
    failed_merges_df = (
        LoadAudit(warehouse)
        .applied(targets.STAR_TARGETS)
        .groupBy("load_name")
        .agg(F.count_if("merge_failed").alias("failed_merges"))
    )
    summaries_df = union_by_name(
        _summarize_target(warehouse.read(target), target)
        for target in targets.STAR_TARGETS
    )
    return summaries_df.join(failed_merges_df, "load_name", "left").fillna(
        0, ["failed_merges"]
    )


def load_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the full star schema and return each load's audited row counts and merge status."""
    warehouse = load_history(spark, source_dir, warehouse_dir, *targets.STAR_TARGETS)
    audit_df = LoadAudit(warehouse).applied(targets.STAR_TARGETS)
    return audit_df.select(
        "load_name",
        SNAPSHOT_TS,
        "source_rows",
        "rejected_rows",
        "merge_failed",
        *ROW_COUNT_COLUMNS,
    )


def _summarize_target(df: DataFrame, target: Target) -> DataFrame:
    surrogate_key = target.ranked_keys[0].name
    return df.agg(
        F.lit(target.load_name).alias("load_name"),
        F.count("*").alias("row_count"),
        F.count_if(F.lit(False) if target.is_fact else "rec_close_flg").alias(
            "closed_rows"
        ),
        F.count_distinct(surrogate_key).alias("distinct_keys"),
        F.min(surrogate_key).alias("min_key"),
        F.max(surrogate_key).alias("max_key"),
    )
