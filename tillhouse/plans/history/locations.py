"""Location change history, which the SCD Type 1 dimension does not retain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from tillhouse import views
from tillhouse.functions.dates import OPEN_END_TS, timestamp_literal
from tillhouse.functions.logic import any_of
from tillhouse.functions.ordering import first_row
from tillhouse.operators.conform import conform_history
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import SNAPSHOT_TS


def location_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of location versions and their validity periods.

    A version ends when the attributes change or the location is missing from a snapshot. If a
    snapshot has multiple rows for a location, the one that sorts first is used.
    """
    source = SnapshotFolder(spark, source_dir)
    calendar = source.calendar(views.LOCATION)
    attributes = views.LOCATION.attributes
    states = (
        conform_history(source.history(views.LOCATION), views.LOCATION)
        .filter(F.isnotnull("loc_id"))
        .groupBy("loc_id", SNAPSHOT_TS)
        .agg(first_row(*attributes).alias("state"))
    )
    window = Window.partitionBy("loc_id").orderBy(SNAPSHOT_TS)
    is_consecutive = F.lag(SNAPSHOT_TS).over(window) == calendar.before(SNAPSHOT_TS)
    is_unchanged = F.lag("state").over(window) == F.col("state")
    versions = (
        states.withColumn(
            "starts_version", F.when(is_consecutive & is_unchanged, 0).otherwise(1)
        )
        .withColumn("version_no", F.sum("starts_version").over(window).cast("int"))
        .groupBy(
            "loc_id",
            "version_no",
            *(F.col("state")[name].alias(name) for name in attributes),
        )
        .agg(
            F.min(SNAPSHOT_TS).alias("valid_from"),
            calendar.after(F.max(SNAPSHOT_TS)).alias("ended"),
        )
        .withColumn("valid_to", F.coalesce("ended", timestamp_literal(OPEN_END_TS)))
        .withColumn("is_current", F.isnull("ended"))
        .drop("ended")
    )
    return Warehouse(spark, warehouse_dir).save("history/locations", versions)


def location_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return location attribute changes between consecutive snapshots, with values as strings.

    `missed_by_merge` flags updates in which every change was to or from null, which the classic
    merge does not detect. A location with conflicting rows in either snapshot is skipped.
    """
    source = SnapshotFolder(spark, source_dir)
    history = source.history(views.LOCATION)
    attributes = [
        field for field in history.schema if field.name not in ("loc_id", SNAPSHOT_TS)
    ]
    attribute_struct = F.struct(*(field.name for field in attributes))
    window = Window.partitionBy("loc_id").orderBy(SNAPSHOT_TS)
    transitions = (
        history.filter(F.isnotnull("loc_id"))
        .groupBy("loc_id", SNAPSHOT_TS)
        .agg(
            F.min(attribute_struct).alias("new"),
            F.max(attribute_struct).alias("highest"),
        )
        .filter(F.col("new") == F.col("highest"))
        .withColumns(
            {
                "old": F.lag("new").over(window),
                "old_ts": F.lag(SNAPSHOT_TS).over(window),
            }
        )
        .filter(F.col("old_ts") == source.calendar(views.LOCATION).before(SNAPSHOT_TS))
    )

    old, new = F.col("old"), F.col("new")
    detected_by_merge = any_of(
        old[field.name] != new[field.name] for field in attributes
    )
    comparisons = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            _format_as_string(old[field.name], field.dataType).alias("old_value"),
            _format_as_string(new[field.name], field.dataType).alias("new_value"),
            F.equal_null(old[field.name], new[field.name]).alias("same"),
        )
        for field in attributes
    ]
    return (
        transitions.filter(old != new)
        .select(
            "loc_id",
            SNAPSHOT_TS,
            F.inline(F.array(*comparisons)),
            F.when(detected_by_merge, False).otherwise(True).alias("missed_by_merge"),
        )
        .filter(~F.col("same"))
        .drop("same")
    )


def _format_as_string(value: Column, data_type: DataType) -> Column:
    """Cast to string, truncating timestamps to seconds. `date_format` would apply a time zone."""
    text = value.cast("string")
    return F.substring_index(text, ".", 1) if data_type == TimestampNTZType() else text
