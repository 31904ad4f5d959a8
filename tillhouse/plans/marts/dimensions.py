"""Derived dimensions that the source does not provide directly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillhouse import views
from tillhouse.functions.dates import day_start, timestamp_literal, week_start
from tillhouse.functions.logic import all_not_null
from tillhouse.functions.ordering import first_row
from tillhouse.operators.calendar import (
    in_snapshots,
    parse_snapshot_metadata,
    build_snapshot_metadata,
)
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.operators.ranking import with_row_number
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import SNAPSHOT_TS, View, layout
from tillhouse.views import FLAG, ID, TIME

ITEMS_SCHEMA = layout(
    item_key=ID,
    item_id=ID,
    first_seen_ts=TIME,
    last_seen_ts=TIME,
    first_sold=DateType(),
    last_sold=DateType(),
    is_current=FLAG,
)


def build_item_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per item ever sold, with gapless surrogate keys from 1 in first-seen order.

    Unprocessed snapshots are merged incrementally into the stored dimension. New keys are only
    appended, so existing keys never change and no item is lost when the source drops old snapshots.
    """
    source = SnapshotFolder(spark, source_dir)
    table = Warehouse(spark, warehouse_dir).table("marts/items", ITEMS_SCHEMA)
    loaded_times = parse_snapshot_metadata(table.note)
    if pending_times := set(source.snapshot_times(views.SALES)) - loaded_times:
        sales_df = source.history(views.SALES).filter(
            in_snapshots(pending_times) & F.isnotnull("item_id")
        )
        snapshot_ts = F.col(SNAPSHOT_TS)
        business_date = F.to_date("business_dt")
        updates_df = sales_df.withColumns(
            {
                "first_seen_ts": snapshot_ts,
                "last_seen_ts": snapshot_ts,
                "first_sold": business_date,
                "last_sold": business_date,
            }
        )
        items_df = materialize(
            union_by_name([table.read(), updates_df])
            .groupBy("item_id")
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("item_key", "first_seen_ts", "first_sold")
                ),
                *(F.max(name).alias(name) for name in ("last_seen_ts", "last_sold")),
                (
                    F.max("last_seen_ts")
                    == timestamp_literal(max(loaded_times | pending_times))
                ).alias("is_current"),
            )
        )
        max_key = F.coalesce(items_df.agg(F.max("item_key")).scalar(), F.lit(0))
        new_items_df = with_row_number(
            items_df.filter(F.isnull("item_key")),
            ["first_seen_ts", "item_id"],
            "number",
        )
        inserts_df = new_items_df.withColumn("item_key", max_key + F.col("number"))
        dimension_df = union_by_name(
            [items_df.filter(F.isnotnull("item_key")), inserts_df]
        ).select(ITEMS_SCHEMA.names)
        table.publish(
            table.write(dimension_df),
            build_snapshot_metadata(loaded_times | pending_times),
        )
    return table.read()


def build_day_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the date dimension referenced by the fact table's `day_key`.

    It covers every day of each month that contains a transaction or business date. Reports can then
    show days without sales, and a POS terminal with a reset clock adds one month instead of decades.
    """
    sales_df = SnapshotFolder(spark, source_dir).history(views.SALES)
    dates_df = sales_df.select(
        F.to_date("txn_dt").alias("till"), F.to_date("business_dt").alias("trade")
    )
    distinct_dates_df = dates_df.unpivot(
        [], ["till", "trade"], "kind", "seen"
    ).distinct()
    month_dates = F.sequence(F.trunc("seen", "month"), F.last_day("seen"))
    is_trading_day = (F.col("kind") == "trade") & (
        F.col("seen") == F.col("calendar_date")
    )
    days_df = (
        distinct_dates_df.withColumn("calendar_date", F.explode(month_dates))
        .groupBy("calendar_date")
        .agg(F.bool_or(is_trading_day).alias("is_trading_day"))
        .select(
            day_start("calendar_date").alias("day_key"),
            "calendar_date",
            (F.weekday("calendar_date") + 1).alias("weekday_no"),
            week_start("calendar_date").alias("week_start"),
            F.trunc("calendar_date", "month").alias("month_start"),
            "is_trading_day",
        )
    )
    return Warehouse(spark, warehouse_dir).save("marts/days", days_df)


def infer_late_locations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write an inferred member for each location whose sales arrived before its dimension record.

    Each row has the snapshot that first referenced the location, the snapshot that resolved it (if
    any), and the number of distinct sales lines that arrived while it was unresolved.
    """
    source = SnapshotFolder(spark, source_dir)
    locations_df = source.history(views.LOCATION)
    resolved_df = locations_df.groupBy("loc_id").agg(
        F.min(SNAPSHOT_TS).alias("resolved_ts")
    )
    sales_df = source.history(views.SALES).filter(F.isnotnull("loc_id"))
    first_sales_df = sales_df.groupBy("loc_id").agg(
        F.min(SNAPSHOT_TS).alias("inferred_ts")
    )

    def is_unresolved_at(timestamp_column: str) -> Column:
        return F.isnull("resolved_ts") | (
            F.col(timestamp_column) < F.col("resolved_ts")
        )

    # Late-arriving locations are rare, so filter down to them before joining to sales.
    late_locations_df = materialize(
        first_sales_df.join(resolved_df, "loc_id", "left").filter(
            is_unresolved_at("inferred_ts")
        )
    )
    inferred_df = (
        lookup_join(sales_df, late_locations_df, "loc_id", "inner")
        .filter(is_unresolved_at(SNAPSHOT_TS))
        .groupBy(late_locations_df.columns)
        .agg(F.count_distinct(*views.SALES.key).alias("waiting_lines"))
    )
    return Warehouse(spark, warehouse_dir).save("marts/inferred_locations", inferred_df)


def flatten_location_hierarchy(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one wide row per location and snapshot, with its five parents and their descriptions.

    If the source has multiple names, parents or descriptions, the minimum is used, so joins to this
    table never fan out. Locations and their bridge tables are combined in a single aggregation.
    """
    bridges = views.BRIDGES
    lookups = list(views.PARENT_LOOKUPS.values())
    histories = SnapshotFolder(spark, source_dir).histories(
        [views.LOCATION, *bridges, *lookups]
    )
    locations_df = histories[views.LOCATION].withColumn("is_listed", F.lit(True))
    bridge_dfs = [
        histories[bridge].filter(F.isnotnull(views.parent_id(bridge)))
        for bridge in bridges
    ]
    hierarchy_df = (
        union_by_name([locations_df, *bridge_dfs])
        .filter(F.isnotnull("loc_id"))
        .groupBy(SNAPSHOT_TS, "loc_id")
        .agg(
            F.bool_or("is_listed").alias("is_listed"),
            F.min("loc_name").alias("loc_name"),
            *(
                first_row(*_inline_columns(bridge))[name].alias(name)
                for bridge in bridges
                for name in _inline_columns(bridge)
            ),
        )
        .filter("is_listed")
    )
    for view in lookups:
        id_column, desc_column = view.columns
        descriptions_df = (
            histories[view]
            .groupBy(SNAPSHOT_TS, id_column)
            .agg(F.min(desc_column).alias(desc_column))
        )
        hierarchy_df = lookup_join(
            hierarchy_df, descriptions_df, [SNAPSHOT_TS, id_column]
        )
    parent_columns = [name for bridge in bridges for name in _parent_columns(bridge)]
    hierarchy_df = hierarchy_df.select(
        SNAPSHOT_TS, "loc_id", "loc_name", *parent_columns
    )
    return Warehouse(spark, warehouse_dir).save(
        "marts/location_hierarchy", hierarchy_df
    )


def district_lineage_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group districts that have ever shared a location, directly or transitively.

    Each connected component keeps the same locations through every reorganisation, so its sales
    stay comparable over time. Its `group_id` is its minimum district id.
    """
    bridge_df = SnapshotFolder(spark, source_dir).history(views.DISTRICT_LOC)
    bridge_df = (
        bridge_df.filter(all_not_null("loc_id", "district_id"))
        .drop(SNAPSHOT_TS)
        .distinct()
    )
    # Linking a location's districts to the minimum one connects them without generating all pairs.
    min_districts_df = bridge_df.groupBy("loc_id").agg(
        F.min("district_id").alias("home_id")
    )
    edges_df = lookup_join(bridge_df, min_districts_df, "loc_id")
    components_df = find_connected_components(
        edges_df.select("district_id", "home_id")
    ).toDF("district_id", "root")

    location_count = F.count_if(F.col("district_id") == F.col("home_id")).alias(
        "locations"
    )
    districts_df = lookup_join(
        edges_df.groupBy("district_id").agg(location_count),
        components_df,
        "district_id",
    )
    districts_df = districts_df.withColumn(
        "group_id", F.coalesce("root", "district_id")
    )
    groups_df = districts_df.groupBy("group_id").agg(
        F.count("*").alias("district_count"), F.sum("locations").alias("loc_count")
    )
    return lookup_join(
        districts_df.select("district_id", "group_id"), groups_df, "group_id"
    )


def _parent_columns(bridge: View) -> tuple[str, str]:
    id_column = views.parent_id(bridge)
    return id_column, id_column.removesuffix("_id") + "_desc"


def _inline_columns(bridge: View) -> list[str]:
    return [name for name in _parent_columns(bridge) if name in bridge.columns]
