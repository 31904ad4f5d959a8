"""Sales marts and reports, all built from the source's current sales lines, including returns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import views
from tillhouse.functions.dates import week_start
from tillhouse.functions.logic import any_of, all_not_null
from tillhouse.functions.money import to_decimal, round_to_cents, total
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.current import (
    business_date,
    get_current_lines,
    with_location_parents,
)
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import SNAPSHOT_TS
from tillhouse.views import MEASURE_COLUMNS


def publish_sales_mart(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write current sales lines with their five location parent IDs, partitioned by business date.

    Readers see the previous version of the mart until the write completes.
    """
    source = SnapshotFolder(spark, source_dir)
    lines_df = get_current_lines(source, warehouse_dir)
    mart_df = with_location_parents(lines_df, source, *views.BRIDGES).select(
        business_date(),
        *views.SALES.key,
        "loc_id",
        *map(views.parent_id, views.BRIDGES),
        "txn_typ",
        *MEASURE_COLUMNS,
    )
    return Warehouse(spark, warehouse_dir).save(
        "marts/sales", mart_df, partition_by="business_date"
    )


def daily_location_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily totals per location, with a rolling 7-day sum and a 7-day lag of sales amount."""
    daily_df = (
        get_current_lines(SnapshotFolder(spark, source_dir), warehouse_dir)
        .filter(F.isnotnull("business_dt"))
        .groupBy("loc_id", business_date())
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("txn_id").alias("txn_count"),
            *(total(name).alias(name) for name in MEASURE_COLUMNS),
        )
    )
    # Already aggregated to one row per location and day, so busy locations do not skew the window.
    date_window = Window.partitionBy("loc_id").orderBy(F.unix_date("business_date"))
    daily_df = daily_df.withColumns(
        {
            "amount_7d": round_to_cents(
                F.sum(to_decimal("sales_amount")).over(date_window.rangeBetween(-6, 0))
            ),
            "amount_week_ago": F.max("sales_amount").over(
                date_window.rangeBetween(-7, -7)
            ),
        }
    )
    return Warehouse(spark, warehouse_dir).save("marts/daily_location_sales", daily_df)


def transaction_baskets(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per transaction with its totals.

    `consistent` is false if its lines have conflicting locations, types or business dates.
    """
    header_columns = ("loc_id", "txn_typ", "business_date")
    has_conflict = any_of(F.min(name) != F.max(name) for name in header_columns)
    baskets_df = (
        get_current_lines(SnapshotFolder(spark, source_dir), warehouse_dir)
        .select("*", business_date())
        .groupBy("txn_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("txn_dt", "business_date", "loc_id")
            ),
            F.count("*").alias("line_count"),
            F.count_distinct("item_id").alias("item_count"),
            *(total(name).alias(name) for name in MEASURE_COLUMNS),
            F.when(has_conflict, False).otherwise(True).alias("consistent"),
        )
    )
    return Warehouse(spark, warehouse_dir).save("marts/transactions", baskets_df)


def sales_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales and margin by location, district and region, with a grand total.

    The margin covers only lines that have both an amount and a cost.
    """
    source = SnapshotFolder(spark, source_dir)
    baskets_df = (
        get_current_lines(source)
        .groupBy("loc_id", "txn_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(to_decimal("sales_amount")).alias("amount"),
            F.sum(to_decimal("sales_amount") - to_decimal("sales_cost")).alias(
                "margin"
            ),
        )
    )
    return _aggregate_subtotals(
        with_location_parents(baskets_df, source, views.REGION_LOC, views.DISTRICT_LOC),
        {
            "location": ("region_id", "district_id", "loc_id"),
            "district": ("region_id", "district_id"),
            "region": ("region_id",),
            "total": (),
        },
        line_count=F.sum("lines"),
        txn_count=F.count_distinct("txn_id"),
        sales_amount=round_to_cents(F.sum("amount")),
        margin=round_to_cents(F.sum("margin")),
    )


def channel_org_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate weekly sales and discounts by channel and organisation, with all subtotals."""
    source = SnapshotFolder(spark, source_dir)
    baskets_df = (
        get_current_lines(source)
        .groupBy(week_start("business_dt").alias("week_start"), "loc_id", "txn_id")
        .agg(
            F.sum(to_decimal("sales_amount")).alias("amount"),
            F.sum(to_decimal("sales_discount")).alias("discount"),
        )
    )
    return _aggregate_subtotals(
        with_location_parents(baskets_df, source, views.CHANNEL_LOC, views.ORG_LOC),
        {
            "channel_org": ("channel_id", "org_id"),
            "channel": ("channel_id",),
            "org": ("org_id",),
            "total": (),
        },
        within=("week_start",),
        txn_count=F.count_distinct("txn_id"),
        loc_count=F.count_distinct("loc_id"),
        sales_amount=round_to_cents(F.sum("amount")),
        sales_discount=round_to_cents(F.sum("discount")),
    )


def top_items_per_region(
    spark: SparkSession, source_dir: str, items: int = 10
) -> DataFrame:
    """Return the top items by sales amount per region and week, breaking ties by lowest item ID.

    Spark applies the limit in every task before the shuffle, so no task sorts a whole region.
    """
    source = SnapshotFolder(spark, source_dir)
    rank_window = Window.partitionBy("region_id", "week_start").orderBy(
        F.desc("sales_amount"), "item_id"
    )
    return (
        with_location_parents(get_current_lines(source), source, views.REGION_LOC)
        .groupBy("region_id", week_start("business_dt").alias("week_start"), "item_id")
        .agg(total("sales_amount").alias("sales_amount"))
        .withColumn("item_rank", F.row_number().over(rank_window))
        .filter(F.col("item_rank") <= items)
        .select("region_id", "week_start", "item_rank", "item_id", "sales_amount")
    )


def district_sales_as_was(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by the location's district at the time of sale and its current district.

    Sales that predate a location's first assignment, or have no timestamp, use that first district.
    The as-of lookup joins each line to one small history array per location, so there is no fan-out.
    """
    source = SnapshotFolder(spark, source_dir)
    history_window = Window.partitionBy("loc_id").orderBy(SNAPSHOT_TS)
    district_history_df = (
        source.history(views.DISTRICT_LOC)
        .filter(all_not_null("loc_id", "district_id"))
        .groupBy("loc_id", SNAPSHOT_TS)
        .agg(F.min("district_id").alias("district_id"))
        .withColumn("before", F.lag("district_id").over(history_window))
        .filter(~F.equal_null("district_id", "before"))
        .groupBy("loc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(SNAPSHOT_TS, "district_id"))).alias(
                "moves"
            )
        )
    )
    prior_assignments = F.filter(
        "moves", lambda assignment: assignment[SNAPSHOT_TS] <= F.col("txn_dt")
    )
    as_of_assignment = F.try_element_at(
        "moves", F.greatest(F.array_size(prior_assignments), F.lit(1))
    )
    current_assignment = F.try_element_at("moves", F.lit(-1))
    return (
        lookup_join(get_current_lines(source), district_history_df, "loc_id")
        .withColumns(
            {
                "district_then": as_of_assignment["district_id"],
                "district_now": current_assignment["district_id"],
            }
        )
        .groupBy("district_then", "district_now")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("loc_id").alias("loc_count"),
            total("sales_amount").alias("sales_amount"),
        )
    )


def _aggregate_subtotals(
    df: DataFrame,
    grains: Mapping[str, Sequence[str]],
    within: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Aggregate grouping sets in one pass, labelled by `grain`. List the finest grain first."""
    id_columns = next(iter(grains.values()))
    # `grouping_id` is a bitmask of the rolled-up columns, with the last column as the lowest bit.
    grain_masks = {
        name: sum(
            2**bit
            for bit, column in enumerate(reversed(id_columns))
            if column not in group_columns
        )
        for name, group_columns in grains.items()
    }
    grouping_id = F.grouping_id()
    grain = F.coalesce(
        *(F.when(grouping_id == mask, name) for name, mask in grain_masks.items())
    )
    return (
        df.groupingSets(
            [(*within, *group_columns) for group_columns in grains.values()],
            *within,
            *id_columns,
        )
        .agg(
            grain.alias("grain"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(*within, "grain", *id_columns, *measures)
    )
