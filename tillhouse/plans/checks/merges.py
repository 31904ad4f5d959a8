"""Checks for the classic merge rules: ambiguous matches, key collisions and reissued keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import targets, views
from tillhouse.functions.logic import all_not_null
from tillhouse.operators.ambiguity import find_ambiguous_matches
from tillhouse.operators.calendar import SnapshotCalendar
from tillhouse.operators.conform import accepted, conform_history
from tillhouse.operators.delivery import to_target_schema
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.matching import MATCH_KEY, concat_ids, with_match_key
from tillhouse.plans.loading.refresh import load_history
from tillhouse.plans.loading.star import load_location
from tillhouse.session import side_by_side
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.specs import SNAPSHOT_TS, View

BRIDGE_COLUMNS = ("loc_id", "parent_id", "parent_desc", "parent_flag")


def ambiguous_bridge_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find bridge rows that multiple rows in the next snapshot would update, with match counts.

    Any such row fails a merge keyed only on the parent id. Matches are counted without a
    self-join, since a single parent can cover half of all locations.
    """
    source = SnapshotFolder(spark, source_dir)
    bridge_rows = union_by_name(
        side_by_side(
            spark, (partial(_normalize_bridge, source, view) for view in views.BRIDGES)
        )
    )
    matches = _compare_with_next_snapshot(
        bridge_rows,
        keys=("table_name", "parent_id"),
        compared=("loc_id", "parent_desc", "parent_flag"),
    )
    return matches.select(
        "table_name", SNAPSHOT_TS, "parent_id", "loc_id", "changed_matches"
    )


def ambiguous_sales_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sales lines that multiple rows in the next snapshot would update, with match counts.

    Any such line makes the fact merge reject the entire snapshot. The usual cause is a correction
    that was sent twice. Lines are compared after conversion to the fact table schema.
    """
    fact = targets.SALES
    history = conform_history(
        SnapshotFolder(spark, source_dir).history(fact.view), fact.view
    )
    lines = with_match_key(accepted(to_target_schema(history, fact)), fact)
    lines = lines.withColumn("next_ts", SnapshotCalendar.of(lines).after(SNAPSHOT_TS))
    matches = _compare_with_next_snapshot(
        lines, keys=(MATCH_KEY,), compared=fact.tracked
    )
    return matches.select(SNAPSHOT_TS, MATCH_KEY, *fact.match_on, "changed_matches")


def sales_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find distinct (transaction, item) pairs whose ids concatenate to the same match key."""
    line_key = views.SALES.key
    sales = (
        SnapshotFolder(spark, source_dir)
        .history(views.SALES)
        .filter(all_not_null(*line_key))
    )
    pairs = sales.groupBy(*line_key).agg(F.min(SNAPSHOT_TS).alias("first_seen_ts"))
    # An n-character key has fewer than n possible splits, so window partitions stay small.
    key_window = Window.partitionBy(MATCH_KEY)
    return (
        pairs.withColumn(MATCH_KEY, concat_ids(*line_key))
        .select(
            *line_key,
            MATCH_KEY,
            F.count("*").over(key_window).alias("pair_count"),
            "first_seen_ts",
        )
        .filter(F.col("pair_count") > 1)
    )


def reissued_location_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the location dimension and find surrogate keys assigned to multiple locations.

    Joining on such a key causes row fan-out. A null id counts as one location.
    """
    id_count = F.count_distinct("loc_id") + F.bool_or(F.isnull("loc_id")).cast("long")
    return (
        load_location(spark, source_dir, warehouse_dir)
        .groupBy("loc_key")
        .agg(
            id_count.alias("id_count"),
            F.count("*").alias("row_count"),
            F.min("loc_id").alias("min_loc_id"),
            F.max("loc_id").alias("max_loc_id"),
        )
        .filter(F.col("id_count") > 1)
    )


def stale_sales_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load locations and sales, then count fact rows with incorrect dimension keys per location.

    The fact load generates `loc_key` by ranking instead of a dimension lookup, so it rarely
    references the right location. `day_key` is not updated when the date is corrected. Reports
    that join on these keys are wrong for the lines counted here.
    """
    warehouse = load_history(
        spark, source_dir, warehouse_dir, targets.LOCATION, targets.SALES
    )
    key_columns = ("loc_id", "loc_key")
    is_stale = ~F.equal_null("day_key", "txn_dt")
    lines = warehouse.read(targets.SALES).select(
        *key_columns, is_stale.alias("is_stale")
    )
    locations = (
        warehouse.read(targets.LOCATION)
        .select(*key_columns)
        .filter(all_not_null(*key_columns))
    )
    # Dimension rows have a null `is_stale`, so one shuffle both matches and counts the fact rows.
    key_stats = (
        union_by_name([lines, locations])
        .groupBy(*key_columns)
        .agg(
            F.count("is_stale").alias("lines"),
            F.count_if("is_stale").alias("stale_days"),
            F.bool_or(F.isnull("is_stale")).alias("has_member"),
        )
    )
    unmatched_count = F.when(F.col("has_member"), 0).otherwise(F.col("lines"))
    return (
        key_stats.filter(F.col("lines") > 0)
        .groupBy("loc_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("loc_key_count"),
            F.sum(unmatched_count).alias("wrong_loc_key_lines"),
            F.sum("stale_days").alias("stale_day_key_lines"),
        )
    )


def location_load_differences(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the location dimension with the classic and synced rules and return the differences.

    Figures for these locations change when a report migrates to the corrected star schema. Each
    is missing or duplicated on one side, or has different attributes or a different close flag.
    """
    classic = targets.LOCATION
    synced = targets.SYNCED_LOCATION
    warehouse = load_history(spark, source_dir, warehouse_dir, classic, synced)
    locations = union_by_name(
        warehouse.read(target).withColumn("is_synced", F.lit(target is synced))
        for target in (classic, synced)
    )
    attributes = F.struct(*classic.tracked)
    return (
        locations.filter(F.isnotnull("loc_id"))
        .groupBy("loc_id")
        .agg(
            F.count_if(~F.col("is_synced")).alias("classic_rows"),
            F.count_if("is_synced").alias("synced_rows"),
            (F.min(attributes) != F.max(attributes)).alias("attributes_differ"),
            (F.min("rec_close_flg") != F.max("rec_close_flg")).alias(
                "close_flag_differs"
            ),
        )
        .filter(
            "classic_rows <> synced_rows OR attributes_differ OR close_flag_differs"
        )
    )


def _normalize_bridge(source: SnapshotFolder, bridge: View) -> DataFrame:
    """Return a bridge's history with the common column names, plus `table_name` and `next_ts`."""
    bridge_rows = source.history(bridge).toDF(
        *BRIDGE_COLUMNS[: len(bridge.columns)], SNAPSHOT_TS
    )
    return bridge_rows.withColumns(
        {
            "table_name": F.lit(bridge.name),
            "next_ts": source.calendar(bridge).after(SNAPSHOT_TS),
        }
    )


def _compare_with_next_snapshot(
    df: DataFrame, keys: Sequence[str], compared: Sequence[str]
) -> DataFrame:
    """Find ambiguous matches between each snapshot (target) and the next (source) in one plan."""
    target_df = df.withColumn(SNAPSHOT_TS, F.col("next_ts"))
    return find_ambiguous_matches(target_df, df, (SNAPSHOT_TS, *keys), compared)
