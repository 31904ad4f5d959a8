"""Approximate control totals using fixed-size sketches to avoid a full shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import views
from tillhouse.functions.money import total
from tillhouse.operators.calendar import SnapshotCalendar
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.current import business_date, get_current_lines
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.specs import SNAPSHOT_TS

# Theta sketches retain the 2**13 smallest hashes. Counts are exact up to that cardinality and have
# a relative error of about 1.1% above it.
SKETCH_BITS = 13

# The quantile rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000

# Counters per potential hot key. Keeps the frequent-items sketch error below 10% of the requested
# share.
COUNTERS_PER_HOT_KEY = 40

# Columns used as shuffle keys in merges and surrogate key ranking.
SHUFFLE_KEYS = {
    views.SALES: ("txn_id", "item_id", "loc_id"),
    **{bridge: (views.parent_id(bridge),) for bridge in views.BRIDGES},
}


def approx_distinct_sales_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct transactions, items and locations per business date and per snapshot.

    Each row is sketched once at the daily grain. Snapshot totals merge the daily sketches.
    """
    metric_columns = {
        "approx_txns": "txn_id",
        "approx_items": "item_id",
        "approx_locations": "loc_id",
    }
    daily_sketches = (
        SnapshotFolder(spark, source_dir)
        .history(views.SALES)
        .groupBy(SNAPSHOT_TS, business_date())
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.theta_sketch_agg(id_col, SKETCH_BITS).alias(name)
                for name, id_col in metric_columns.items()
            ),
        )
    )
    daily_keys = (SNAPSHOT_TS, "business_date")
    grouped = daily_sketches.groupingSets([daily_keys, (SNAPSHOT_TS,)], *daily_keys)
    return grouped.agg(
        F.when(F.grouping("business_date") == 0, "day")
        .otherwise("snapshot")
        .alias("grain"),
        F.sum("row_count").alias("row_count"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
            for name in metric_columns
        ),
    ).select(SNAPSHOT_TS, "grain", "business_date", "row_count", *metric_columns)


def approx_basket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the basket count and approximate p50, p90 and p99 basket value per location."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    baskets = (
        get_current_lines(SnapshotFolder(spark, source_dir))
        .groupBy("loc_id", "txn_id")
        .agg(total("sales_amount").alias("value"))
    )
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return baskets.groupBy("loc_id").agg(
        F.count("*").alias("basket_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def approx_hot_keys(
    spark: SparkSession, source_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys that account for at least `share` of a column's values and cause merge skew.

    The result may include keys slightly below the threshold, but none below half of it.
    """
    histories = SnapshotFolder(spark, source_dir).histories(list(SHUFFLE_KEYS))
    key_values = union_by_name(
        histories[view]
        .withColumn("table_name", F.lit(view.name))
        .unpivot("table_name", list(columns), "column_name", "key_value")
        for view, columns in SHUFFLE_KEYS.items()
    )
    k = int(2 / share)
    num_counters = int(COUNTERS_PER_HOT_KEY / share)
    top_k = F.call_function(
        "approx_top_k", F.col("key_value"), F.lit(k), F.lit(num_counters)
    )
    return (
        key_values.filter(F.isnotnull("key_value"))
        .groupBy("table_name", "column_name")
        .agg(F.count("*").alias("values"), top_k.alias("commonest"))
        .select("*", F.inline("commonest").alias("key_value", "approx_rows"))
        .filter(F.col("approx_rows") >= 0.75 * share * F.col("values"))
        .drop("values", "commonest")
    )


def approx_snapshot_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct row count and Jaccard similarity for each pair of sales snapshots.

    Consecutive snapshots normally share most rows, so a sudden drop indicates a broken export.
    Sales are scanned once, and the comparison uses only one sketch per snapshot.
    """
    sketches = materialize(
        SnapshotFolder(spark, source_dir)
        .history(views.SALES)
        .groupBy(SNAPSHOT_TS)
        .agg(
            F.theta_sketch_agg(_row_hash(*views.SALES.columns), SKETCH_BITS).alias(
                "sketch"
            )
        )
    )
    later_times = F.filter(
        SnapshotCalendar.of(sketches).as_array(), lambda ts: ts > F.col("older_ts")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("older", "newer", SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("older", "newer"))
    return (
        sketches.toDF("older_ts", "older")
        .withColumn("newer_ts", F.explode(later_times))
        .join(sketches.toDF("newer_ts", "newer"), "newer_ts")
        .select(
            "older_ts",
            "newer_ts",
            union_size.alias("approx_union"),
            F.least(intersection_size / union_size, F.lit(1.0)).alias(
                "approx_similarity"
            ),
        )
    )


def _row_hash(*columns: str) -> Column:
    """Hash columns with null flags. `xxhash64` skips nulls, so (1, null) would equal (null, 1)."""
    return F.xxhash64(*columns, *map(F.isnull, columns))
