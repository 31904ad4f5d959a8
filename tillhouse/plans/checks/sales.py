"""Completeness and timeliness checks for the sales feed, and fact table reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import views
from tillhouse.functions.logic import all_not_null
from tillhouse.functions.money import total
from tillhouse.functions.ordering import first_row
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.current import business_date, get_current_lines
from tillhouse.plans.loading.star import load_sales
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.specs import SNAPSHOT_TS


def reconcile_sales_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sales fact and reconcile it with the current source lines by location and day.

    A group that is not `balanced` has lines that the merge dropped, duplicated or left stale.
    """
    sides = {
        "source": get_current_lines(SnapshotFolder(spark, source_dir)),
        "fact": load_sales(spark, source_dir, warehouse_dir),
    }
    lines = union_by_name(
        df.select("loc_id", business_date(), "sales_amount", F.lit(side).alias("side"))
        for side, df in sides.items()
    )
    side_filters = {side: F.col("side") == side for side in sides}
    totals = lines.groupBy("loc_id", "business_date").agg(
        *(F.count_if(side_filters[side]).alias(f"{side}_lines") for side in sides),
        *(
            total(F.when(side_filters[side], F.col("sales_amount"))).alias(
                f"{side}_amount"
            )
            for side in sides
        ),
    )
    counts_match = F.col("source_lines") == F.col("fact_lines")
    amounts_match = F.col("source_amount") == F.col("fact_amount")
    return totals.withColumn("balanced", counts_match & amounts_match)


def daily_sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find location-days whose line count or amount changed between consecutive snapshots.

    Only these need their aggregates and reports rebuilt. Added and removed days are excluded.
    """
    source = SnapshotFolder(spark, source_dir)
    daily_totals = (
        source.history(views.SALES)
        .filter(all_not_null("loc_id", "business_dt"))
        .distinct()
        .groupBy(SNAPSHOT_TS, "loc_id", business_date())
        .agg(
            F.count("*").alias("lines_after"),
            total("sales_amount").alias("amount_after"),
        )
    )
    snapshot_window = Window.partitionBy("loc_id", "business_date").orderBy(SNAPSHOT_TS)
    with_previous = daily_totals.select(
        SNAPSHOT_TS,
        "loc_id",
        "business_date",
        F.lag("lines_after").over(snapshot_window).alias("lines_before"),
        "lines_after",
        F.lag("amount_after").over(snapshot_window).alias("amount_before"),
        "amount_after",
        F.lag(SNAPSHOT_TS).over(snapshot_window).alias("delivered_before"),
    )
    is_consecutive = F.col("delivered_before") == source.calendar(views.SALES).before(
        SNAPSHOT_TS
    )
    counts_differ = F.col("lines_before") != F.col("lines_after")
    amounts_differ = F.col("amount_before") != F.col("amount_after")
    return with_previous.filter(is_consecutive & (counts_differ | amounts_differ)).drop(
        "delivered_before"
    )


def late_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile late-arriving sales lines by snapshot and number of missed runs.

    A run counts as missed if it ran on a day after the line's business date and before the line
    arrived. The maximum age gives the lookback window that an incremental load would need.
    """
    source = SnapshotFolder(spark, source_dir)
    line_key = views.SALES.key
    arrivals = (
        source.history(views.SALES)
        .filter(all_not_null(*line_key))
        .groupBy(*line_key)
        .agg(first_row(SNAPSHOT_TS, "business_dt").alias("arrival"))
        .select("txn_id", "arrival.*")
        .filter(F.isnotnull("business_dt"))
        .select("txn_id", SNAPSHOT_TS, business_date())
    )
    missed_runs = F.filter(
        source.calendar(views.SALES).as_array(),
        lambda run_ts: (run_ts < F.col(SNAPSHOT_TS))
        & (F.to_date(run_ts) > F.col("business_date")),
    )
    return (
        arrivals.withColumn("runs_missed", F.array_size(missed_runs))
        .groupBy(SNAPSHOT_TS, "runs_missed")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("txn_id").alias("txn_count"),
            F.max(F.datediff(F.to_date(SNAPSHOT_TS), "business_date")).alias(
                "max_age_days"
            ),
        )
    )


def missing_trading_days(
    spark: SparkSession, source_dir: str, shortest_gap: int = 3
) -> DataFrame:
    """Find gaps between a location's trading days, which indicate a broken point-of-sale feed."""
    trading_days = (
        SnapshotFolder(spark, source_dir)
        .history(views.SALES)
        .filter(all_not_null("loc_id", "business_dt"))
        .select("loc_id", business_date())
        .distinct()
    )
    date_window = Window.partitionBy("loc_id").orderBy("business_date")
    previous_date = F.lag("business_date").over(date_window)
    return trading_days.select(
        "loc_id",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("business_date", 1).alias("gap_end"),
        (F.datediff("business_date", previous_date) - 1).alias("gap_days"),
    ).filter(F.col("gap_days") >= shortest_gap)
