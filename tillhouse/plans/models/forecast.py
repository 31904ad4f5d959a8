"""Week-ahead forecasts of daily transaction counts per location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.money import to_decimal
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.current import business_date, get_current_lines
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import SnapshotFolder

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.8

# Transaction pseudo-counts at which a location's deviation from its expected volume gets half
# weight: for one weekday across all weeks, and for the latest training week as a whole.
WEEKDAY_PRIOR_WEIGHT = 50
LATEST_WEEK_PRIOR_WEIGHT = 500


def forecast_location_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return forecast and actual transaction counts per location for the latest seven days."""
    daily_counts_df = (
        get_current_lines(SnapshotFolder(spark, source_dir))
        .filter(all_not_null("loc_id", "business_dt"))
        .groupBy("loc_id", business_date())
        .agg(F.count_distinct("txn_id").alias("txns"))
    )
    return forecast_last_week(materialize(daily_counts_df))


def forecast_last_week(daily_counts_df: DataFrame) -> DataFrame:
    """Forecast the last week of `txns` per `loc_id` and `business_date` from the preceding days.

    The baseline applies a location's recent share of chain-wide volume to each weekday. It is then
    adjusted for the location's weekday seasonality and latest training week. Both factors are
    smoothed because daily counts are too small to be reliable at most locations. Missing days are 0.
    """
    features_df = _build_forecast_features(daily_counts_df)
    week_window = Window.partitionBy("loc_id").orderBy("test_day").rowsBetween(-6, 6)

    def sum_over_week(name: str) -> Column:
        return F.sum(name).over(week_window)

    expected_txns = F.col("chain") * F.try_divide(
        sum_over_week("own"), sum_over_week("chain")
    )
    weekday_factor = _smoothed_ratio(F.col("own"), expected_txns, WEEKDAY_PRIOR_WEIGHT)
    baseline = F.coalesce(
        F.try_divide(expected_txns * weekday_factor, "weeks"), F.lit(0.0)
    )
    momentum = _smoothed_ratio(
        sum_over_week("week_before"), sum_over_week("usual"), LATEST_WEEK_PRIOR_WEIGHT
    )
    return features_df.withColumn("usual", baseline).select(
        "loc_id",
        F.col("test_day").alias("business_date"),
        "actual_txns",
        (F.col("usual") * momentum).alias("forecast_txns"),
    )


def _build_forecast_features(daily_counts_df: DataFrame) -> DataFrame:
    """Build weekday features for the seven test days of each location that has training data.

    `own` and `chain` are exponentially weighted sums of earlier counts for the location and the
    whole chain, and `weeks` is the sum of the decay weights.
    """
    (max_date,) = daily_counts_df.agg(F.max("business_date")).first()
    max_date = F.lit(max_date).cast("date")
    weeks_back = F.col("weeks_back")
    txns = F.col("txns")
    decay = F.when(weeks_back > 0, F.pow(F.lit(WEEKLY_DECAY), weeks_back - 1))
    weighted_df = daily_counts_df.withColumn(
        "weeks_back", (F.datediff(max_date, "business_date") / 7).cast("int")
    ).withColumns(
        {
            "test_day": F.date_add("business_date", 7 * weeks_back),
            "weight": to_decimal(decay),
        }
    )
    decayed_txns = F.sum(F.col("weight") * txns).cast("double")

    chain_stats_df = (
        weighted_df.groupBy("test_day", "business_date", "weight")
        .agg(F.sum(txns).alias("txns"))
        .groupBy("test_day")
        .agg(decayed_txns.alias("chain"), F.sum("weight").cast("double").alias("weeks"))
    )
    location_stats_df = weighted_df.groupBy("loc_id", "test_day").agg(
        decayed_txns.alias("own"),
        F.sum(F.when(weeks_back == 1, txns)).alias("week_before"),
        F.sum(F.when(weeks_back == 0, txns)).alias("actual_txns"),
    )
    test_days = F.explode(F.sequence(F.date_sub(max_date, 6), max_date))
    train_locations_df = weighted_df.filter(weeks_back > 0).select("loc_id").distinct()
    date_spine_df = train_locations_df.withColumn("test_day", test_days)
    features_df = date_spine_df.join(location_stats_df, ["loc_id", "test_day"], "left")
    return lookup_join(features_df, chain_stats_df, "test_day").fillna(0)


def _smoothed_ratio(observed: Column, expected: Column, prior_weight: int) -> Column:
    """Return `observed / expected`, shrunk towards 1 when both are small relative to `prior_weight`."""
    return (observed + prior_weight) / (expected + prior_weight)
