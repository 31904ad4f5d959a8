"""Anomaly scoring to prioritise transactions for a sales audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.current import get_current_lines, gross_amount
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import SnapshotFolder

SIGNALS = ("amount", "price", "discount", "returns")

# Weight of the chain-wide prior in each location's baseline, as a transaction pseudo-count.
# This stabilises the baselines of locations with few transactions.
CHAIN_PRIOR_WEIGHT = 20

# Standard deviation floor. Signals are ratios or logarithms, so variation below this is noise.
MIN_STDDEV = 0.05


def score_unusual_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every current transaction with its anomaly score."""
    return score_transactions(get_current_lines(SnapshotFolder(spark, source_dir)))


def score_transactions(lines_df: DataFrame) -> DataFrame:
    """Score each transaction on four signals, as z-scores against its location's baseline.

    `amount` measures transaction size. `price`, `discount` and `returns` compare each line with
    its item's average, so an item that is always discounted is not flagged. `score` is the L2 norm
    of the four z-scores, and `main_signal` names the one with the largest absolute value.
    """
    transactions_df = materialize(_compute_signals(lines_df))
    z_scores_df = lookup_join(
        transactions_df, _compute_baselines(transactions_df), "loc_id", match_nulls=True
    ).select("txn_id", "loc_id", "line_count", "sales_amount", *map(_z_score, SIGNALS))
    abs_z_scores = {name: F.abs(f"{name}_z") for name in SIGNALS}
    signal_structs = [
        F.struct(abs_z_scores[name].alias("size"), F.lit(name).alias("name"))
        for name in SIGNALS
    ]
    return z_scores_df.withColumns(
        {
            "score": F.round(F.sqrt(sum(z * z for z in abs_z_scores.values())), 3),
            "main_signal": F.greatest(*signal_structs)["name"],
        }
    )


def _compute_signals(lines_df: DataFrame) -> DataFrame:
    """Compute the four raw signals for each transaction, filling missing values with 0."""
    abs_gross = F.abs(gross_amount())
    abs_discount = F.abs("sales_discount")
    line_signals = {
        "price": F.log(F.try_divide(abs_gross, F.abs("sales_quantity"))),
        "discount": F.try_divide(abs_discount, F.abs("sales_amount") + abs_discount),
        "returns": (F.least("sales_amount", "sales_quantity") < 0).cast("double"),
    }
    signals_df = materialize(
        lines_df.withColumns(line_signals).select(
            "txn_id", "item_id", "loc_id", "sales_amount", *line_signals
        )
    )
    item_means = [F.avg(name).alias(f"usual_{name}") for name in line_signals]
    return (
        lookup_join(
            signals_df, signals_df.groupBy("item_id").agg(*item_means), "item_id"
        )
        .groupBy("txn_id")
        .agg(
            F.min("loc_id").alias("loc_id"),
            F.count("*").alias("line_count"),
            total("sales_amount").alias("sales_amount"),
            F.log1p(F.sum(F.abs("sales_amount"))).alias("amount"),
            *(
                F.avg(F.col(name) - F.col(f"usual_{name}")).alias(name)
                for name in line_signals
            ),
        )
        .fillna(0.0, list(SIGNALS))
    )


def _compute_baselines(transactions_df: DataFrame) -> DataFrame:
    """Compute each signal's mean and mean square per location, shrunk towards chain-wide values."""
    moments = {f"mean_{name}": F.col(name) for name in SIGNALS}
    moments |= {f"mean_square_{name}": F.col(name) * F.col(name) for name in SIGNALS}
    chain_moments = transactions_df.agg(*map(F.avg, moments.values())).first()
    smoothed_moments = [
        (
            (F.sum(moment) + CHAIN_PRIOR_WEIGHT * (prior or 0))
            / (F.count("*") + CHAIN_PRIOR_WEIGHT)
        ).alias(name)
        for (name, moment), prior in zip(moments.items(), chain_moments)
    ]
    return transactions_df.groupBy("loc_id").agg(*smoothed_moments)


def _z_score(signal: str) -> Column:
    mean = F.col(f"mean_{signal}")
    variance = F.greatest(
        F.col(f"mean_square_{signal}") - mean * mean, F.lit(MIN_STDDEV**2)
    )
    return F.round((F.col(signal) - mean) / F.sqrt(variance), 3).alias(f"{signal}_z")
