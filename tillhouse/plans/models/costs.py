"""Imputation of the cost of goods where it is null in the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import to_decimal
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.current import get_current_lines, gross_amount
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import SnapshotFolder

# Hold out one in every N transactions from training to measure prediction error.
HOLDOUT_MODULUS = 5


def impute_sales_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the actual and predicted cost of every current line with a non-null amount."""
    return predict_costs(get_current_lines(SnapshotFolder(spark, source_dir)))


def predict_costs(lines_df: DataFrame) -> DataFrame:
    """Predict each line's cost as its gross amount times its item's cost ratio.

    The gross amount is used because discounts lower the amount but not the cost. Items without
    training data fall back to the overall ratio. Ratios are fitted on lines whose `line_role` is
    `train`; `test` lines are held out for evaluation, and `impute` lines have a null cost.
    """
    line_role = (
        F.when(F.isnull("sales_cost"), "impute")
        .when(F.col("txn_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    output_columns = ("txn_id", "item_id", "sales_amount", "sales_cost")
    features_df = materialize(
        lines_df.filter(F.isnotnull("sales_amount")).select(
            *output_columns,
            line_role.alias("line_role"),
            gross_amount().alias("list_value"),
        )
    )
    # Sum absolute values so that returns do not cancel out the original sales.
    item_totals_df = (
        features_df.filter(F.col("line_role") == "train")
        .groupBy("item_id")
        .agg(
            F.sum(to_decimal(F.abs("sales_cost"))).alias("cost"),
            F.sum(to_decimal(F.abs("list_value"))).alias("value"),
        )
    )
    overall_ratio = item_totals_df.agg(
        F.try_divide(F.sum("cost"), F.sum("value"))
    ).scalar()
    item_ratios_df = item_totals_df.select(
        "item_id", F.try_divide("cost", "value").alias("share")
    )
    cost_ratio = F.coalesce("share", overall_ratio, F.lit(0)).cast("double")
    return lookup_join(features_df, item_ratios_df, "item_id").select(
        *output_columns,
        "line_role",
        (F.col("list_value") * cost_ratio).alias("predicted_cost"),
    )
