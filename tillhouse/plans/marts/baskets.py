"""Market basket analysis. A basket is a transaction's distinct items across all snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import views
from tillhouse.functions.logic import all_not_null
from tillhouse.operators.itemsets import (
    find_frequent_items,
    find_frequent_pairs,
    find_frequent_itemsets,
    with_item_basket_counts,
)
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import SnapshotFolder


def item_pair_affinity(
    spark: SparkSession, source_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return item pairs that co-occur in at least `min_baskets` baskets, with their lift.

    A lift above 1 means the items co-occur more often than expected if they were independent.
    """
    basket_items_df, basket_count = _load_baskets(spark, source_dir)
    pairs_df = find_frequent_pairs(basket_items_df, min_baskets).withColumnRenamed(
        "baskets", "pair_baskets"
    )
    support_product = F.col("a_baskets").cast("double") * F.col("b_baskets")
    return with_item_basket_counts(
        pairs_df, find_frequent_items(basket_items_df, min_baskets)
    ).withColumn(
        "lift", F.col("pair_baskets").cast("double") * basket_count / support_product
    )


def frequent_item_sets(
    spark: SparkSession,
    source_dir: str,
    min_baskets: int = 3,
    support_denominator: int = 2000,
) -> DataFrame:
    """Return frequent itemsets of any size.

    An itemset must appear in at least `min_baskets` baskets and have a relative support of at least
    `1 / support_denominator`.
    """
    basket_items_df, basket_count = _load_baskets(spark, source_dir)
    min_support_count = max(min_baskets, -(-basket_count // support_denominator))
    return find_frequent_itemsets(basket_items_df, min_support_count).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("item_ids"),
        F.array_size("items").alias("set_size"),
        F.col("baskets").alias("basket_count"),
    )


def _load_baskets(spark: SparkSession, source_dir: str) -> tuple[DataFrame, int]:
    """Return the materialized distinct (`basket`, `item`) rows and the basket count."""
    key_columns = views.SALES.key
    sales_df = (
        SnapshotFolder(spark, source_dir)
        .history(views.SALES)
        .filter(all_not_null(*key_columns))
    )
    basket_items_df = materialize(
        sales_df.select(*key_columns).distinct().toDF("basket", "item")
    )
    return basket_items_df, basket_items_df.select("basket").distinct().count()
