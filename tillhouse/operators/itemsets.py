"""Exact frequent pair and frequent itemset mining for market basket analysis.

The input is a table of distinct (`basket`, `item`) rows. It is read several times, so it should be
materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.scratch import materialize

# Larger baskets are split into blocks of about this many items to spread the work across tasks.
ITEMS_PER_BLOCK = 64

# Each deferred basket costs one probe per candidate pair, so cap the number deferred per item.
MAX_DEFERRED_BASKETS = 8


def find_frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each `item` found in at least `min_baskets` baskets, with its count in `baskets`."""
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    return item_counts.filter(F.col("baskets") >= min_baskets)


def find_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs `item_a` < `item_b` that co-occur in at least `min_baskets` baskets.

    The co-occurrence count is in `baskets`. To avoid exploding bulk orders into all their pairs,
    each item defers its largest baskets (fewer than `min_baskets` of them), and candidate pairs are
    generated from the remainder. All items use the same basket ordering, so neither item of a
    frequent pair defers their smallest common basket and no pair is missed (prefix filtering;
    Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). The deferred baskets are then
    probed for the candidate pairs only.
    """
    basket_items = lookup_join(
        basket_items,
        find_frequent_items(basket_items, min_baskets),
        "item",
        "left_semi",
    )
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    basket_items = materialize(
        lookup_join(
            basket_items, basket_sizes.filter(F.col("size") > ITEMS_PER_BLOCK), "basket"
        )
    )
    large_basket_items = basket_items.filter(F.isnotnull("size"))

    max_deferred = min(min_baskets - 1, MAX_DEFERRED_BASKETS)
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred = materialize(
        large_basket_items.withColumn("place", F.row_number().over(largest_first))
        .filter(F.col("place") <= max_deferred)
        .select("basket", "item")
    )
    candidates = _count_pairs(
        basket_items.join(deferred, ["basket", "item"], "left_anti")
    )
    candidates = materialize(
        candidates.filter(F.col("baskets") + max_deferred >= min_baskets)
    )

    probes = union_by_name(
        lookup_join(
            candidates, deferred.withColumnRenamed("item", item_col), item_col, "inner"
        ).select("item_a", "item_b", "basket", F.col(other_col).alias("item"))
        for item_col, other_col in (("item_a", "item_b"), ("item_b", "item_a"))
    )
    probe_hits = (
        probes.join(large_basket_items, ["basket", "item"], "left_semi")
        .drop("item")
        .distinct()
    )
    return (
        union_by_name(
            [
                candidates,
                probe_hits.select("item_a", "item_b", F.lit(1).alias("baskets")),
            ]
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each set of `items` in at least `min_baskets` baskets, with its count in `baskets`.

    Each iteration extends the itemsets by one item, using only frequent pairs and only the baskets
    that contain the current itemset. Items are added in ascending order of frequency, so a
    best-seller has very few extensions.
    """
    frequent_items = materialize(find_frequent_items(basket_items, min_baskets))
    extensions = materialize(
        _orient_pairs_by_frequency(
            find_frequent_pairs(basket_items, min_baskets), frequent_items
        )
    )
    extension_items = materialize(
        lookup_join(
            basket_items, extensions.select("item").distinct(), "item", "left_semi"
        )
    )
    levels = [frequent_items.select(F.array("item").alias("items"), "baskets")]
    occurrences = basket_items.select(
        "basket", F.array("item").alias("items"), F.col("item").alias("last")
    )
    while not levels[-1].isEmpty():
        next_item = F.col("item")
        extended = materialize(
            occurrences.join(extensions, "last")
            .join(extension_items, ["basket", "item"], "left_semi")
            .select(
                "basket",
                F.array_append("items", next_item).alias("items"),
                next_item.alias("last"),
            )
        )
        itemset_counts = extended.groupBy("items").agg(F.count("*").alias("baskets"))
        levels.append(
            materialize(itemset_counts.filter(F.col("baskets") >= min_baskets))
        )
        occurrences = extended.join(levels[-1], "items", "left_semi")
    return union_by_name(levels).withColumn("items", F.sort_array("items"))


def with_item_basket_counts(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Add `a_baskets` and `b_baskets`, the number of baskets containing each item of a pair."""
    for side in "ab":
        pairs = lookup_join(
            pairs, item_counts.toDF(f"item_{side}", f"{side}_baskets"), f"item_{side}"
        )
    return pairs


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    """Count co-occurrences per pair of blocks, so no single task processes a whole bulk order."""
    num_blocks = F.coalesce(F.ceil(F.col("size") / ITEMS_PER_BLOCK), F.lit(1))
    block_pairs = (
        basket_items.select(
            "basket",
            "item",
            F.pmod(F.xxhash64("item"), num_blocks).alias("block"),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .groupBy("basket", "low", "high")
        .agg(
            F.collect_list(F.when(F.col("block") == F.col("low"), F.col("item"))).alias(
                "xs"
            ),
            F.collect_list(
                F.when(F.col("block") == F.col("high"), F.col("item"))
            ).alias("ys"),
        )
    )
    return (
        block_pairs.withColumn("x", F.explode("xs"))
        .withColumn("y", F.explode("ys"))
        .filter((F.col("low") != F.col("high")) | (F.col("x") < F.col("y")))
        .groupBy(
            F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")
        )
        .agg(F.count("*").alias("baskets"))
    )


def _orient_pairs_by_frequency(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    a, b = (
        F.struct(
            F.col(f"{side}_baskets").alias("baskets"),
            F.col(f"item_{side}").alias("item"),
        )
        for side in "ab"
    )
    return with_item_basket_counts(pairs, item_counts).select(
        F.least(a, b)["item"].alias("last"), F.greatest(a, b)["item"].alias("item")
    )
