"""Split exact quotas across shards, with the same distribution as a global shuffle.

The root of the tree holds every source's quota and covers all shards. Each node assigns a
multivariate hypergeometric sample of its items to the lower half of its shards and the remainder to
the upper half. This preserves source quotas and shard sizes without moving or enumerating any items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.chance import multivariate_hypergeometric

# Number of tree levels to expand before repartitioning the nodes.
LEVELS_PER_STAGE = 6

# Each node is sampled in a single task, so larger sets of sources are hashed into several trees.
SOURCES_PER_TREE = 1_000


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each `source`'s `quota` into per-`shard` runs of `count` items starting at `first`.

    A source's runs are disjoint and cover 0 to its quota. Shard sizes differ by at most one item
    per tree.
    """
    quotas = quotas.filter(F.col("quota") > 0)
    tree_id = F.pmod(
        F.xxhash64("source"), F.lit(quotas.count() // SOURCES_PER_TREE + 1)
    ).alias("tree")
    run = F.struct(
        "source", F.lit(0).cast("long").alias("first"), F.col("quota").alias("count")
    )
    nodes = quotas.groupBy(tree_id).agg(
        F.lit(0).alias("low"),
        F.lit(shards).alias("high"),
        F.sum("quota").alias("size"),
        F.sort_array(F.collect_list(run)).alias("runs"),
    )
    low = F.col("low")
    high = F.col("high")
    size = F.col("size")
    middle = F.shiftright(low + high, 1)
    node_seed = F.xxhash64(F.lit(seed), "tree", low, high)
    # Stochastic rounding prevents all trees from assigning their remainders to the same shards.
    lower_size = F.call_function(
        "div", size * (middle - low) + F.pmod(node_seed, high - low), high - low
    )
    lower_counts = multivariate_hypergeometric(
        F.col("runs.count"), lower_size, node_seed
    )
    children = F.array(
        _make_node(low, middle, lower_size, F.zip_with("runs", "drawn", _run_head)),
        _make_node(
            middle, high, size - lower_size, F.zip_with("runs", "drawn", _run_tail)
        ),
    )
    for level in range((shards - 1).bit_length()):
        if level and level % LEVELS_PER_STAGE == 0:
            nodes = repartition_for_explode(nodes, "tree", "low")
        nodes = (
            nodes.withColumn("drawn", lower_counts)
            .select("tree", F.inline(children))
            .filter(size > 0)
        )
    return nodes.select(low.alias("shard"), F.inline("runs"))


def repartition_for_explode(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition before an explode, with an explicit count so Spark won't coalesce the small input."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *columns)


def _make_node(low: Column, high: Column, size: Column, runs: Column) -> Column:
    non_empty_runs = F.filter(runs, lambda run: run["count"] > 0)
    return F.struct(
        low.alias("low"),
        high.alias("high"),
        size.alias("size"),
        non_empty_runs.alias("runs"),
    )


def _run_head(run: Column, count: Column) -> Column:
    return run.withField("count", count)


def _run_tail(run: Column, count: Column) -> Column:
    return run.withField("first", run["first"] + count).withField(
        "count", run["count"] - count
    )
