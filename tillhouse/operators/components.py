"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size rather than with its diameter,
and no step increases the edge count or collects a node's neighbours in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    src, dst = pairs_df.columns
    edges = pairs_df.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(edges.distinct())
    while True:
        observation = Observation()
        updated_edges = _small_star(_large_star(edges)).observe(
            observation, F.bool_or("moved").alias("any")
        )
        edges = materialize(updated_edges.drop("moved"))
        if not observation.get["any"]:
            return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if it is smaller."""
    min_neighbours_df = edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    return lookup_join(edges, min_neighbours_df, "low").select(
        "high",
        F.coalesce("lower", "low").alias("low"),
        F.isnotnull("lower").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    min_neighbours_df = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    needs_relink = F.col("low") != F.col("lowest")
    return (
        lookup_join(edges, min_neighbours_df, "high")
        .select(
            F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("lowest").alias("low"),
            (needs_relink | F.col("moved")).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
