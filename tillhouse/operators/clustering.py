"""Deterministic k-means whose result is independent of partitioning.

Spark's built-in k-means samples initial centroids per partition and may leave a cluster empty.
Stored attributes must be reproducible on any size of Spark cluster, so this implementation samples
initial centroids by hash and computes means with decimal arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import nested_literal
from tillhouse.scratch import materialize

Centroid = tuple[float, ...]


def fit_centroids(
    df: DataFrame, features: Sequence[str], num_clusters: int, tolerance: float = 0.01
) -> list[Centroid]:
    """Fit `num_clusters` non-empty clusters, or one per distinct point if fewer, and return centroids.

    Lloyd iterations run until updating the centroids would reassign at most a `tolerance` fraction
    of the rows. Each iteration is a single aggregation that returns a few rows per cluster.
    """
    points = materialize(df.groupBy(*features).agg(F.count("*").alias("weight")))
    centroids = _seed_centroids(points, features, [], num_clusters)
    if not centroids:
        return []
    means, _ = _run_lloyd_iteration(points, features, centroids, centroids)
    while True:
        next_centroids = _seed_centroids(points, features, means, len(centroids))
        next_means, reassigned_fraction = _run_lloyd_iteration(
            points, features, next_centroids, centroids
        )
        if len(means) == len(centroids) and reassigned_fraction <= tolerance:
            return centroids
        centroids, means = next_centroids, next_means


def nearest_centroid(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    """Return the 1-based index of each row's nearest centroid, breaking ties by lowest index."""
    distances = _squared_distances(features, centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    def squared_distance(centroid: Column) -> Column:
        diffs = [F.col(name) - centroid[index] for index, name in enumerate(features)]
        return sum(diff * diff for diff in diffs)

    return F.transform(
        nested_literal(centroids, "array<array<double>>"), squared_distance
    )


def _seed_centroids(
    points: DataFrame,
    features: Sequence[str],
    centroids: Sequence[Centroid],
    num_clusters: int,
) -> list[Centroid]:
    """Add centroids with k-means++, sampling points in proportion to their squared distance."""
    centroids = list(centroids)
    while len(centroids) < num_clusters:
        distance = (
            F.array_min(_squared_distances(features, centroids))
            if centroids
            else F.lit(1.0)
        )
        uniform = (
            F.pmod(F.xxhash64(*features, F.lit(len(centroids))), F.lit(2**32)) + 0.5
        ) / 2**32
        score = F.col("weight") * distance / -F.log(uniform)
        (sampled_point,) = (
            points.filter(distance > 0).agg(F.max(F.struct(score, *features))).first()
        )
        if sampled_point is None:
            break
        centroids.append(tuple(sampled_point[1:]))
    return centroids


def _run_lloyd_iteration(
    points: DataFrame,
    features: Sequence[str],
    centroids: Sequence[Centroid],
    prev_centroids: Sequence[Centroid],
) -> tuple[list[Centroid], float]:
    """Return the non-empty cluster means and the fraction of rows reassigned since `prev_centroids`."""
    weight = F.col("weight")
    is_reassigned = F.col("cluster") != nearest_centroid(features, prev_centroids)
    weighted_features = {
        name: (F.col(name) * weight).cast("decimal(38, 20)") for name in features
    }
    cluster_stats = (
        points.withColumn("cluster", nearest_centroid(features, centroids))
        .groupBy("cluster")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(F.when(is_reassigned, weight)).alias("moved"),
            *(F.sum(value).alias(name) for name, value in weighted_features.items()),
        )
        .collect()
    )
    means = [
        tuple(float(row[name] / row.weight) for name in features)
        for row in sorted(cluster_stats)
    ]
    return means, sum(row.moved or 0 for row in cluster_stats) / sum(
        row.weight for row in cluster_stats
    )
