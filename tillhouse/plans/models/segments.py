"""Location segmentation by sales behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.clustering import fit_centroids, nearest_centroid
from tillhouse.plans.current import get_current_lines
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import SnapshotFolder

SATURDAY = 5


def segment_locations(
    spark: SparkSession, source_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster locations by basket size, discounting and weekend sales, each as a share of lines.

    Segments are numbered from 1, ordered by their minimum `loc_id`.
    """
    count_exprs = {
        "txn_share": F.count_distinct("txn_id"),
        "discount_share": F.count_if(F.col("sales_discount") != 0),
        "weekend_share": F.count_if(F.weekday("business_dt") >= SATURDAY),
    }
    features_df = materialize(
        get_current_lines(SnapshotFolder(spark, source_dir))
        .filter(F.isnotnull("loc_id"))
        .groupBy("loc_id")
        .agg(
            *((count / F.count("*")).alias(name) for name, count in count_exprs.items())
        )
    )
    feature_columns = list(count_exprs)
    cluster = nearest_centroid(
        feature_columns, fit_centroids(features_df, feature_columns, segments)
    )
    clustered_df = features_df.withColumn("cluster", cluster)
    min_loc_rows = (
        clustered_df.groupBy("cluster").agg(F.min("loc_id").alias("loc_id")).collect()
    )
    sorted_clusters = [
        row.cluster for row in sorted(min_loc_rows, key=lambda row: row.loc_id)
    ]
    segment_id = F.array_position(
        F.lit(sorted_clusters).cast("array<int>"), F.col("cluster")
    )
    return clustered_df.select(
        "loc_id", *feature_columns, segment_id.cast("int").alias("segment_id")
    )
