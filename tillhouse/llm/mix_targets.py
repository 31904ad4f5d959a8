"""Compute the target word count of each source in a corpus mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import with_row_number


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    numbered_sources = with_row_number(
        docs.select("source").distinct(), ["source"], "number"
    )
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered_sources.select(
        "source", F.get(F.lit(list(map(float, weights))), weight_index).alias("weight")
    )


def with_target_sizes(
    sources: DataFrame, size_ratio: float, max_epochs: float
) -> DataFrame:
    """Add a `target` column to sources that have a `source_size` and a `weight`.

    A budget of `size_ratio` times the total word count is allocated by weight, with each target
    capped at `max_epochs` times the source's size. The excess is redistributed among the uncapped
    sources until no target exceeds its cap. Each iteration runs one aggregation over `sources`, so
    it should be materialized first.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        remaining_words, uncapped_weight, capped_count = sources.agg(
            size_ratio * F.sum("source_size")
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = remaining_words / uncapped_weight
        prev_capped_count = capped_count
