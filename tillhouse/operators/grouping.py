"""Group wide rows by a nearly unique key with minimal shuffling."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import split_by_candidate_keys
from tillhouse.scratch import materialize

Aggregator = Callable[[DataFrame], DataFrame]

# Approximate row count at which a key is hot, and the sampling fraction used to detect hot keys.
HOT_ROWS = 32_000
SAMPLED = 0.001


def aggregate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    agg_fn: Aggregator,
    hot_agg_fn: Aggregator | None = None,
) -> DataFrame:
    """Apply `agg_fn` in a single shuffle. Its aggregates and windows must group by at least `key`.

    Partial aggregation gains nothing when few rows share a key, but still sorts and widens them.
    Rows are therefore range-partitioned by key before aggregating, which also compresses well.

    To avoid skew, rows with hot keys are passed to `hot_agg_fn` without repartitioning. It defaults
    to `agg_fn`, which must then not use window functions. Sampling only affects which path a key takes.
    """
    sample_counts_df = rows.select(*key).sample(SAMPLED, seed=0).groupBy(*key).count()
    hot_keys_df = sample_counts_df.filter(F.col("count") >= HOT_ROWS * SAMPLED)
    if hot_keys_df.isEmpty():
        return agg_fn(rows.repartitionByRange(*key))
    hot_df, regular_df = split_by_candidate_keys(rows, materialize(hot_keys_df), key)
    return agg_fn(regular_df.repartitionByRange(*key)).unionByName(
        (hot_agg_fn or agg_fn)(hot_df)
    )


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows with a unique key, shuffling only the key columns."""
    duplicate_keys_df = rows.groupBy(*key).count().filter(F.col("count") > 1)
    return split_by_candidate_keys(rows, materialize(duplicate_keys_df), key)
