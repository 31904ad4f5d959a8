"""Select the latest rows for each key from a table that holds multiple snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.ordering import latest_first_sort_key
from tillhouse.operators.grouping import aggregate_by_key
from tillhouse.operators.joins import lookup_join, split_by_candidate_keys
from tillhouse.scratch import materialize_partitions
from tillhouse.specs import SNAPSHOT_TS


def get_latest_rows(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each non-null key's distinct rows from the latest snapshot that contains it.

    A single aggregate computes the min and max of those rows, partially aggregating hot keys before
    the shuffle. The two are almost always equal, in which case that row is the result. Only the few
    keys with conflicting rows are joined back to the history. A window function would require all
    rows of a key in one task.
    """
    values = F.struct(*(name for name in history.columns if name not in keys)).alias(
        "values"
    )
    min_row = F.min(F.struct(latest_first_sort_key(SNAPSHOT_TS), values))["values"]
    max_row = F.max(F.struct(SNAPSHOT_TS, values))["values"]

    def aggregate_latest(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*keys)
            .agg(
                min_row.alias("_lowest"),
                (min_row != max_row).cast("int").alias("disputed"),
            )
            .select(*keys, "_lowest.*", "disputed")
        )

    aggregated = aggregate_by_key(
        history.filter(all_not_null(*keys, SNAPSHOT_TS)), keys, aggregate_latest
    )
    consistent, conflicting = materialize_partitions(aggregated, "disputed", 2)
    version_keys = [*keys, SNAPSHOT_TS]
    candidates, _ = split_by_candidate_keys(history, conflicting, version_keys)
    conflicting_rows = lookup_join(
        candidates, conflicting.select(version_keys), version_keys, "left_semi"
    )
    return conflicting_rows.distinct().unionByName(consistent)


def get_current_rows(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the result of `get_latest_rows` without the `snapshot_ts` column."""
    return get_latest_rows(history, keys).drop(SNAPSHOT_TS)
