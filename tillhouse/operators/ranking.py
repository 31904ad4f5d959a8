"""Global ranking without a single-partition sort.

`rank() OVER (ORDER BY id)` moves every row to a single partition. Instead, the distinct ids are
range partitioned, each range is ranked independently, and its ranks are offset by the total of the
preceding ranges. The sort order is ascending with nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillhouse.functions.constants import nested_literal
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize_partitions
from tillhouse.specs import RankedKey

_SERIES = "rank_series"
_WEIGHT = "_weight"
_RANGE = "_range"
_RANK = "_rank"

# A key's rank table is broadcast, avoiding another shuffle, only if it has at most this many rows.
BROADCAST_RANKS = 2**21


def with_row_number(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a 1-based row number ordered by `order_by`, which must uniquely identify each row."""
    weighted = rows.withColumns({_SERIES: F.lit(0), _WEIGHT: F.lit(1)})
    (ranked,), _ = _rank_values(weighted, order_by, 1)
    return ranked.withColumnRenamed(_RANK, name)


def with_ranks(rows: DataFrame, keys: Sequence[RankedKey]) -> DataFrame:
    """Add each key's global `rank` or `dense_rank` as a column named after the key.

    All keys are ranked in one pass, so their id columns must match in number and type. Rows are
    counted per id before the shuffle, so a skewed id costs no more than any other. Each key's rank
    table is materialized separately. The rows are shuffled for the highest-cardinality key, and for
    any other key only if it has more than `BROADCAST_RANKS` distinct values.
    """
    id_aliases = [f"_id_{position}" for position in range(len(keys[0].ids))]
    key_structs = [
        F.struct(
            F.lit(series).alias(_SERIES), *map(_aliased_column, key.ids, id_aliases)
        )
        for series, key in enumerate(keys)
    ]
    is_dense = F.col(_SERIES).isin(
        [series for series, key in enumerate(keys) if key.dense]
    )
    values = (
        rows.select(F.inline(F.array(*key_structs)))
        .groupBy(_SERIES, *id_aliases)
        .agg(F.when(is_dense, 1).otherwise(F.count("*")).alias(_WEIGHT))
    )
    rank_tables, sizes = _rank_values(values, id_aliases, len(keys))
    series_by_size = sorted(range(len(keys)), key=sizes.__getitem__)
    broadcast_series = [
        series for series in series_by_size[:-1] if sizes[series] <= BROADCAST_RANKS
    ]
    # Shuffle before the broadcast joins widen the rows, and by the highest-cardinality key last.
    ranked = rows
    for series in (*series_by_size[len(broadcast_series) :], *broadcast_series):
        key = keys[series]
        ranks = rank_tables[series].toDF(*key.ids, key.name)
        ranks = F.broadcast(ranks) if series in broadcast_series else ranks
        ranked = lookup_join(ranked, ranks, key.ids, match_nulls=True)
    return ranked.select(*rows.columns, *(key.name for key in keys))


def _rank_values(
    values: DataFrame, order_by: Sequence[str], series_count: int
) -> tuple[list[DataFrame], list[int]]:
    """Return the ranked distinct values of each series, and the number of values in each.

    A value's rank is 1 plus the total weight of all preceding values.
    """
    ordering = [F.asc_nulls_last(name) for name in order_by]
    range_window = Window.partitionBy(_SERIES, _RANGE).orderBy(*ordering)
    running_total = F.sum(_WEIGHT).over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The last row of each range reports its total weight: one per shuffle partition and series.
    range_weight = F.when(F.col("_is_last"), F.array(_SERIES, _RANGE, "_so_far"))
    sizes = F.array(
        *(F.count_if(F.col(_SERIES) == series) for series in range(series_count))
    )
    observation = Observation()
    ranged = (
        values.repartitionByRange(_SERIES, *ordering)
        .withColumn(_RANGE, F.spark_partition_id())
        .withColumns(
            {
                "_so_far": running_total,
                "_is_last": F.lead(_RANGE).over(range_window).isNull(),
            }
        )
        .observe(
            observation,
            F.collect_set(range_weight).alias("weights"),
            sizes.alias("sizes"),
        )
        .withColumn(_RANK, F.col("_so_far") - F.col(_WEIGHT) + 1)
        .drop(_WEIGHT, "_so_far", "_is_last")
    )
    # Spark resamples the range bounds on every evaluation, so materialize the ranges before use.
    materialized = materialize_partitions(ranged, _SERIES, series_count)
    weights: list[dict[int, int]] = [{} for _ in materialized]
    for series, range_id, total in observation.get["weights"]:
        weights[series][range_id] = total
    return list(map(_add_range_offsets, materialized, weights)), list(
        observation.get["sizes"]
    )


def _add_range_offsets(ranged: DataFrame, weights: dict[int, int]) -> DataFrame:
    """Offset each rank by the total weight of all preceding ranges."""
    ordered_weights = (
        weights.get(range_id, 0) for range_id in range(max(weights, default=0))
    )
    offsets = nested_literal(
        list(accumulate(ordered_weights, initial=0)), "array<bigint>"
    )
    return ranged.withColumn(_RANK, F.col(_RANK) + F.get(offsets, _RANGE)).drop(_RANGE)


def _aliased_column(name: str, alias: str) -> Column:
    return F.col(name).alias(alias)
