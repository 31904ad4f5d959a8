"""Assign surrogate keys by rank or from a key map, and resolve foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tillhouse.functions.logic import any_of, all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.matching import id_bucket
from tillhouse.operators.ranking import with_row_number, with_ranks
from tillhouse.plans.loading.pruning import BOUNDS, prune_partitions
from tillhouse.session import side_by_side
from tillhouse.sources.tables import PartitionPaths, Table
from tillhouse.sources.warehouse import LOAD_NO, Warehouse
from tillhouse.specs import MappedKey, Target, layout


class UnresolvedForeignKeys(NamedTuple):
    """Summary of the target rows that have a null foreign key but a non-null natural key for it.

    Attributes:
        linkable: The partitions in which at least one foreign key can now be resolved.
        remaining: The number of rows per partition that still have an unresolved foreign key.
    """

    linkable: PartitionPaths
    remaining: Mapping[str, int]


def with_ranked_keys(
    new_rows_df: DataFrame,
    table: Table,
    target: Target,
    id_bounds: Mapping[str, Sequence],
) -> DataFrame:
    """Add each ranked surrogate key as the row's rank plus an offset set by the target's rules."""
    if not target.ranked_keys:
        return new_rows_df
    key_exprs = {}
    for key in target.ranked_keys:
        if target.rules.key_base == "source":
            offset = F.lit(id_bounds[key.ids[0]][1])
        else:
            offset = table.read().agg(F.max(key.name)).scalar()
        key_exprs[key.name] = F.col(key.name) + F.greatest(offset, F.lit(0))
    return with_ranks(new_rows_df, target.ranked_keys).withColumns(key_exprs)


def with_mapped_keys(
    new_rows_df: DataFrame,
    warehouse: Warehouse,
    target: Target,
    id_bounds: Mapping[str, Sequence],
) -> DataFrame:
    """Add each mapped surrogate key, first extending its key map with any new ids."""
    tasks = (
        partial(_extend_key_map, warehouse, target, key, new_rows_df, id_bounds[key.id])
        for key in target.mapped_keys
    )
    for key, key_map_df in zip(
        target.mapped_keys, side_by_side(warehouse.spark, tasks)
    ):
        new_rows_df = lookup_join(new_rows_df, key_map_df, key.id)
    return new_rows_df


def with_foreign_keys(
    rows: DataFrame, warehouse: Warehouse, target: Target
) -> DataFrame:
    """Look up each foreign key in its dimension, including closed rows. Unmatched ids get null."""
    for key in target.foreign_keys:
        dimension_df = warehouse.read(key.dimension).select(
            *key.dimension.match_on, key.name
        )
        rows = lookup_join(rows.drop(key.name), dimension_df, key.dimension.match_on)
    return rows


def has_unresolved_foreign_key(target: Target) -> Column:
    """Return a predicate for rows where a foreign key is null but its natural key is not."""
    return any_of(
        F.isnull(key.name) & all_not_null(*key.dimension.match_on)
        for key in target.foreign_keys
    )


def find_unlinked(
    warehouse: Warehouse, target: Target, table: Table
) -> UnresolvedForeignKeys:
    """Find unresolved foreign keys, scanning only the key columns of row groups with null keys."""
    if not (target.foreign_keys and table.parts):
        return UnresolvedForeignKeys({}, {})
    fk_struct = F.struct(*(key.name for key in target.foreign_keys))
    unresolved_df = (
        table.read()
        .filter(has_unresolved_foreign_key(target))
        .withColumn("_before", fk_struct)
    )
    partition_stats = (
        with_foreign_keys(unresolved_df, warehouse, target)
        .groupBy(table.part_label())
        .agg(
            F.bool_or(F.col("_before") != fk_struct),
            F.count_if(has_unresolved_foreign_key(target)),
        )
        .collect()
    )
    return UnresolvedForeignKeys(
        linkable={
            label: table.parts[label]
            for label, is_resolvable, _ in partition_stats
            if is_resolvable
        },
        remaining={label: count for label, _, count in partition_stats},
    )


def backfill_foreign_keys(warehouse: Warehouse, target: Target) -> None:
    """Give stored rows the keys of dimension members that arrived after the target's last load.

    Of a fact, only the partitions that hold such rows are rewritten, and usually there are none.
    """
    table = warehouse.target(target)
    if resolvable_partitions := find_unlinked(warehouse, target, table).linkable:
        backfilled_df = with_foreign_keys(
            table.read(resolvable_partitions), warehouse, target
        )
        table.swap(
            resolvable_partitions, table.write(backfilled_df.select(table.schema.names))
        )


def _extend_key_map(
    warehouse: Warehouse,
    target: Target,
    key: MappedKey,
    rows: DataFrame,
    bounds: Sequence,
) -> DataFrame:
    """Assign keys to new ids, and return a subset of the key map that covers every id in `rows`.

    The key map is committed before the load, so retrying a failed load reuses the same keys.
    """
    schema = layout(
        **{key.id: LongType(), key.name: LongType(), LOAD_NO: IntegerType()}
    )
    key_map = warehouse.table(f"keys/{target.load_name}_{key.name}", schema, LOAD_NO)
    max_key = key_map.note.get("largest_key", 0)
    candidate_partitions = prune_partitions(key_map, bounds, id_bucket(key.id), rows)
    new_ids_df = (
        rows.select(key.id)
        .distinct()
        .join(key_map.read(candidate_partitions), key.id, "left_anti")
    )

    observation = Observation()
    new_entries_df = (
        with_row_number(new_ids_df, [key.id], key.name)
        .select(key.id, F.col(key.name) + max_key, F.lit(key_map.version))
        .observe(observation, F.count("*").alias("count"), *min_max_aggregates(key.id))
    )
    new_partitions = key_map.write(new_entries_df)
    metrics = observation.get
    new_bounds = dict.fromkeys(new_partitions, (metrics["lowest"], metrics["highest"]))
    metadata = {
        "largest_key": max_key + metrics["count"],
        BOUNDS: {**key_map.note.get(BOUNDS, {}), **new_bounds},
    }
    key_map.swap((), new_partitions, metadata)
    return key_map.read({**candidate_partitions, **new_partitions}).drop(LOAD_NO)


def min_max_aggregates(name: str) -> tuple[Column, Column]:
    return F.min(name).alias("lowest"), F.max(name).alias("highest")
