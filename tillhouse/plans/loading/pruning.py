"""Prune a table's partitions to those that may contain a snapshot's ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tillhouse.sources.tables import PartitionPaths, Table

# Table metadata key that stores the min and max id of each partition.
BOUNDS = "bounds"

# Up to this many partitions, reading them all is cheaper than pruning further.
FEW_PARTS = 8


def prune_partitions(
    table: Table, id_bounds: Sequence, bucket: Column, rows: DataFrame
) -> PartitionPaths:
    """Return the partitions that may contain the ids in `rows`, which lie within `id_bounds`.

    Min/max metadata is used to skip partitions that have aged out of the source without reading
    them. If outlier ids leave many candidates, their id columns are scanned for matching buckets.
    """
    if not table.partition_by:
        return table.parts
    partition_bounds = table.note.get(BOUNDS, {})
    candidates = {
        label: path
        for label, path in table.parts.items()
        if _ranges_overlap(partition_bounds[label], id_bounds)
    }
    return (
        candidates
        if len(candidates) <= FEW_PARTS
        else table.parts_sharing(bucket, rows, candidates)
    )


def _ranges_overlap(one: Sequence, other: Sequence) -> bool:
    return None not in (*one, *other) and one[0] <= other[1] and other[0] <= one[1]
