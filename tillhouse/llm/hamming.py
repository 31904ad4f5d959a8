"""Find edges between 64-bit fingerprints within a Hamming radius using tiled exact comparison.

Flipping a bit changes the popcount by one, so tile pairs whose popcounts differ by more than the
radius contain no edges and are pruned. The rest are compared exhaustively with XOR and popcount.

Pruning on the popcount of the whole word would still leave a third of all pairs to compare. The
same bound holds for the sum of the popcount differences across the word's *segments*, and it
tightens quickly as segments are added. A *cell* is the set of fingerprints with the same popcount
in every segment. Larger inputs use more segments, which keeps cells small and the work near linear.
The segment count does not affect which matches are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import nested_literal
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

FINGERPRINT_BITS = 64
TILE_SIZE = 512
MAX_SEGMENTS = 16
MAX_RADIUS = 10

# Approximate overhead of joining two tiles, measured in fingerprint comparisons.
TILE_PAIR_COST = 50_000

# A task reduces its buffered edges to a spanning forest whenever it reaches this limit.
MAX_EDGES_IN_MEMORY = 1_000_000


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    segments: int | None = None,
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within `radius` bits.

    `fingerprints` must have a single long column, which is deduplicated. Large cells are split into
    tiles of about `tile_size` fingerprints, and the tile pairs are distributed across all tasks.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"the radius must be from 0 to {MAX_RADIUS} bits, not {radius}"
        )
    distinct = materialize(fingerprints.toDF("fingerprint").distinct())
    widths = _segment_widths(segments or choose_segment_count(distinct.count(), radius))
    tiles = materialize(
        _build_tiles(distinct.withColumn("cell", _cell_id(widths, radius)), tile_size)
    )
    pairs = _build_tile_pairs(tiles, _neighbour_cell_offsets(widths, radius))
    # A retried task may emit different edges, so materialize them before any shuffle.
    return materialize(
        pairs.mapInArrow(partial(_compare_tiles, radius), "one long, other long")
    )


def choose_segment_count(fingerprint_count: int, radius: int) -> int:
    """Return the segment count with the lowest estimated cost, assuming uniform fingerprints."""

    def estimate_cost(segments: int) -> float:
        same_cell_probability = prod(
            comb(2 * width, width) / 4**width for width in _segment_widths(segments)
        )
        cell_size = max(fingerprint_count * same_cell_probability, 1)
        num_neighbours = sum(
            2**n * comb(segments, n) * comb(radius, n) for n in range(radius + 1)
        )
        return num_neighbours * (cell_size + TILE_PAIR_COST / cell_size)

    return min(range(1, MAX_SEGMENTS + 1), key=estimate_cost)


def _segment_widths(segments: int) -> list[int]:
    return [(FINGERPRINT_BITS + i) // segments for i in range(segments)]


def _place_values(widths: list[int], radius: int) -> list[int]:
    """Return the mixed-radix place values that encode segment popcounts as a cell id.

    Each radix is padded by `radius` so that out-of-range offsets cannot collide with a valid cell.
    """
    return [
        prod(width + 1 + radius for width in widths[:i]) for i in range(len(widths))
    ]


def _cell_id(widths: list[int], radius: int) -> Column:
    cell = F.lit(0).cast("long")
    for i, (width, place_value) in enumerate(
        zip(widths, _place_values(widths, radius))
    ):
        shifted = F.shiftleft("fingerprint", sum(widths[:i]))
        cell += (
            F.bit_count(F.shiftrightunsigned(shifted, FINGERPRINT_BITS - width)).cast(
                "long"
            )
            * place_value
        )
    return cell


def _neighbour_cell_offsets(widths: list[int], radius: int) -> list[int]:
    """Return the id offsets from a cell to itself and to each higher cell within `radius`."""
    states = {(0, radius)}
    for place_value in _place_values(widths, radius):
        states = {
            (offset + delta * place_value, remaining_radius - abs(delta))
            for offset, remaining_radius in states
            for delta in range(-remaining_radius, remaining_radius + 1)
        }
    return sorted({offset for offset, _ in states if offset >= 0})


def _build_tiles(fingerprint_cells: DataFrame, tile_size: int) -> DataFrame:
    tile_counts = fingerprint_cells.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_size).alias("tile_count")
    )
    tile_index = F.pmod(F.xxhash64("fingerprint"), "tile_count").alias("number")
    return (
        lookup_join(fingerprint_cells, tile_counts, "cell")
        .groupBy(F.struct("cell", tile_index).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _build_tile_pairs(tiles: DataFrame, offsets: list[int]) -> DataFrame:
    """Return the members of each candidate tile pair, pairing tile ids before joining members."""
    offset = F.explode(nested_literal(offsets, "array<long>")).alias("step")
    neighbour_cells = tiles.select("tile", offset).withColumn(
        "cell", F.col("tile.cell") + F.col("step")
    )
    other_tiles = tiles.toDF("other_tile", "other_members")
    id_pairs = neighbour_cells.join(
        other_tiles.select("other_tile", "other_tile.cell"), "cell"
    )
    # Tiles are small but expensive to compare, so set the partition count to prevent coalescing.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        id_pairs.filter(F.col("tile") <= F.col("other_tile"))
        .join(tiles, "tile")
        .repartition(num_partitions, "other_tile")
        .join(other_tiles, "other_tile")
        .select("members", "other_members")
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges, num_edges = [], 0
    for batch in batches:
        for left_tile, right_tile in zip(*batch.columns):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            if len(rows):
                edges.append([left[rows], right[columns]])
                num_edges += len(rows)
            if num_edges >= MAX_EDGES_IN_MEMORY:
                yield _spanning_forest(np.hstack(edges))
                edges, num_edges = [], 0
    if edges:
        yield _spanning_forest(np.hstack(edges))


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = nodes[root] != nodes
    return pa.record_batch(
        {"one": nodes[is_non_root], "other": nodes[root[is_non_root]]}
    )
