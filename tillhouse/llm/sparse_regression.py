"""Distributed logistic regression on a sparse feature matrix."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import lengths_to_offsets, iter_with_memory_release
from tillhouse.llm.training import sigmoid
from tillhouse.scratch import materialize

DESCENT_STEPS = 300

# Matrices with at most this many entries are collected to the driver to avoid a Spark job per step.
LOCAL_ENTRIES = 1 << 24
LOCAL_BLOCK_ROWS = 512

# Maps a block of rows to its partial sum for each column.
BlockFunction = Callable[[pa.RecordBatch], np.ndarray]


def fit_logistic_regression(
    df: DataFrame, scales: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its weights, with the intercept last.

    Each row has a `doc_id`, a `label` of 0 or 1, a sample `weight` within its class, and positive
    `values` at the indices in `columns`. Values are multiplied by the positive per-column `scales`.
    Class weights are balanced. Training uses accelerated gradient descent, with the largest safe
    step size for each weight derived from an upper bound on the curvature.
    """
    intercept_feature = {
        "columns": F.array_append("columns", len(scales)),
        "values": F.array_append("values", F.lit(1).cast("float")),
    }
    matrix = materialize(df.withColumns(intercept_feature))
    scales = np.append(scales, 1.0)
    class_totals, entries = np.zeros(2), 0
    class_stats_df = matrix.groupBy("label").agg(
        F.sum("weight"), F.sum(F.size("columns"))
    )
    for label, total_weight, class_entries in class_stats_df.collect():
        class_totals[label], entries = total_weight, entries + class_entries
    weights = lookahead = np.zeros(len(scales))
    if not entries:
        return weights
    balance = np.divide(
        class_totals.mean(), class_totals, out=np.zeros(2), where=class_totals > 0
    )

    with _block_aggregator(matrix, entries) as sum_blocks:
        curvature = (
            scales
            * sum_blocks(partial(_column_sums, _curvature_bound, scales, balance))
            + penalty
        )
        for step in range(DESCENT_STEPS):
            residual_sums = sum_blocks(
                partial(_column_sums, _residuals, scales * lookahead, balance)
            )
            gradient = scales * residual_sums + penalty * lookahead
            previous_weights, weights = weights, lookahead - gradient / curvature
            lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights


@contextmanager
def _block_aggregator(
    matrix: DataFrame, entries: int
) -> Iterator[Callable[[BlockFunction], np.ndarray]]:
    """Yield a function that sums per-block results, on the driver if the matrix is small, else in Spark."""
    if entries <= LOCAL_ENTRIES:
        table = matrix.toArrow().sort_by(
            [("doc_id", "ascending"), ("label", "ascending")]
        )
        yield lambda block_fn: sum(map(block_fn, table.to_batches(LOCAL_BLOCK_ROWS)))
        return
    repartitioned_df = matrix.repartition(
        matrix.sparkSession.sparkContext.defaultParallelism
    )
    blocks = repartitioned_df.mapInArrow(_pickle_batches, "block binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield lambda block_fn: blocks.map(block_fn).treeReduce(np.add)
    finally:
        blocks.unpersist()


def _pickle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        yield pa.record_batch({"block": [pickle.dumps(batch)]})


def _column_sums(
    response: Callable[[np.ndarray, np.ndarray], np.ndarray],
    effects: np.ndarray,
    balance: np.ndarray,
    block: pa.RecordBatch,
) -> np.ndarray:
    """Sum the block's weighted rows, scaling each by `response` of its dot product with `effects`."""
    columns = block["columns"].flatten().to_numpy().astype(np.intp)
    values = block["values"].flatten().to_numpy()
    lengths = block["columns"].value_lengths().to_numpy()
    labels = block["label"].to_numpy()
    dot_products = np.add.reduceat(
        values * effects[columns], lengths_to_offsets(lengths)[:-1]
    )
    row_factors = (
        response(dot_products, labels) * block["weight"].to_numpy() * balance[labels]
    )
    return np.bincount(columns, values * np.repeat(row_factors, lengths), len(effects))


def _residuals(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return sigmoid(log_odds) - labels


def _curvature_bound(masses: np.ndarray, _labels: np.ndarray) -> np.ndarray:
    """Bound the curvature using the sigmoid's maximum derivative of 1/4."""
    return masses / 4
