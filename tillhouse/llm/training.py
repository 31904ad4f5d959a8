"""Sampling and weighting of labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.llm.batches import map_texts
from tillhouse.llm.chance import uniform
from tillhouse.llm.ngrams import NgramHasher
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

MAX_LABELS = 500

# Near-duplicates are detected with bottom-k sketches: each text's smallest passage (shingle) hashes.
PASSAGE_HASHER = NgramHasher(shortest=24, longest=24, bits=32)
SKETCH_SIZE = 63


@dataclass(frozen=True)
class TrainingSample:
    """Examples with `doc_id`, `label` and `text`, and each label's count before sampling."""

    rows: DataFrame
    totals: dict[Any, int]


def held_out() -> Column:
    """Return true for the third of ids in the holdout set, and false otherwise or for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def sample_by_label(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> TrainingSample:
    """Sample at most `rows_per_label` documents per label, using a hash of the document id.

    `labels` has two columns: a document id and its label. Rows with a null id, label or text are
    dropped. Duplicate ids produce one example per distinct label.
    """
    labels = labels.toDF("doc_id", "label").filter(all_not_null("doc_id", "label"))
    label_counts = dict(
        sorted(labels.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(
            f"a classifier can learn at most {MAX_LABELS} different labels"
        )

    # Downsample first to avoid skew: the window processes all rows of a label in a single task.
    sample_key = uniform(F.col("doc_id"))
    for label, count in label_counts.items():
        if count > 2 * rows_per_label:
            labels = labels.filter(
                (F.col("label") != label) | (sample_key < 2 * rows_per_label / count)
            )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(sample_key, "doc_id")
    )
    sampled_df = (
        labels.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= rows_per_label)
    )

    texts_df = docs.select("doc_id", "text").filter(F.isnotnull("text"))
    examples = texts_df.join(F.broadcast(sampled_df), "doc_id").groupBy(
        "doc_id", "label"
    )
    return TrainingSample(
        materialize(examples.agg(F.max("text").alias("text"))), label_counts
    )


def sample_binary_labels(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> TrainingSample:
    """Apply `sample_by_label` after mapping every label other than 0 or false to 1."""
    is_positive = F.col("label").cast("boolean").cast("int")
    return sample_by_label(
        docs,
        labels.toDF("doc_id", "label").withColumn("label", is_positive),
        rows_per_label,
    )


def sample_distinct_binary_labels(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> TrainingSample:
    """Apply `sample_binary_labels` to distinct texts, using each text's digest as its `doc_id`.

    Texts are deduplicated before sampling so that duplicates do not use up the per-label limit.
    """
    labels = labels.toDF("doc_id", "label").withColumn(
        "label", F.col("label").cast("boolean")
    )
    texts_df = docs.select(
        "doc_id", "text", F.sha2(F.col("text").cast("string"), 256).alias("digest")
    )
    labelled_df = lookup_join(
        texts_df.drop("text"), labels.distinct(), "doc_id", "inner"
    )
    digest_labels_df = materialize(labelled_df.select("digest", "label").distinct())
    return sample_binary_labels(
        texts_df.withColumn("doc_id", F.col("digest")), digest_labels_df, rows_per_label
    )


def downweight_near_duplicates(examples: DataFrame) -> DataFrame:
    """Add a `weight` column so that each group of near-duplicates has a total weight of about 1.

    The weight is the reciprocal of the median number of same-label examples containing each passage
    in the text's sketch. A mostly unique text has weight 1. Weights are binary fractions, so their
    sums are exact.
    """
    sketch = map_texts(
        lambda texts: [
            [
                PASSAGE_HASHER.present_in(t)[:SKETCH_SIZE].tolist()
                for t in texts.to_pylist()
            ]
        ],
        "passages array<long>",
    )
    example_key = ["doc_id", "label"]
    passage_key = ["label", "passage"]
    passages_df = materialize(
        examples.select(*example_key, F.explode(sketch["passages"]).alias("passage"))
    )
    passage_counts_df = lookup_join(
        passages_df, passages_df.groupBy(passage_key).count(), passage_key
    )
    weight = F.ceil((1 << 20) / F.median("count")) / (1 << 20)
    weights_df = materialize(
        passage_counts_df.groupBy(example_key).agg(weight.alias("weight"))
    )
    return examples.join(F.broadcast(weights_df), example_key, "left").fillna(
        {"weight": 1.0}
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without numerical overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))
