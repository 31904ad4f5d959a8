"""Toxicity scoring with a linear classifier over character n-grams.

Each feature is an n-gram's term frequency times its naive Bayes log-count ratio, as in Wang and
Manning, "Baselines and Bigrams" (2012). Logistic regression then needs only small weights for
n-grams with high ratios, so regularisation mostly affects the others.

Term frequencies saturate, as in BM25. Several insults sharing a stem therefore outweigh a single
accidental match, while each n-gram's contribution stays bounded in long texts. Only n-grams that
are positively associated with toxicity are used, so surrounding clean text cannot offset an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts
from tillhouse.llm.ngrams import NgramHasher, Vocabulary
from tillhouse.llm.sparse_regression import fit_logistic_regression
from tillhouse.llm.training import (
    sample_distinct_binary_labels,
    sigmoid,
    downweight_near_duplicates,
)
from tillhouse.scratch import materialize

NGRAM_HASHER = NgramHasher(shortest=3, longest=7, bits=22)

# An n-gram is selected only if its G-test statistic against the label exceeds this threshold.
SIGNIFICANCE_THRESHOLD = 15.1

# Pseudocount added to every n-gram, split between the classes in proportion to their size.
SMOOTHING = 2.0

# Term frequency is 1 for a single occurrence; further occurrences add less than this in total.
SATURATION = 3


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Linear model with a log-count ratio and a regression weight for each vocabulary n-gram."""

    vocabulary: Vocabulary
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[str]) -> np.ndarray:
        coefficients = self.ratios * self.weights
        features = (_extract_features(self.vocabulary, text) for text in texts)
        dot_products = [
            coefficients[columns] @ frequencies for columns, frequencies in features
        ]
        return sigmoid(np.array(dot_products) + self.intercept)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 8_000,
    penalty: float = 30.0,
) -> ToxicityModel:
    """Train a model from `labels`, which holds a document id and a label (1 if toxic, else 0).

    The model is fitted on at most `rows_per_label` distinct, untruncated texts per class, with
    near-duplicates downweighted. It keeps every n-gram significantly associated with toxicity.
    Class weights are balanced, however rare toxic texts are. With no examples, every score is 0.5.
    """
    examples = downweight_near_duplicates(
        sample_distinct_binary_labels(docs, labels, rows_per_label).rows
    )
    significant_ngrams = _compute_log_count_ratios(examples).toArrow().sort_by("bucket")
    vocabulary = Vocabulary(NGRAM_HASHER, significant_ngrams["bucket"].to_numpy())
    ratios = significant_ngrams["ratio"].to_numpy()

    features = map_texts(
        lambda texts: list(
            zip(*(_extract_features(vocabulary, text) for text in texts.to_pylist()))
        ),
        "columns array<int>, values array<float>",
    )
    training_df = examples.withColumn("found", features).select(
        "doc_id", "label", "weight", "found.*"
    )
    weights = fit_logistic_regression(training_df, ratios, penalty)
    return ToxicityModel(vocabulary, ratios, weights[:-1], weights[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for every row, without a shuffle.

    Texts are never truncated. Null and empty texts are scored by the intercept alone. Null and
    duplicate ids pass through, other columns are ignored, and empty input produces empty output.
    """
    prediction = map_texts(
        lambda texts: [model.scores(texts.to_pylist())], "score double"
    )
    return docs.select("doc_id", prediction["score"].alias("score"))


def _extract_features(
    vocabulary: Vocabulary, text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and term frequencies of the text's in-vocabulary n-grams."""
    buckets, counts = vocabulary.ngrams.counted_in(text)
    in_vocabulary = vocabulary.has(buckets)
    return vocabulary.columns_of(buckets[in_vocabulary]), _term_frequencies(
        counts[in_vocabulary]
    )


def _term_frequencies(counts: np.ndarray) -> np.ndarray:
    """Return saturated term frequencies, rounded to sixteenths so sums are exact in any order."""
    saturated = counts * (SATURATION + 1) / (counts + SATURATION)
    return (np.round(16 * saturated) / 16).astype(np.float32)


def _compute_log_count_ratios(examples: DataFrame) -> DataFrame:
    """Return the `bucket` and `ratio` of n-grams that are significantly more common in toxic texts."""
    counts_df = materialize(
        examples.mapInArrow(_count_ngrams, "bucket long, clean double, toxic double")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = counts_df.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (total_clean and total_toxic):
        return counts_df.select("bucket", F.lit(0.0).alias("ratio")).limit(0)
    class_fractions = {"clean": total_clean / (total_clean + total_toxic)}
    class_fractions["toxic"] = 1 - class_fractions["clean"]

    def smoothed_rate(class_name: str) -> Column:
        return F.col(class_name) / class_fractions[class_name] + SMOOTHING

    def g_test_term(class_name: str) -> Column:
        expected = (F.col("clean") + F.col("toxic")) * class_fractions[class_name]
        return F.coalesce(
            F.col(class_name) * F.log(F.col(class_name) / expected), F.lit(0.0)
        )

    return (
        counts_df.filter(
            2 * (g_test_term("clean") + g_test_term("toxic")) > SIGNIFICANCE_THRESHOLD
        )
        .select(
            "bucket",
            F.log(smoothed_rate("toxic") / smoothed_rate("clean")).alias("ratio"),
        )
        .filter(F.col("ratio") > 0)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each n-gram's weighted term frequencies per class within a partition."""
    counts = np.zeros((2, NGRAM_HASHER.bucket_count))
    for batch in batches:
        labels = batch["label"].to_pylist()
        weights = batch["weight"].to_numpy()
        for label, weight, text in zip(labels, weights, batch["text"]):
            buckets, occurrences = NGRAM_HASHER.counted_in(text.as_py())
            counts[label][buckets] += weight * _term_frequencies(occurrences)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0][seen], "toxic": counts[1][seen]}
    )
