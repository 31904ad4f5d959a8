"""Language identification with a string kernel.

Uses the blended spectrum presence kernel: the number of distinct n-grams, up to a maximum length,
that two texts share, normalised so that a text's similarity to itself is 1 (Ionescu,
Popescu and Cahill, "Can characters reveal your native language?", 2014). The Nyström method
(Williams and Seeger, 2001) approximates the kernel using a few landmark texts, and a one-vs-rest
ridge regression per language fits a coefficient for each landmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import MAX_SLICE_BYTES, map_texts, iter_slices
from tillhouse.llm.ngrams import NgramHasher, Vocabulary, sorted_distinct
from tillhouse.llm.training import sample_by_label

UNDETERMINED = "und"
SPECTRUM_NGRAMS = NgramHasher(shortest=1, longest=4, bits=18)

# Inverse temperature of the softmax that converts regression outputs (0/1 targets) to probabilities.
SOFTMAX_SCALE = 12.0

# Maximum number of texts and n-grams in a single matrix multiplication.
TEXTS_PER_BATCH = 128
NGRAMS_PER_BATCH = 4_096

# Maximum number of training tasks. The driver collects a landmark-by-landmark matrix from each.
NUM_TRAINING_TASKS = 16


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted one-vs-rest language classifier.

    Attributes:
        languages: The sorted class labels.
        vocabulary: The landmarks' n-grams. No other n-grams contribute to a kernel with a landmark.
        weights: An n-gram-by-language matrix. The outputs are (texts @ landmarks) @ coefficients,
            and precomputing landmarks @ coefficients avoids the wider product in every batch.
    """

    languages: list[str]
    vocabulary: Vocabulary
    weights: np.ndarray

    def outputs(self, texts: list[str]) -> np.ndarray:
        """Return the raw regression output for each text and language."""
        return _presence_product(texts, self.vocabulary, self.weights)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        outputs = self.outputs(texts)
        scores = 1 / np.exp(
            SOFTMAX_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
        ).sum(axis=1)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.array(self.languages, object)[outputs.argmax(axis=1)]
        return (
            list(np.where(has_letter, predictions, UNDETERMINED)),
            scores * has_letter,
        )


def train_language_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_language: int = 3_000,
    landmarks: int = 256,
    penalty: float = 0.1,
) -> LanguageModel:
    """Train a language classifier from `labels`, which maps document ids to languages.

    The model is fitted on at most `rows_per_language` untruncated texts per language. `landmarks`
    is divided evenly among the languages, with at least one each. Texts without letters are ignored.
    """
    sample = sample_by_label(docs, labels, rows_per_language)
    examples = sample.rows.filter(F.col("text").rlike(r"\p{L}"))
    landmark_table = _select_landmarks(
        examples, max(landmarks // max(len(sample.totals), 1), 1)
    )
    languages = sorted(set(landmark_table["label"].to_pylist()))
    buckets = pc.list_flatten(landmark_table["buckets"]).to_numpy()
    vocabulary = Vocabulary(SPECTRUM_NGRAMS, sorted_distinct(buckets))
    if not languages:
        return LanguageModel([], vocabulary, np.zeros((0, 0)))

    presence = np.zeros((len(vocabulary), len(landmark_table)), bool)
    presence[
        vocabulary.columns_of(buckets),
        pc.list_parent_indices(landmark_table["buckets"]),
    ] = True
    scale = presence.sum(axis=0) ** -0.5
    landmark_kernel = _blockwise_matmul(presence.T, presence) * np.outer(scale, scale)
    gram, moments = _compute_normal_equations(
        examples, languages, vocabulary, presence, scale
    )

    # Use least squares because duplicate landmarks make the system singular.
    coefficients = np.linalg.lstsq(gram + penalty * landmark_kernel, moments)[0]
    weights = _blockwise_matmul(presence, scale[:, None] * coefficients)
    return LanguageModel(languages, vocabulary, weights.astype(np.float32))


def predict_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct column of `lang_pred` and `score`, as described in `identify_languages`."""
    return map_texts(
        lambda texts: model.predict(texts.to_pylist()),
        "lang_pred string, score double",
        text,
        slice_rows=TEXTS_PER_BATCH,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, without a shuffle.

    The score is the top language's softmax probability, from 0 to 1. Ties go to the first language
    in sorted order. Null texts and texts without letters get `und` with score 0, as does every text
    if the model has no languages. Texts are never truncated. Null and duplicate ids pass through,
    other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows with a language score of at least `min_score`, with all their columns.

    Null texts and texts without letters are dropped. If the model has no languages, all other rows
    are kept. Rows are scored independently, so duplicates are either all kept or all dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    score = predict_language(model)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _select_landmarks(examples: DataFrame, per_language: int) -> pa.Table:
    """Collect the `label` and n-gram `buckets` of up to `per_language` examples per language."""
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("doc_id"))
    )
    spectrum = map_texts(
        lambda texts: [
            [
                SPECTRUM_NGRAMS.present_in(text).astype(np.int32)
                for text in texts.to_pylist()
            ]
        ],
        "buckets array<int>",
    )
    landmarks = examples.withColumn("place", row_number).filter(
        F.col("place") <= per_language
    )
    table = landmarks.select(
        "label", "place", spectrum["buckets"].alias("buckets")
    ).toArrow()
    return table.sort_by([("label", "ascending"), ("place", "ascending")])


def _compute_normal_equations(
    examples: DataFrame,
    languages: list[str],
    vocabulary: Vocabulary,
    presence: np.ndarray,
    scale: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y for the example-by-landmark kernel matrix K and one-hot labels Y."""
    shape = (len(scale), len(scale) + len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for batch_slice in iter_slices(
                batch, pc.binary_length(batch["text"]), MAX_SLICE_BYTES, TEXTS_PER_BATCH
            ):
                kernels = (
                    _presence_product(
                        batch_slice["text"].to_pylist(), vocabulary, presence
                    )
                    * scale
                )
                targets = np.equal.outer(batch_slice["label"].to_pylist(), languages)
                sums += kernels.T @ np.hstack([kernels, targets])
        yield pa.record_batch({"sums": [sums.ravel()]})

    partial_sums = (
        examples.coalesce(NUM_TRAINING_TASKS)
        .mapInArrow(sum_partition, "sums array<double>")
        .toArrow()
    )
    sums = (
        pc.list_flatten(partial_sums["sums"]).to_numpy().reshape(-1, *shape).sum(axis=0)
    )
    return sums[:, : len(scale)], sums[:, len(scale) :]


def _presence_product(
    texts: list[str], vocabulary: Vocabulary, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the texts' L2-normalised presence vectors by a matrix with one row per n-gram."""
    presence = np.zeros((len(texts), len(vocabulary)), bool)
    ngram_counts = np.empty((len(texts), 1))
    for row, text in enumerate(texts):
        buckets = vocabulary.ngrams.present_in(text)
        presence[row][vocabulary.columns_of(buckets)] = True
        ngram_counts[row] = len(buckets)
    return _blockwise_matmul(presence, matrix) / np.sqrt(ngram_counts)


def _blockwise_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left @ right`, casting boolean matrices to float one block at a time."""
    product = np.zeros((len(left), right.shape[1]))
    for i in range(0, len(left), NGRAMS_PER_BATCH):
        for k in range(0, len(right), NGRAMS_PER_BATCH):
            rows = slice(i, i + NGRAMS_PER_BATCH)
            inner = slice(k, k + NGRAMS_PER_BATCH)
            product[rows] += left[rows, inner].astype(np.float32) @ right[inner].astype(
                np.float32
            )
    return product
