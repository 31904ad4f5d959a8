"""Score document quality with an additive model over surface text features."""

from __future__ import annotations

import operator
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.additive import AdditiveModel, fit_additive_model
from tillhouse.llm.batches import map_texts
from tillhouse.llm.ngrams import to_code_points
from tillhouse.llm.training import sample_binary_labels
from tillhouse.llm.words import iter_word_chunks

SENTENCE_ENDS = (".", "!", "?", '"', "。")


def extract_text_features(text: str) -> dict[str, float]:
    """Return a text's language-independent features by name. All are 0 for an empty text."""
    counts = np.bincount(to_code_points(text))
    code_points = np.flatnonzero(counts)
    char_counts = Counter(
        dict(zip(map(chr, code_points.tolist()), counts[code_points].tolist()))
    )
    category_counts: Counter[str] = Counter()
    uppercase_count = 0
    for char, count in char_counts.items():
        category_counts[
            "Z" if char.isspace() else unicodedata.category(char)[0]
        ] += count
        uppercase_count += count * char.isupper()

    word_freqs: Counter[bytes] = Counter()
    adjacent_repeats = 0
    carryover: list[bytes] = []
    for chunk in iter_word_chunks(text.encode()):
        word_freqs.update(chunk)
        words = carryover + chunk
        adjacent_repeats += sum(map(operator.eq, words, words[1:]))
        carryover = words[-1:]
    lines = [line for line in map(str.strip, text.split("\n")) if line]

    length, word_count = len(text), word_freqs.total()
    return {
        "words": word_count,
        "word_length": _safe_divide(length - category_counts["Z"], word_count),
        "letter_share": _safe_divide(
            category_counts["L"] + category_counts["M"], length
        ),
        "capital_share": _safe_divide(uppercase_count, category_counts["L"]),
        "digit_share": _safe_divide(category_counts["N"], length),
        "punctuation_share": _safe_divide(category_counts["P"], length),
        "symbol_share": _safe_divide(category_counts["S"], length),
        "control_share": _safe_divide(category_counts["C"], length),
        "stops_per_word": _safe_divide(char_counts["."], word_count),
        "commas_per_word": _safe_divide(char_counts[","], word_count),
        "exclamations_per_word": _safe_divide(
            char_counts["!"] + char_counts["?"], word_count
        ),
        "distinct_word_share": _safe_divide(len(word_freqs), word_count),
        "top_word_share": _safe_divide(max(word_freqs.values(), default=0), word_count),
        "echoed_word_share": _safe_divide(adjacent_repeats, word_count),
        "words_per_line": _safe_divide(word_count, len(lines)),
        "repeated_line_share": _safe_divide(len(lines) - len(set(lines)), len(lines)),
        "ended_line_share": _safe_divide(
            sum(line.endswith(SENTENCE_ENDS) for line in lines), len(lines)
        ),
    }


def _safe_divide(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0


# The order matches the feature indices used by a model's terms.
FEATURE_NAMES = tuple(extract_text_features(""))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 10_000,
    num_cycles: int = 60,
    num_pairs: int = 8,
) -> AdditiveModel:
    """Train a quality model from `labels`: a document id and a label (1 if good, otherwise 0).

    The model is fitted on the features of at most `rows_per_label` untruncated texts per class,
    reweighted to the original class distribution. With no training examples, every score is 0.5.
    """
    sample = sample_binary_labels(docs, labels, rows_per_label)
    extracted = map_texts(
        lambda texts: [list(_build_feature_matrix(texts))], "features array<double>"
    )
    table = sample.rows.select(
        "doc_id", "label", extracted["features"].alias("features")
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    targets = table["label"].to_numpy()

    class_totals = np.array([sample.totals.get(label, 0) for label in (0, 1)])
    sample_weights = (
        class_totals[targets]
        / class_totals.sum()
        * len(targets)
        / np.bincount(targets)[targets]
    )
    return fit_additive_model(features, targets, sample_weights, num_cycles, num_pairs)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return `doc_id` and a quality `score` from 0 to 1 for every row, without a shuffle.

    Texts are never truncated, and a null text is scored as an empty one. Null and duplicate ids
    pass through, other columns are ignored, and empty input yields empty output.
    """
    scored = map_texts(
        lambda texts: [model.probabilities(_build_feature_matrix(texts))],
        "score double",
    )
    return docs.select("doc_id", scored["score"].alias("score"))


def _build_feature_matrix(texts: pa.StringArray) -> np.ndarray:
    return np.array(
        [list(extract_text_features(text).values()) for text in texts.to_pylist()],
        float,
    )
