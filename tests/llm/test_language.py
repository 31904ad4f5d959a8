"""Tests for language identification, using closed-form kernel ridge regression as a reference."""

import random

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import SYLLABLES, collect_by_doc_id, documents, generate_text
from tillhouse.llm.language import (
    SPECTRUM_NGRAMS,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)

LANGUAGES = sorted(SYLLABLES)


def make_corpus(seed, num_docs, max_words):
    rng = random.Random(seed)
    langs = enumerate(LANGUAGES * (num_docs // len(LANGUAGES)))
    return [
        (doc_id, generate_text(rng, rng.randint(5, max_words), lang), lang)
        for doc_id, lang in langs
    ]


def train_model(spark, rows, **options):
    docs = documents(spark, rows)
    return train_language_model(docs, docs.select("doc_id", "lang"), **options)


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, make_corpus(1, 300, 100), landmarks=30)


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    def kernel(left, right):
        ngrams = [
            set(SPECTRUM_NGRAMS.present_in(row[1]).tolist()) for row in (left, right)
        ]
        return len(ngrams[0] & ngrams[1]) / (len(ngrams[0]) * len(ngrams[1])) ** 0.5

    train_rows = make_corpus(2, 24, 30)
    test_rows = make_corpus(3, 9, 30)
    gram_matrix = np.array(
        [[kernel(left, right) for right in train_rows] for left in train_rows]
    )
    one_hot_labels = np.array(
        [[row[2] == lang for lang in LANGUAGES] for row in train_rows], float
    )
    coefficients = np.linalg.solve(
        gram_matrix + 0.3 * np.eye(len(train_rows)), one_hot_labels
    )
    expected = (
        np.array([[kernel(left, right) for right in train_rows] for left in test_rows])
        @ coefficients
    )

    model = train_model(spark, train_rows, landmarks=len(train_rows), penalty=0.3)
    assert model.outputs([row[1] for row in test_rows]) == pytest.approx(
        expected, abs=1e-4
    )


def test_predicts_language_of_unseen_texts(spark, model):
    test_rows = make_corpus(4, 300, 100)
    predictions_df = identify_languages(documents(spark, test_rows), model)
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"),
        [(row[0], row[2]) for row in test_rows],
    )
    assert all(0.5 < row.score <= 1 for row in predictions_df.collect())


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        documents(spark, enumerate([None, "", "12 + 3 🛒", "Ⅷ ²"])), model
    )
    assert_rows_equal(predictions_df.drop("doc_id"), [("und", 0.0)] * 4)


def test_long_text_is_classified_without_truncation(spark, model):
    text = "th " * 100_000 + generate_text(random.Random(5), 300, "ru")
    assert (
        collect_by_doc_id(identify_languages(documents(spark, [(1, text)]), model))[
            1
        ].lang_pred
        == "ru"
    )


def test_filter_drops_texts_in_unknown_languages(spark, model):
    texts = [generate_text(random.Random(6)), "東京は晴れ、大阪は雨です。", "404", None]
    assert_rows_equal(
        filter_by_language_score(documents(spark, enumerate(texts)), model).select(
            "doc_id"
        ),
        [(0,)],
    )


def test_identical_landmarks_with_conflicting_labels_split_the_score(spark):
    model = train_model(
        spark,
        [(doc_id, "same words", "de" if doc_id % 2 else "en") for doc_id in range(8)],
    )
    (prediction,) = identify_languages(
        documents(spark, [(1, "same words")]), model
    ).collect()
    assert (prediction.lang_pred, prediction.score) == ("de", pytest.approx(0.5))


def test_model_without_languages_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "some words"), (2, "12")])
    model = train_language_model(docs, docs.select("doc_id", "lang"))
    assert_rows_equal(
        identify_languages(docs, model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_rows_equal(filter_by_language_score(docs, model).select("doc_id"), [(1,)])
