"""Test the toxicity classifier's features, naive Bayes log-count ratios and held-out accuracy."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_doc_id, documents, generate_text, write_corpus
from tillhouse.llm import ngrams, queries
from tillhouse.llm.toxicity import (
    NGRAM_HASHER,
    SMOOTHING,
    score_toxicity,
    train_toxicity_model,
)
from tillhouse.llm.training import sample_by_label

# Synthetic placeholders for insults.
TOXIC_WORDS = ("grobnik", "zuffwad", "plonkard")


def generate_labelled_examples(rng, count):
    for doc_id in range(count):
        words = generate_text(rng, rng.randint(20, 200)).split(" ")
        is_toxic = doc_id % 5 == 0
        for toxic_word in rng.choices(TOXIC_WORDS, k=2 * is_toxic):
            words.insert(rng.randrange(len(words)), toxic_word)
        yield doc_id, " ".join(words), int(is_toxic)


EXAMPLES = list(generate_labelled_examples(random.Random(1), 400))


@pytest.fixture(scope="module")
def model(spark):
    labels = spark.createDataFrame([(doc_id, label) for doc_id, _, label in EXAMPLES])
    return train_toxicity_model(documents(spark, [row[:2] for row in EXAMPLES]), labels)


def test_ngram_buckets_are_independent_of_window_size(monkeypatch):
    text = generate_text(random.Random(2), 60).replace("\n", " ")
    buckets = NGRAM_HASHER.present_in(text)
    expected_ngrams = {
        f" {text} "[i : i + n] for n in range(3, 8) for i in range(len(text) + 3 - n)
    }
    assert len(expected_ngrams) - 3 <= len(buckets) <= len(expected_ngrams)
    monkeypatch.setattr(ngrams, "WINDOW", 5)
    assert np.array_equal(NGRAM_HASHER.present_in(text), buckets)


@pytest.mark.parametrize("window", [5, 64, ngrams.WINDOW])
@pytest.mark.parametrize("text", ["", "a", "ab ab ab abab", "🛒🛒🛒🛒🛒 x" * 30])
def test_every_ngram_is_counted_once(monkeypatch, window, text):
    monkeypatch.setattr(ngrams, "WINDOW", window)
    expected_ngrams = [
        f" {text} "[i : i + n] for n in range(3, 8) for i in range(len(text) + 3 - n)
    ]
    buckets, counts = NGRAM_HASHER.counted_in(text)
    assert np.array_equal(buckets, NGRAM_HASHER.present_in(text))
    assert sorted(counts) == sorted(Counter(expected_ngrams).values())


def test_log_count_ratios_match_naive_bayes(model):
    counts = [Counter(), Counter()]
    for _, text, label in EXAMPLES:
        for bucket, count in zip(*NGRAM_HASHER.counted_in(text)):
            counts[label][int(bucket)] += round(16 * 4 * count / (count + 3)) / 16
    shares = [
        class_counts.total() / (counts[0].total() + counts[1].total())
        for class_counts in counts
    ]

    def compute_log_ratio(bucket):
        clean, toxic = (
            class_counts[bucket] / share + SMOOTHING
            for class_counts, share in zip(counts, shares)
        )
        return math.log(toxic / clean)

    assert len(model.ratios) > 20
    assert model.ratios == pytest.approx(
        list(map(compute_log_ratio, model.vocabulary.buckets.tolist()))
    )


def test_classifies_held_out_texts(spark, model):
    held_out = list(generate_labelled_examples(random.Random(3), 200))
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, [row[:2] for row in held_out]), model)
    )
    assert [int(scores[doc_id].score >= 0.7) for doc_id, *_ in held_out] == [
        row[2] for row in held_out
    ]


def test_more_words_with_a_toxic_stem_score_higher(model):
    clean_text = generate_text(random.Random(5))
    suffixes = ["", " zuffwads", " zuffwads zuffwadly zuffwadding"]
    clean_score, one_word_score, three_word_score = model.scores(
        [clean_text + suffix for suffix in suffixes]
    )
    assert clean_score < one_word_score < three_word_score


def test_detects_toxic_word_at_end_of_very_long_text(spark, model):
    long_text = generate_text(random.Random(4), 100_000)
    scores = collect_by_doc_id(
        score_toxicity(
            documents(spark, [(1, long_text), (2, f"{long_text} ZUFFWAD")]), model
        )
    )
    assert scores[1].score < 0.3 and scores[2].score >= 0.7


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(labels):
        folder = tmp_path_factory.mktemp("corpus")
        corpus = write_corpus(folder, [row[:2] for row in EXAMPLES], labels)
        return collect_by_doc_id(queries.toxicity_scores(spark, corpus))

    baseline = compute_scores([(doc_id, 1, label) for doc_id, _, label in EXAMPLES])
    flipped_labels = [
        (doc_id, 1, label ^ baseline[doc_id].held_out) for doc_id, _, label in EXAMPLES
    ]
    assert compute_scores(flipped_labels) == baseline


def train_model(spark, examples, **options):
    labels = spark.createDataFrame([(doc_id, label) for doc_id, _, label in examples])
    return train_toxicity_model(
        documents(spark, [row[:2] for row in examples]), labels, **options
    )


def test_vocabulary_retains_informative_ngrams(spark):
    rng = random.Random(6)
    # Additional synthetic placeholders for insults.
    toxic_words = ["".join(rng.choices("bcdfjkmpqvxz", k=10)) for _ in range(300)]
    toxic_examples = [
        (doc_id, " ".join(rng.sample(toxic_words, 150)), 1) for doc_id in range(60)
    ]
    clean_examples = [(doc_id, generate_text(rng, 400), 0) for doc_id in range(60, 120)]
    expected_buckets = np.unique(
        np.concatenate([NGRAM_HASHER.present_in(word) for word in toxic_words])
    )
    assert len(expected_buckets) > 8_000
    assert (
        train_model(spark, toxic_examples + clean_examples)
        .vocabulary.has(expected_buckets)
        .mean()
        > 0.99
    )


@pytest.mark.parametrize("edits, options", [(0, {"rows_per_label": 100}), (8, {})])
def test_duplicates_of_one_toxic_text_do_not_dominate_training(spark, edits, options):
    rng = random.Random(7)
    original = f"{generate_text(rng, 200, 'de')} {TOXIC_WORDS[0]} {generate_text(rng, 200, 'ru')}".split(
        " "
    )
    duplicates = []
    for doc_id in range(1000, 3000):
        words = original.copy()
        for index in rng.sample(range(len(words)), edits):
            words[index] += f" {generate_text(rng, 1)}"
        duplicates.append((doc_id, " ".join(words), 1))

    model = train_model(spark, EXAMPLES + duplicates, **options)
    _, texts, labels = zip(*generate_labelled_examples(random.Random(3), 200))
    assert tuple(model.scores(texts) >= 0.7) == labels
    assert model.scores([generate_text(rng, 200, "de")])[0] < 0.3


def test_distributed_fit_matches_local_fit(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.sparse_regression.DESCENT_STEPS", 4)
    local = train_model(spark, EXAMPLES)
    monkeypatch.setattr("tillhouse.llm.sparse_regression.LOCAL_ENTRIES", 0)
    distributed = train_model(spark, EXAMPLES)
    assert local.weights.any()
    assert [*distributed.weights, distributed.intercept] == pytest.approx(
        [*local.weights, local.intercept]
    )


def test_sample_is_bounded_per_label_and_skips_nulls(spark):
    docs = spark.range(3000).selectExpr(
        "id % 1500 AS doc_id", "nullif(id % 1500, 7) || '' AS text"
    )
    labels = docs.select(
        "doc_id", F.expr("CASE WHEN doc_id < 10 THEN 'rare' ELSE 'common' END")
    )
    nulls = spark.sql("VALUES (NULL, 'rare'), (20L, NULL)")
    sample = sample_by_label(docs, labels.distinct().union(nulls), rows_per_label=50)
    assert dict(sample.rows.groupBy("label").count().collect()) == {
        "rare": 9,
        "common": 50,
    }
    assert sample.totals == {"rare": 10, "common": 1490}
