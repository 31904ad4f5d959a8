"""Test every operator and stage with nulls, duplicates, ties, empty input and column name collisions."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text
from tillhouse.llm import queries
from tillhouse.llm.bpe import encode_texts
from tillhouse.llm.exact_dedup import group_exact_duplicates
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mix_targets import assign_cyclic_weights
from tillhouse.llm.mixing import CorpusMix
from tillhouse.llm.personal_data import find_personal_data
from tillhouse.llm.quality_model import score_quality, train_quality_model
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model

ONE, TWO, THREE = (generate_text(random.Random(seed), 60) for seed in range(3))
LONG_TEXT = generate_text(random.Random(3), 200_000)
ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    *[(3, ONE, "en", "a")] * 3,
    (3, ONE.upper(), None, "a"),
    (None, ONE, "en", "a"),
    *[(None, TWO, None, "a")] * 2,
    (4, THREE, "en", "a"),
    (4, LONG_TEXT, "en", "a"),
    (None, None, None, None),
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "key",
    "score",
    "size",
    "label",
    "kept",
    "words",
    "host",
    "weight",
)
CONFLICTING_COLUMNS += (
    "fingerprint",
    "root",
    "shard",
    "position",
    "ids",
    "spans",
    "found",
    "body",
    "a.b c",
)


def make_labels(docs):
    return docs.select("doc_id", F.nullif(F.col("doc_id") % 3, F.lit(2)))


OPERATORS = {
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, make_labels(docs))
    ),
    "mix": lambda docs: CorpusMix(docs, assign_cyclic_weights(docs, (1, 2))).report(),
    "language": lambda docs: identify_languages(
        docs, train_language_model(docs, docs.select("doc_id", "lang"))
    ),
    "personal data": find_personal_data,
    "tokens": lambda docs: encode_texts(docs, queries.load_standard_bpe()),
    "quality score": lambda docs: score_quality(
        docs, train_quality_model(docs, make_labels(docs))
    ),
    "near duplicates": group_near_duplicates,
    "exact duplicates": lambda docs: group_exact_duplicates(docs).drop("kept"),
    "quality rules": apply_quality_rules,
    "licenses": scan_licenses,
}


@pytest.fixture(scope="module")
def odd(spark):
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return documents(spark, ROWS).withColumns(
        {**extra_columns, "tags": F.expr("map('a', doc_id)")}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(odd, name):
    result = OPERATORS[name](odd).collect()
    assert_rows_equal([row[:1] for row in result], [row[:1] for row in ROWS])
    assert not any("mine" in row for row in result)

    (null_result,), (empty_result,), duplicates = (
        [r[1:] for r in result if r[0] == n] for n in (1, 2, 3)
    )
    assert null_result == empty_result
    assert max(map(duplicates.count, duplicates)) >= 3


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input(odd, name):
    assert OPERATORS[name](odd.limit(0)).isEmpty()


def test_deduplication_prefers_non_null_ids(odd):
    exact_df = group_exact_duplicates(odd).filter("doc_id IS NULL")
    expected = [(3, 5, False), (2, 3, False), *[(None, 2, True)] * 2]
    assert_rows_equal(exact_df.select("keep_id", "group_size", "kept"), expected)
    near_df = group_near_duplicates(odd).filter("doc_id IS NULL")
    assert_rows_equal(near_df.select("component_id"), [(3,), (1,), (None,), (None,)])


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 3, 3, 3, None, None, None, 4, 4]),
        ("exact_dedup", [2, 3, None, 4, 4]),
        ("simhash_near_dedup", [1, 3, None, 4, 4]),
        ("mix_sources", [3, 3, 3, 3, None, None, None, 4, 4]),
    ],
)
def test_stage_preserves_schema_and_row_values(spark, odd, name, kept):
    result = dict(STAGES)[name](spark, odd, "")
    assert result.dtypes == odd.dtypes
    output_rows = result.collect()
    input_rows = odd.collect()
    assert_rows_equal([row[:1] for row in output_rows], zip(kept))
    assert all(row in input_rows for row in output_rows)


def test_last_stage_encodes_every_row(spark, odd):
    tokens = STAGES[-1][1](spark, odd, "").select("doc_id", "decoded_sha256")
    assert_rows_equal(
        tokens, odd.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256))
    )


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_empty_input(spark, odd, name):
    assert dict(STAGES)[name](spark, odd.limit(0), "").isEmpty()
