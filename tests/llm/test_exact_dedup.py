"""Tests for exact deduplication, comparing the extendible hash index with a dict-based reference."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.by_hand import group_rows_by
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillhouse.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tillhouse.llm.hash_directory import HashDirectory
from tillhouse.sources.tables import Table


def make_corpus(seed, first_id=0):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "école",
        "École",
        "ÉCOLE",
        *(generate_text(rng, 12) for _ in range(150)),
    ]
    rng = random.Random(seed)
    sampled_texts = [*rng.choices(texts, k=400), *["The Same", "the same"] * 100]
    return list(enumerate(rng.sample(sampled_texts, len(sampled_texts)), first_id))


def expected_groups(rows):
    for body, duplicates in group_rows_by(
        rows, lambda row: (row[1] or "").encode().lower()
    ).items():
        max_id, digest = (
            max(doc_id for doc_id, _ in duplicates),
            hashlib.sha256(body).hexdigest(),
        )
        yield from (
            (doc_id, max_id, len(duplicates), doc_id == max_id, digest)
            for doc_id, _ in duplicates
        )


def test_directory_doubles_and_splits_only_overflowing_buckets():
    directory = HashDirectory().grown(np.array([1, 1, 1, 1, 2, 2, 9, 3]), capacity=4)
    assert directory.slots.tolist() == [
        0b10,
        0b10,
        0b10,
        0b10,
        0b110,
        0b110,
        0b1110,
        0b1111,
    ]
    assert directory.buckets_of(np.array([0, 0b10111, 0b11000]), 5).tolist() == [
        2,
        6,
        14,
    ]
    assert directory.owners(2)[directory.buckets].tolist() == [0, 0, 1, 1]

    updated = directory.grown(np.array([4, 0, 0, 4, 0, 0, 0, 0]), capacity=4)
    assert updated.depth == 3 and updated.buckets.tolist() == [
        0b100,
        0b101,
        0b110,
        0b1110,
        0b1111,
    ]


@pytest.mark.parametrize(
    "key_bits", [63, 7, 2], ids=["no chains", "some chains", "only chains"]
)
def test_groups_are_unaffected_by_hash_collisions(spark, as_if_large, key_bits):
    rows = make_corpus(2)
    index = TextIndex(spark, bucket_bytes=2_000, key_bits=key_bits)
    assert_rows_equal(
        group_exact_duplicates(documents(spark, rows), index), expected_groups(rows)
    )
    assert index.directory.depth >= 2
    assert index.table.read().filter("link > 0").isEmpty() == (key_bits == 63)


@pytest.mark.parametrize("key_bits", [63, 2], ids=["no chains", "only chains"])
def test_skewed_text_is_pre_aggregated_across_partitions(spark, monkeypatch, key_bits):
    skewed_text = generate_text(random.Random(6), 150)
    rows = [*make_corpus(2), *((doc_id, skewed_text) for doc_id in range(1000, 1400))]
    group_sizes, original_write = [], Table.write

    def write_and_record_sizes(table, entries_df):
        parts = original_write(table, entries_df)
        written_df = table.read(parts).filter(
            F.col("body").cast("string") == skewed_text
        )
        group_sizes.append([entry.group_size for entry in written_df.collect()])
        return parts

    monkeypatch.setattr(Table, "write", write_and_record_sizes)
    index = TextIndex(spark, bucket_bytes=2_000, key_bits=key_bits)
    result_df = group_exact_duplicates(documents(spark, rows, partitions=8), index)
    assert_rows_equal(result_df, expected_groups(rows))
    partial_sizes, merged_sizes = group_sizes
    assert (
        len(partial_sizes) == 8 and max(partial_sizes) < 100 and merged_sizes == [400]
    )


def test_persisted_index_grows_incrementally(spark, tmp_path):
    def open_index():
        return TextIndex(spark, str(tmp_path), bucket_bytes=2_000)

    initial_rows = make_corpus(3)[:40]
    new_rows = make_corpus(4, first_id=1000)
    group_exact_duplicates(documents(spark, initial_rows), open_index())
    initial_depth = open_index().directory.depth
    result_df = group_exact_duplicates(documents(spark, new_rows), open_index())
    assert_rows_equal(
        result_df,
        (row for row in expected_groups(initial_rows + new_rows) if row[0] >= 1000),
    )
    assert open_index().directory.depth > initial_depth

    partition_dirs = set(open_index().table.parts.values())
    group_exact_duplicates(documents(spark, [(5000, "THE SAME")]), open_index())
    assert len(partition_dirs - set(open_index().table.parts.values())) == 1


def test_keeps_long_texts_that_differ_only_at_the_end(spark):
    long_text = generate_text(random.Random(5), 300_000)
    docs = documents(
        spark, enumerate([f"{long_text}a", f"{long_text}b", f"{long_text}A"])
    )
    assert_rows_equal(drop_exact_duplicates(docs).select("doc_id"), [(1,), (2,)])
