"""Test the pipeline and the operators with their production parameters on the sample corpus."""

import random
import zlib
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.by_hand import read
from tests.compare import assert_matches_sql, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    write_corpus,
)
from tillhouse.llm import queries

SQL_FILES = {
    file.stem: file for file in sorted(Path(queries.__file__).parent.glob("*.sql"))
}


@pytest.mark.parametrize("name", SQL_FILES)
def test_query_matches_reference_sql(spark, sample_source, tmp_path, name):
    for corpus in (
        sample_source,
        write_corpus(tmp_path, enumerate(EDGE_CASE_TEXTS * 4)),
    ):
        sql = SQL_FILES[name].read_text(encoding="utf-8")
        assert_matches_sql(getattr(queries, name)(spark, corpus), corpus, sql)


@pytest.mark.parametrize(
    "query, table, label, answer, least_accuracy",
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.93),
        (queries.quality_scores, "labels", "quality", "predicted", 0.98),
        (queries.document_languages, "documents", "lang", "lang_pred", 0.98),
    ],
    ids=["toxicity", "quality", "language"],
)
def test_held_out_accuracy(
    spark, sample_source, query, table, label, answer, least_accuracy
):
    result = collect_by_doc_id(query(spark, sample_source))
    assert len(result) == len(read(sample_source, "documents"))
    for doc_id, row in result.items():
        assert (
            row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
            and 0 <= row.score <= 1
        )

    held_out_rows = [
        row for row in read(sample_source, table) if result[row["doc_id"]].held_out
    ]
    correct_count = sum(
        result[row["doc_id"]][answer] == row[label] for row in held_out_rows
    )
    assert correct_count >= least_accuracy * len(held_out_rows)


@pytest.mark.parametrize(
    "stage, shuffles",
    [("exact_dedup", 1), ("simhash_near_dedup", 1), ("mix_sources", 2)],
)
def test_text_is_shuffled_once_for_join_and_once_for_sharding(
    spark, as_if_large, tmp_path, stage, shuffles
):
    docs = queries.read_documents(
        spark, write_corpus(tmp_path, enumerate(EDGE_CASE_TEXTS))
    )
    plan = get_physical_plan(dict(corpus_pipeline.STAGES)[stage](spark, docs, ""))
    plan_above_scan, _, scan = plan.partition("FileScan")
    assert (
        "text#" in scan.splitlines()[0]
        and plan_above_scan.count("Exchange") == shuffles
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 100), "en", "rare" if n < 4 else "common")
        for n in range(60)
    ]
    rows += [(60, "1234", "en", "rare"), (61, None, None, None)]
    rows += [
        (62, rows[0][1].upper(), "en", "rare"),
        (63, f" {rows[1][1]}", "en", "rare"),
    ]
    result = corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, rows)).collect()

    doc_counts = Counter(row.doc_id for row in result)
    assert {doc_id: n for doc_id, n in doc_counts.items() if n > 1} == dict.fromkeys(
        (1, 2, 3, 62), 3
    )
    assert doc_counts.total() == 60 and not doc_counts.keys() & {0, 60, 61, 63}
    assert all(row.n_tokens == len(row.ids) > 100 for row in result)
