"""Test text metrics against a brute-force reference, and per-host removal of frequent lines."""

import random
import re
from collections import Counter

from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    split_words,
)
from tillhouse.llm import queries
from tillhouse.llm.line_frequency import LineFrequencyLimits
from tillhouse.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityRules,
    apply_quality_rules,
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#  \n\t\r", k=rng.randrange(200))) for _ in range(300)
    ]
    unique_words = [str(number) for number in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *map(" ".join, boundary_cases),
        generate_text(rng, 200_000),
    ]
    result_df = apply_quality_rules(documents(spark, enumerate(texts)))
    expected = (
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    )
    assert_rows_equal(
        result_df.select("doc_id", *METRIC_COLUMNS, "base_failed"), expected
    )


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark, as_if_large
):
    rng = random.Random(2)
    boilerplate = generate_text(rng, 60).replace("\n", " ")
    bodies = [
        generate_text(rng, word_count)
        for word_count in (100, 100, 60, 59, 100, 100, 100, 100)
    ]
    rows = [
        (n, f"{boilerplate}\n{bodies[n]}\n\n Page  {n}\r", None, None) for n in range(4)
    ]
    rows += [(n, f"{boilerplate}\n{bodies[n]}", None, "small") for n in (4, 5, 6, 6, 6)]
    rows += [(7, f"{bodies[7]}\nPAGE 12" + "\nown line" * 5, None, None)]
    result_df = apply_quality_rules(documents(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", "kept", "removed_lines", "removed_words", "text"),
        [
            *((n, n < 2, 2, 62, f"{bodies[n]}\n") for n in range(4)),
            *((row[0], True, 0, 0, row[1]) for row in rows[4:9]),
            (7, True, 1, 2, bodies[7] + "\nown line" * 5),
        ],
    )


def test_line_frequency_threshold_scales_with_host_size(spark):
    def make_texts(count):
        return ["in five\nin six"] * 5 + ["in six"] + [""] * (count - 6)

    host_sizes = {"small": 20, "medium": 50, "large": 1000}
    rows = [
        (n, text, None, host)
        for host in host_sizes
        for n, text in enumerate(make_texts(host_sizes[host]))
    ]
    rules = QualityRules(lines=LineFrequencyLimits(most_share=0.1, most_documents=5))
    result_df = apply_quality_rules(documents(spark, rows), rules=rules).filter(
        "doc_id = 0"
    )
    assert_rows_equal(result_df.select("text"), [("",), ("in five",), ("in five",)])


def test_removes_frequent_lines_from_very_long_text(spark):
    rows = [(0, "menu\nown\n" * 50_000), *((n, "menu") for n in range(1, 4))]
    assert (
        collect_by_doc_id(apply_quality_rules(documents(spark, rows)))[0].text
        == "own\n" * 50_000
    )


def test_quality_verdicts_query_does_not_shuffle_text_column(
    spark, as_if_large, sample_source
):
    plan_nodes = get_physical_plan(
        queries.quality_verdicts(spark, sample_source)
    ).splitlines()
    shuffle_inputs = [
        child for node, child in zip(plan_nodes, plan_nodes[1:]) if "Exchange" in node
    ]
    assert shuffle_inputs and not any(
        re.search(r"(\[|, )text#\d+(,|\])", node) for node in shuffle_inputs
    )
