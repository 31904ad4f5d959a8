"""Tests for per-source target sizes, the quota splitting tree and the sampled corpus mix."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.by_hand import group_rows_by
from tests.compare import GLOBAL_WINDOW_PATTERN, assert_rows_equal, get_physical_plan
from tests.llm.corpus import documents
from tillhouse.llm.chance import hypergeometric
from tillhouse.llm.mix_targets import assign_cyclic_weights, with_target_sizes
from tillhouse.llm.mixing import CorpusMix, MixConfig
from tillhouse.llm.splitting_tree import split_quotas

MIX_CONFIG = MixConfig(block_words=16, least_shards=5)


def make_corpus():
    rng = random.Random(1)
    sources = ["big"] * 200 + ["mid"] * 60 + [None] * 40 + ["tiny"] * 3
    return [
        (doc_id, "w " * rng.randrange(40), None, source)
        for doc_id, source in enumerate(sources)
    ]


def build_mix(spark, partitions=3, recipe=MIX_CONFIG):
    docs = documents(spark, make_corpus(), partitions)
    return CorpusMix(docs, assign_cyclic_weights(docs, (1, 2, 3)), recipe)


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix(spark)


@pytest.fixture(scope="module")
def spans(mix):
    return mix.spans().collect()


@pytest.mark.parametrize(
    "balls, marked, draws", [(10, 4, 5), (9, 8, 7), (3000, 900, 1500)]
)
def test_samples_follow_hypergeometric_distribution(spark, balls, marked, draws):
    sample_col = hypergeometric(
        *(F.lit(n).cast("long") for n in (balls, marked, draws)), F.col("id")
    )
    observed_counts = dict(spark.range(10_000).groupBy(sample_col).count().collect())
    cdf_error = 0.0
    for successes in range(min(marked, draws) + 1):
        num_combinations = math.comb(marked, successes) * math.comb(
            balls - marked, draws - successes
        )
        cdf_error += observed_counts.pop(
            successes, 0
        ) / 10_000 - num_combinations / math.comb(balls, draws)
        assert abs(cdf_error) < 0.02
    assert not observed_counts


@pytest.mark.parametrize("shards", [1, 7, 200])
def test_split_preserves_quotas_and_balances_shards(spark, shards):
    quotas = {"a": 100_000, "b": 999, "c": 1, "d": 0, None: 50_000}
    quotas_df = spark.createDataFrame(quotas.items(), "source string, quota long")
    runs = split_quotas(quotas_df, shards, seed=1).collect()
    for source, source_runs in group_rows_by(
        sorted(runs, key=lambda run: run.shard), lambda r: r.source
    ).items():
        ends = [run.first + run["count"] for run in source_runs]
        assert [run.first for run in source_runs] == [0, *ends[:-1]] and ends[
            -1
        ] == quotas[source]

    shard_sizes = Counter()
    for run in runs:
        shard_sizes[run.shard] += run["count"]
    assert sorted(shard_sizes) == list(range(shards)) and shard_sizes.total() == 151_000
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    shares = [
        run["count"] / shard_sizes[run.shard] for run in runs if run.source == "a"
    ]
    assert shares == pytest.approx([100 / 151] * shards, abs=0.08)


def test_many_small_sources_are_distributed_across_all_shards(spark):
    quotas_df = spark.range(20_000).selectExpr("id AS source", "1L AS quota")
    runs = split_quotas(quotas_df, shards=1_500, seed=1).collect()
    assert sorted(run.source for run in runs) == list(range(20_000))
    shard_sizes = Counter(run.shard for run in runs)
    assert len(shard_sizes) == 1_500 and max(shard_sizes.values()) <= 21


def test_weights_are_assigned_round_robin_in_code_point_order(spark):
    sources = [None, "a", "Z", "é", "🛒", "\N{FULLWIDTH TILDE}", "a"]
    docs = documents(spark, [(1, "", None, source) for source in sources])
    sorted_sources = ["Z", "a", "é", "\N{FULLWIDTH TILDE}", "🛒", None]
    assert_rows_equal(
        assign_cyclic_weights(docs, (1, 2, 3)), zip(sorted_sources, (1, 2, 3) * 2)
    )


@pytest.mark.parametrize(
    "share, targets",
    [(1, (30, 300, 670, 0, 0)), (9, (30, 300, 2640, 0, 0)), (0.03, (10, 10, 10, 0, 0))],
)
def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark, share, targets):
    sizes = (10, 100, 880, 0, 10)
    sources = zip(range(5), sizes, (1.0, 1.0, 1.0, 5.0, 0.0))
    sources_df = spark.createDataFrame(
        sources, "source int, source_size long, weight double"
    )
    assert_rows_equal(
        with_target_sizes(sources_df, share, 3).select("source", "target"),
        enumerate(targets),
    )


def test_sources_meet_targets_and_documents_stay_within_epoch_bounds(mix):
    report = mix.report().collect()
    assert sorted((row.doc_id, row.size) for row in report) == [
        (row[0], len(row[1]) // 2) for row in make_corpus()
    ]
    for source, rows in group_rows_by(report, lambda row: row.source).items():
        size, target = rows[0].source_size, rows[0].target
        assert sum(row.size for row in rows) == size and (target == 3 * size) == (
            source == "tiny"
        )
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
        epochs = target / size
        assert all(
            int(epochs) * r.size <= r.taken <= math.ceil(epochs) * r.size for r in rows
        )


def test_blocks_are_full_and_disjoint(spans):
    word_counts = Counter(
        (span.doc_id, span.epoch, span.first_word + n)
        for span in spans
        for n in range(span.words)
    )
    slot_counts = Counter(
        (span.shard, span.position, span.offset + n)
        for span in spans
        for n in range(span.words)
    )
    assert set(word_counts.values()) == set(slot_counts.values()) == {1}
    block_sizes = Counter(slot[:2] for slot in slot_counts)
    assert sum(size != MIX_CONFIG.block_words for size in block_sizes.values()) <= 4
    blocks_per_shard = Counter(shard for shard, _ in block_sizes)
    assert set(block_sizes) == {
        (shard, n) for shard in range(5) for n in range(blocks_per_shard[shard])
    }


def test_sources_are_interleaved_within_a_shard(mix):
    sources = [
        row.source
        for row in mix.blocks().filter("shard = 0").orderBy("position").collect()
    ]
    assert (
        sum(prev != curr for prev, curr in zip(sources, sources[1:])) > len(sources) / 2
    )


def test_documents_are_partitioned_and_ordered_by_middle_word(mix, spans):
    midpoints = {row[0]: len(row[1]) // 4 for row in make_corpus()}
    midpoint_spans = sorted(
        span
        for span in spans
        if 0 <= midpoints[span.doc_id] - span.first_word < span.words
    )
    actual = mix.documents().select(F.spark_partition_id(), "doc_id").collect()
    assert actual == [(span.shard, span.doc_id) for span in midpoint_spans]


def test_mix_depends_on_seed_but_not_partitioning(spark, as_if_large, spans):
    assert_rows_equal(build_mix(spark, partitions=7).spans(), spans)
    reseeded_config = MixConfig(block_words=16, least_shards=5, seed=1)
    assert set(build_mix(spark, recipe=reseeded_config).spans().collect()) != set(spans)


def test_plans_avoid_python_udfs_cross_joins_and_global_windows(spark, steps):
    steps.append(get_physical_plan(build_mix(spark).documents()))
    for plan in steps:
        assert not any(
            node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
        )
        assert not GLOBAL_WINDOW_PATTERN.search(plan)
