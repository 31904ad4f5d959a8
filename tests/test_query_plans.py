"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.compare import GLOBAL_WINDOW_PATTERN, assert_rows_equal, get_physical_plan
from tillhouse import plans, targets
from tillhouse.operators import ranking
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.matching import collect_candidates
from tillhouse.operators.ranking import with_ranks
from tillhouse.operators.versions import get_current_rows
from tillhouse.scratch import materialize
from tillhouse.specs import RankedKey

# Distributes spark.range() rows round-robin across the given number of daily snapshots.
SNAPSHOT_TS_EXPR = (
    "timestampadd(DAY, id % {}, TIMESTAMP_NTZ '2025-03-01') AS snapshot_ts"
)


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def hot_history(spark, configure):
    """Return a skewed history in which a third of the rows share one key and snapshot.

    The AQE size thresholds are scaled down to match the test data.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS value", SNAPSHOT_TS_EXPR.format(3)
    )


def test_lookup_join_with_aggregate_uses_skew_join(hot_history):
    joined_df = lookup_join(hot_history, hot_history.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(joined_df)


def test_get_current_rows_uses_skew_join(hot_history):
    assert "skew=true" in get_final_plan(get_current_rows(hot_history, ["key"]))


def test_get_current_rows_shuffles_history_once_then_filters_with_broadcast_join(
    spark, configure, steps
):
    columns = "id % 50000 AS key", "if(id = 199999, 0, hash(id % 50000)) AS value"
    history_df = materialize(
        spark.range(200_000).selectExpr(*columns, SNAPSHOT_TS_EXPR.format(2))
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    downstream_plan = get_physical_plan(get_current_rows(history_df, ["key"]))
    assert steps[-1].count("Exchange") == 1 and "partial_min" in steps[-1]
    assert (
        "BroadcastHashJoin" in downstream_plan
        and "SortMergeJoin" not in downstream_plan
    )


def test_small_rank_tables_are_broadcast_when_another_is_large(spark, configure):
    df = materialize(
        spark.range(200_000).selectExpr("id AS txn", "id % 50 AS item", "0L AS loc")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    plan = get_physical_plan(
        with_ranks(df, [RankedKey(f"{name}_key", (name,)) for name in df.columns])
    )
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (1, 2)


@pytest.mark.parametrize(("limit", "shuffles"), [(50, 1), (49, 2), (4, 3)])
def test_rows_are_reshuffled_only_for_rank_tables_above_broadcast_limit(
    spark, as_if_large, monkeypatch, limit, shuffles
):
    monkeypatch.setattr(ranking, "BROADCAST_RANKS", limit, raising=False)
    df = materialize(
        spark.range(200).selectExpr("id % 50 AS item", "id AS txn", "id % 5 AS loc")
    )
    ranked_df = with_ranks(
        df, [RankedKey(f"{name}_key", (name,), True) for name in df.columns]
    )
    assert get_physical_plan(ranked_df).count("SortMergeJoin") == shuffles
    assert_rows_equal(
        ranked_df,
        [(n % 50, n, n % 5, n % 50 + 1, n + 1, n % 5 + 1) for n in range(200)],
    )


def test_hot_keys_are_partially_aggregated_before_shuffle(spark):
    links_df = spark.range(1000).selectExpr("id AS loc_id", "id % 2 AS region_id")
    candidates_df = collect_candidates(
        links_df, targets.REGION_LOC, links_df.groupBy("region_id").count(), 500
    )
    assert "partial_min" in get_physical_plan(
        candidates_df
    ) and "Window" not in get_physical_plan(candidates_df)


def test_top_items_are_limited_before_shuffle(spark, sample_source):
    plan = get_physical_plan(plans.top_items_per_region(spark, sample_source))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_preview_avoids_global_sort(spark, sample_source):
    assert "TakeOrderedAndProject" in get_physical_plan(
        plans.preview_sales(spark, sample_source)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_source):
    plan = get_physical_plan(plans.missing_trading_days(spark, sample_source))
    assert "PushedFilters: [IsNotNull(loc_id), IsNotNull(business_dt)]" in plan
    assert "ReadSchema: struct<business_dt:timestamp_ntz,loc_id:bigint>" in plan


def test_mart_date_filter_prunes_partitions(spark, dirty_source):
    single_day_df = plans.publish_sales_mart(spark, dirty_source).filter(
        "business_date = '2025-03-09'"
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*business_date", get_physical_plan(single_day_df)
    )


def test_global_window_is_detected(spark):
    ranked_df = spark.range(3).selectExpr("rank() OVER (ORDER BY id)")
    assert GLOBAL_WINDOW_PATTERN.search(get_physical_plan(ranked_df))


@pytest.mark.parametrize(
    "job",
    [
        plans.load_org_loc,
        plans.load_sales,
        plans.build_item_dimension,
        plans.ambiguous_bridge_matches,
        plans.snapshot_load_gate,
        plans.approx_snapshot_overlap,
        plans.item_pair_affinity,
        plans.district_sales_as_was,
        plans.forecast_location_sales,
    ],
    ids=lambda job: job.__name__,
)
def test_plans_avoid_cross_joins_python_udfs_and_global_windows(
    spark, dirty_source, steps, job
):
    steps.append(get_physical_plan(job(spark, dirty_source)))
    for plan in steps:
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        assert not GLOBAL_WINDOW_PATTERN.search(plan)
