"""Test the distributed operators against brute force, with many partitions and broadcasts disabled."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tillhouse import targets
from tillhouse.operators.ambiguity import find_ambiguous_matches
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tillhouse.operators.matching import HOT_KEY_THRESHOLD, collect_candidates
from tillhouse.operators.ranking import with_row_number, with_ranks
from tillhouse.scratch import materialize
from tillhouse.specs import RankedKey

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_df(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema))


def has_non_null_difference(left, right):
    return any(None not in pair and pair[0] != pair[1] for pair in zip(left, right))


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, rows, "basket bigint, item bigint")


def test_ranks_match_window_functions(spark):
    rng = random.Random(1)

    def generate_id():
        return rng.choice(
            [None, 7, 7, rng.randint(-50, 50), rng.randint(-(2**63), 2**63 - 1)]
        )

    df = make_df(
        spark,
        [(generate_id(), generate_id()) for _ in range(2000)],
        "a bigint, b bigint",
    )
    expected_df = df.select(
        "*",
        F.rank().over(Window.orderBy(F.asc_nulls_last("a"))),
        F.dense_rank().over(Window.orderBy(F.asc_nulls_last("b"))),
    )
    keys = [RankedKey("rank_a", ("a",)), RankedKey("rank_b", ("b",), dense=True)]
    assert_rows_equal(with_ranks(df, keys), expected_df)


def test_row_number_with_skewed_first_sort_column(spark):
    pairs = sorted((min(i % 10, 2), -i) for i in range(1000))
    numbered_df = with_row_number(
        make_df(spark, pairs, "a bigint, b bigint"), ["a", "b"], "key"
    )
    assert_rows_equal(
        numbered_df, ((*pair, key) for key, pair in enumerate(pairs, start=1))
    )


def test_ambiguous_matches_equal_pairwise_count(spark):
    rng = random.Random(2)

    def generate_rows():
        keys = [None, 0, 0, 0, 0, *range(1, 30)]
        return [
            (rng.choice(keys), *rng.choices([None, 1, 1, 1, 2], k=3))
            for _ in range(150)
        ]

    target_rows = generate_rows()
    source_rows = generate_rows()
    match_counts = [
        (
            *row,
            sum(
                row[0] == source_row[0] and has_non_null_difference(row, source_row)
                for source_row in source_rows
            ),
        )
        for row in target_rows
        if row[0] is not None
    ]
    input_dfs = [
        make_df(spark, rows, "key bigint, a int, b int, c int")
        for rows in (target_rows, source_rows)
    ]
    ambiguous_df = find_ambiguous_matches(
        *input_dfs, keys=["key"], compared=["a", "b", "c"]
    )
    assert_rows_equal(ambiguous_df, (row for row in match_counts if row[-1] > 1))


def test_reduced_hot_key_candidates_preserve_merge_outcome(spark):
    rng = random.Random(3)
    outliers = [(4, "m", True), (6, None, None), (5, "z", False), (None, "a", None)]
    rows_by_key = {
        key: [
            (rng.choice([None, 5]), rng.choice([None, "m"]), rng.choice([None, True]))
            for _ in range(2 * HOT_KEY_THRESHOLD)
        ]
        + rng.choices(outliers, k=key % 4)
        for key in range(40)
    }
    rows_by_key[40] = [(None, None, None)] * 2 * HOT_KEY_THRESHOLD
    source_df = make_df(
        spark,
        [(key, *row) for key, rows in rows_by_key.items() for row in rows],
        "area_id bigint, loc_id bigint, area_desc string, area_is_active_flg boolean",
    )
    key_counts_df = source_df.groupBy("area_id").count()
    candidates = dict(
        collect_candidates(
            source_df, targets.AREA, key_counts_df, 3 * HOT_KEY_THRESHOLD
        ).collect()
    )

    for key, rows in rows_by_key.items():
        assert len(candidates[key]) <= HOT_KEY_THRESHOLD
        for target_row in [
            (5, "m", True),
            (5, None, None),
            (None, "m", None),
            (4, None, False),
        ]:
            all_changes = [
                row for row in rows if has_non_null_difference(target_row, row)
            ]
            candidate_changes = [
                tuple(row)
                for row in candidates[key]
                if has_non_null_difference(target_row, row)
            ]
            assert (
                len(candidate_changes) > 1
                if len(all_changes) > 1
                else candidate_changes == all_changes
            )


def test_connected_components_of_long_path_and_star_graph(spark):
    path_nodes = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    expected = [(node, 0) for node in range(1, 300)]
    expected += [(node, 1000) for node in (*range(1001, 1200), 2000)]
    assert_rows_equal(
        find_connected_components(
            make_df(spark, edges * 2, "one bigint, other bigint")
        ),
        expected,
    )


@pytest.mark.parametrize("min_baskets", [1, 3, 12])
def test_frequent_pairs_with_large_baskets(spark, min_baskets):
    rng = random.Random(5)
    sizes = [
        *rng.choices(range(1, 6), k=300),
        *rng.choices(range(65, 200), k=15),
        200,
        200,
    ]
    baskets = [sorted(rng.sample(range(200), size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    assert_rows_equal(
        find_frequent_pairs(make_basket_items_df(spark, baskets), min_baskets),
        ((*pair, count) for pair, count in counts.items() if count >= min_baskets),
    )


def test_very_large_basket_is_not_exploded_into_all_pairs(spark):
    # Exploding this basket into all item pairs would produce 20 billion rows.
    large_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets_df = spark.range(400_000).selectExpr(
        "id DIV 2 AS basket", "id % 200000 AS item"
    )
    pairs_df = find_frequent_pairs(
        materialize(large_basket_df.union(small_baskets_df)), min_baskets=3
    )
    summary_df = pairs_df.groupBy(F.col("item_b") - F.col("item_a"), "baskets").count()
    assert_rows_equal(summary_df, [(1, 3, 100_000)])


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(6)
    baskets = [sorted(rng.sample(range(-2, 12), rng.randint(1, 9))) for _ in range(60)]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 10)
        for subset in combinations(basket, size)
    )
    itemsets = find_frequent_itemsets(
        make_basket_items_df(spark, baskets), min_baskets=4
    ).collect()
    assert sorted((tuple(items), count) for items, count in itemsets) == sorted(
        (subset, count) for subset, count in counts.items() if count >= 4
    )
