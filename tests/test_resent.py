"""Tests that merges into a large fact table skip unchanged transactions without missing changes."""

import pytest

from tests import by_hand
from tests.compare import assert_records_equal, assert_rows_equal
from tests.made_up import RUN_TIMES, SCHEMAS, make_sale, write_source
from tillhouse import plans, targets, views
from tillhouse.operators import joins, matching
from tillhouse.plans.loading import load


@pytest.fixture(autouse=True)
def as_if_many_rows(monkeypatch):
    monkeypatch.setattr(load, "FEW_ROWS", 0, raising=False)


def write_sales_source(base_dir, rows):
    return write_source(
        base_dir / "source", **{**dict.fromkeys(SCHEMAS, []), views.SALES.name: rows}
    )


def test_interrupted_merge_and_retry_compare_only_changed_rows(
    spark, tmp_path, monkeypatch
):
    compared_counts = []
    original_compare = load.compare

    def count_and_compare(delivery, stored_df, *args):
        compared_counts.append((delivery.offers.count(), stored_df.count()))
        return original_compare(delivery, stored_df, *args)

    monkeypatch.setattr(load, "compare", count_and_compare)
    unchanged = [
        make_sale(100 + i // 2, i, ts) for i in range(100) for ts in RUN_TIMES[:2]
    ]
    corrected = [make_sale(200, 1), make_sale(200, 1, RUN_TIMES[1], sales_amount=7.5)]
    source_dir = write_sales_source(
        tmp_path,
        [*unchanged, *corrected, make_sale(300, 1), make_sale(400, 1, RUN_TIMES[1])],
    )
    audit_df = plans.resume_refresh(spark, source_dir)
    assert_rows_equal(audit_df.select("attempt", "target_rows"), [(1, 102), (2, 103)])
    assert compared_counts == [(2, 1), (2, 1)]


def test_change_detection_handles_nulls_swaps_duplicates_and_key_collisions(
    spark, tmp_path
):
    shifted_null = [
        make_sale(20, 1, sales_amount=None, sales_quantity=1.0, sales_cost=2.0),
        make_sale(
            20, 1, RUN_TIMES[1], sales_amount=1.0, sales_quantity=2.0, sales_cost=None
        ),
    ]
    swapped = [
        make_sale(21, 1, loc_id=2),
        make_sale(21, 2),
        make_sale(21, 1, RUN_TIMES[1]),
    ]
    swapped += [make_sale(21, 2, RUN_TIMES[1], loc_id=2)]
    target_duplicates = [
        make_sale(22, 1),
        *[make_sale(22, 1, loc_id=2)] * 2,
        make_sale(22, 1, RUN_TIMES[1]),
    ]
    source_duplicates = [
        make_sale(23, 1),
        make_sale(23, 1, RUN_TIMES[1]),
        *[make_sale(23, 2, RUN_TIMES[1])] * 2,
    ]
    source_conflicts = [
        make_sale(24, 1),
        make_sale(24, 1, RUN_TIMES[1]),
        make_sale(24, 1, RUN_TIMES[1], loc_id=2),
    ]
    key_collisions = [
        make_sale(12, 345),
        make_sale(123, 45, loc_id=2),
        make_sale(1, 2345),
        make_sale(12, 345, RUN_TIMES[1]),
    ]
    null_ids = [
        make_sale(*ids, ts) for ids in ((25, None), (None, 1)) for ts in RUN_TIMES[:2]
    ]
    rows = (
        shifted_null
        + swapped
        + target_duplicates
        + source_duplicates
        + source_conflicts
        + key_collisions
        + null_ids
    )
    source_dir = write_sales_source(tmp_path, rows)
    assert_records_equal(
        plans.load_sales(spark, source_dir),
        by_hand.classic_load(source_dir, "load_sales")[0],
    )


def test_saturated_bloom_filter_does_not_change_result(
    spark, dirty_source, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    expected, _ = by_hand.classic_load(dirty_source, "load_sales")
    assert_records_equal(plans.load_sales(spark, dirty_source), expected)


@pytest.mark.parametrize("digits", [1, 2, 3, 18])
def test_row_group_matches_key_group(spark, digits):
    ids_expr = (
        f"explode(array(NULL, -12, -1, 0, 9, 10, 99, 100, {10**18 - 1}, {2**63 - 1}))"
    )
    df = spark.sql(f"SELECT {ids_expr} AS txn_id").selectExpr(
        "txn_id", f"{ids_expr} AS item_id"
    )
    group_cols = (
        group_fn(targets.SALES, digits)
        for group_fn in (matching.row_group, matching.key_group)
    )
    group_pairs = (
        matching.with_match_key(df, targets.SALES).select(*group_cols).collect()
    )
    assert all(row_group == key_group for row_group, key_group in group_pairs)
