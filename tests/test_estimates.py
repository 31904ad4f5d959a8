"""Test that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest
from pytest import approx

from tests import by_hand
from tests.compare import assert_rows_equal
from tests.made_up import RUN_TIMES, make_sale, write_source
from tillhouse import plans

SALES_VIEW = "v_sales_txn_day"


@pytest.fixture(scope="module")
def many_sales():
    """Return sales with enough distinct values to saturate the sketches, which are exact for smaller inputs."""
    return [
        make_sale(txn, txn % 7, RUN_TIMES[run])
        for run in (0, 1)
        for txn in range(run * 20_000, 60_000)
    ]


def test_distinct_counts(spark, source_dir):
    sales = by_hand.read(source_dir, SALES_VIEW)
    groups = by_hand.group_rows_by(
        sales, lambda row: (row["snapshot_ts"], "snapshot", None)
    )
    groups |= by_hand.group_rows_by(
        sales,
        lambda row: (
            row["snapshot_ts"],
            "day",
            row["business_dt"] and row["business_dt"].date(),
        ),
    )
    result = plans.approx_distinct_sales_counts(spark, source_dir).collect()
    assert Counter(row[:3] for row in result) == Counter(groups.keys())
    for row in result:
        rows = groups[row[:3]]
        exact_counts = [
            len({r[name] for r in rows} - {None})
            for name in ("txn_id", "item_id", "loc_id")
        ]
        assert row.row_count == len(rows) and row[4:] == approx(
            exact_counts, rel=0.05, abs=2
        )


def test_saturated_sketches_stay_within_tolerance_and_ignore_duplicates(
    spark, tmp_path, many_sales
):
    unique_source = write_source(tmp_path / "once", v_sales_txn_day=many_sales)
    duplicated_source = write_source(
        tmp_path / "twice", v_sales_txn_day=many_sales[::-1] * 2
    )

    counts = plans.approx_distinct_sales_counts(spark, unique_source).drop("row_count")
    estimates = sorted({row.approx_txns for row in counts.collect()})
    assert estimates == approx([40_000, 60_000], rel=0.03)
    assert_rows_equal(
        plans.approx_distinct_sales_counts(spark, duplicated_source).drop("row_count"),
        counts,
    )

    (overlap,) = plans.approx_snapshot_overlap(spark, unique_source).collect()
    assert overlap[2:] == approx((60_000, 2 / 3), rel=0.03)
    assert_rows_equal(
        plans.approx_snapshot_overlap(spark, duplicated_source), [overlap]
    )


def test_snapshot_overlap(spark, source_dir):
    snapshots = by_hand.group_rows_by(
        by_hand.read(source_dir, SALES_VIEW), lambda row: row.pop("snapshot_ts")
    )
    distinct_rows = {
        ts: {tuple(row.values()) for row in rows} for ts, rows in snapshots.items()
    }
    result = plans.approx_snapshot_overlap(spark, source_dir).collect()
    assert sorted(row[:2] for row in result) == list(
        combinations(sorted(distinct_rows), 2)
    )
    for older_ts, newer_ts, union_size, similarity in result:
        older = distinct_rows[older_ts]
        newer = distinct_rows[newer_ts]
        assert union_size == approx(len(older | newer), rel=0.03)
        assert similarity == approx(len(older & newer) / len(older | newer), abs=0.02)


def test_basket_quantiles(spark, source_dir):
    def compute_basket_total(lines):
        total = sum(Decimal(str(line["sales_amount"] or 0)) for line in lines)
        return float(total.quantize(Decimal("0.01"), ROUND_HALF_UP))

    lines_by_location = by_hand.group_rows_by(
        by_hand.get_current_sales_lines(source_dir), lambda row: row["loc_id"]
    )
    result = plans.approx_basket_quantiles(spark, source_dir).collect()
    assert len(result) == len(lines_by_location)
    for row in result:
        baskets = by_hand.group_rows_by(
            lines_by_location[row.loc_id], lambda line: line["txn_id"]
        )
        totals = sorted(map(compute_basket_total, baskets.values()))
        assert row.basket_count == len(totals) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            ranks = range(
                bisect_left(totals, estimate) + 1, bisect_right(totals, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(totals)) <= 0.01 * len(totals) + 1
                for rank in ranks
            )


def test_hot_keys(spark, source_dir):
    key_columns = [(SALES_VIEW, name) for name in ("txn_id", "item_id", "loc_id")]
    key_columns += [("v_area_tr", "area_id"), ("v_org_loc", "org_id")]
    key_columns += [
        (f"v_{name}_loc", f"{name}_id") for name in ("region", "district", "channel")
    ]
    result = by_hand.group_rows_by(
        plans.approx_hot_keys(spark, source_dir).collect(), lambda row: row[:2]
    )
    assert set(result) <= set(key_columns)
    for table, column in key_columns:
        counts = Counter(row[column] for row in by_hand.read(source_dir, table))
        counts.pop(None, None)
        total = counts.total()
        estimates = dict(row[2:] for row in result.get((table, column), []))
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
            estimates
        )
        for key, estimate in estimates.items():
            assert counts[key] >= 0.005 * total and estimate == approx(
                counts[key], abs=0.005 * total
            )
