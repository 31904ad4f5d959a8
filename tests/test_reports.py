"""Edge-case tests for reports and history tables, using small inputs and explicit expected rows."""

from datetime import date, datetime, timedelta

import pytest

from tests.by_hand import OPEN_END_TS
from tests.compare import assert_rows_equal
from tests.made_up import RUN_TIMES, SCHEMAS, make_sale, write_source
from tillhouse import plans

FIRST, SECOND, THIRD, _ = RUN_TIMES
MONDAY = date(2025, 2, 24)
SATURDAY = date(2025, 3, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given sales and tables. Omitted tables are empty."""

    def run_job(job, sales=(), **tables):
        source_tables = {
            **dict.fromkeys(SCHEMAS, ()),
            "v_sales_txn_day": sales,
            **tables,
        }
        return job(spark, write_source(tmp_path, **source_tables))

    return run_job


def march_date(day):
    return datetime(2025, 3, day)


def make_location(loc_id, snapshot_ts, name="Shop", description="Mall"):
    return loc_id, name, description, 1, None, 1, snapshot_ts


def make_hierarchy_row(
    view, chain=None, area=None, region=None, district=None, location=None, name="Unit"
):
    return (
        view,
        chain,
        area,
        region,
        district,
        location,
        name,
        "Y" if location else None,
        FIRST,
    )


def test_transaction_ages_out_only_after_42_days(run):
    sales = [
        make_sale(days, 1, business_dt=march_date(9) - timedelta(days))
        for days in (42, 43)
    ]
    sales += [
        make_sale(1, 1),
        make_sale(1, 1, THIRD),
        make_sale(2, 1, SECOND, business_dt=None),
    ]
    assert_rows_equal(
        run(plans.soft_close_sales, sales).select(
            "txn_id", "rec_end_ts", "close_reason"
        ),
        [
            *[(42, SECOND, "voided"), (43, SECOND, "aged_out")],
            *[(1, OPEN_END_TS, None), (2, THIRD, "voided")],
        ],
    )


def test_reports_gaps_of_at_least_three_days(run):
    gaps_df = run(
        plans.missing_trading_days,
        [make_sale(d, 1, business_dt=march_date(d)) for d in (1, 4, 8)],
    )
    assert_rows_equal(gaps_df, [(1, date(2025, 3, 5), date(2025, 3, 7), 3)])


def test_tie_at_rank_ten_is_broken_by_lowest_item_id(run):
    amounts = {
        **{item_id: 100.0 - item_id for item_id in range(1, 10)},
        11: 5.004,
        10: 5.0,
    }
    sales = [
        make_sale(1, item_id, sales_amount=amount)
        for item_id, amount in amounts.items()
    ]
    top_items_df = run(plans.top_items_per_region, sales, v_region_loc=[(1, 7, FIRST)])
    assert_rows_equal(
        top_items_df.filter("item_rank >= 9"),
        [(7, MONDAY, 9, 9, 91.0), (7, MONDAY, 10, 10, 5.0)],
    )


def test_district_as_of_join_is_inclusive_of_snapshot_time(run):
    txn_times = [None, march_date(1), SECOND - timedelta(microseconds=1), SECOND]
    sales = [
        *(make_sale(i, 1, txn_dt=ts) for i, ts in enumerate(txn_times)),
        make_sale(9, 1, loc_id=None),
    ]
    district_links = [
        (1, 10, FIRST),
        (1, 21, SECOND),
        (1, 20, SECOND),
        (1, None, THIRD),
    ]
    assert_rows_equal(
        run(plans.district_sales_as_was, sales, v_district_loc=district_links),
        [(10, 20, 3, 1, 30.0), (20, 20, 1, 1, 10.0), (None, None, 1, 0, 10.0)],
    )


def test_location_that_reappears_unchanged_starts_a_new_version(run):
    rows = [
        make_location(1, FIRST),
        make_location(1, THIRD),
        make_location(2, FIRST),
        make_location(2, SECOND),
        make_location(2, THIRD, "shop"),
    ]
    history_df = run(plans.location_history, v_location_tr=rows)
    assert_rows_equal(
        history_df.select(
            "loc_id", "version_no", "valid_from", "valid_to", "is_current"
        ),
        [
            *[(1, 1, FIRST, SECOND, False), (1, 2, THIRD, OPEN_END_TS, True)],
            *[(2, 1, FIRST, THIRD, False), (2, 2, THIRD, OPEN_END_TS, True)],
        ],
    )


def test_change_to_null_is_flagged_as_missed_unless_another_attribute_changes(run):
    rows = [
        make_location(1, FIRST),
        make_location(1, SECOND, None),
        make_location(2, FIRST),
        make_location(2, SECOND, None, "Pier"),
    ]
    rows += [
        make_location(3, FIRST),
        make_location(3, SECOND, "One"),
        make_location(3, SECOND, "Other"),
    ]
    assert_rows_equal(
        run(plans.location_attribute_changes, v_location_tr=rows),
        [
            (1, SECOND, "loc_name", "Shop", None, True),
            (2, SECOND, "loc_name", "Shop", None, False),
            (2, SECOND, "loc_desc", "Mall", "Pier", False),
        ],
    )


def test_mart_deduplicates_current_lines_and_avoids_join_fan_out(run):
    versions = [
        make_sale(1, 1, SECOND, sales_amount=amount) for amount in (1.0, 1.0, 2.0)
    ]
    sales = [make_sale(1, 1), *versions, make_sale(2, 1, loc_id=99), make_sale(None, 1)]
    region_links = [
        (1, 5, FIRST),
        (1, 8, SECOND),
        (1, 7, SECOND),
        (1, 7, SECOND),
        (1, None, THIRD),
    ]
    mart_df = run(plans.publish_sales_mart, sales, v_region_loc=region_links)
    expected = [(1, 7, 1.0), (1, 7, 2.0), (2, None, 10.0)]
    assert_rows_equal(mart_df.select("txn_id", "region_id", "sales_amount"), expected)


def test_rolling_7_day_window_excludes_same_day_last_week(run):
    sales = [
        make_sale(day, 1, business_dt=march_date(day), sales_amount=float(day))
        for day in (1, 7, 8)
    ]
    daily_df = run(plans.daily_location_sales, sales)
    expected = [(1.0, 1.0, None), (7.0, 8.0, None), (8.0, 15.0, 1.0)]
    assert_rows_equal(
        daily_df.select("sales_amount", "amount_7d", "amount_week_ago"), expected
    )


def test_basket_is_inconsistent_only_if_non_null_values_conflict(run):
    evening = march_date(1) + timedelta(hours=20)
    sales = [
        make_sale(1, 1),
        make_sale(1, 2, loc_id=None, business_dt=evening, sales_amount=None),
    ]
    baskets_df = run(
        plans.transaction_baskets,
        [*sales, make_sale(2, 1), make_sale(2, 1, txn_typ="sale")],
    )
    actual_df = baskets_df.select(
        "txn_id", "line_count", "item_count", "sales_amount", "consistent"
    )
    assert_rows_equal(actual_df, [(1, 2, 2, 10.0, True), (2, 2, 1, 20.0, False)])


def test_rollup_distinguishes_null_parent_from_subtotal(run):
    sales = [make_sale(1, 1), make_sale(1, 2, loc_id=2, sales_cost=None)]
    regions = [(1, 7, FIRST), (2, 7, FIRST)]
    districts = [(1, 70, FIRST)]
    assert_rows_equal(
        run(
            plans.sales_hierarchy_rollup,
            sales,
            v_region_loc=regions,
            v_district_loc=districts,
        ),
        [
            *[
                ("location", 7, 70, 1, 1, 1, 10.0, 4.0),
                ("location", 7, None, 2, 1, 1, 10.0, 0.0),
            ],
            ("district", 7, 70, None, 1, 1, 10.0, 4.0),
            ("district", 7, None, None, 1, 1, 10.0, 0.0),
            ("region", 7, None, None, 2, 1, 20.0, 4.0),
            ("total", None, None, None, 2, 1, 20.0, 4.0),
        ],
    )


def test_cube_counts_distinct_transactions_per_subtotal(run):
    sales = [make_sale(1, 1), make_sale(1, 2, loc_id=2)]
    channels = [(1, 4, FIRST), (2, 4, FIRST)]
    orgs = [(1, 9, "Main", 1, FIRST)]
    cube_df = run(
        plans.channel_org_sales_cube, sales, v_channel_loc=channels, v_org_loc=orgs
    )
    per_org_totals = (1, 1, 10.0, 0.0)
    combined_totals = (1, 2, 20.0, 0.0)
    assert_rows_equal(
        cube_df,
        [
            *((MONDAY, "channel_org", 4, org, *per_org_totals) for org in (9, None)),
            *((MONDAY, "org", None, org, *per_org_totals) for org in (9, None)),
            *[
                (MONDAY, "channel", 4, None, *combined_totals),
                (MONDAY, "total", None, None, *combined_totals),
            ],
        ],
    )


def test_run_on_the_business_date_is_not_counted_as_missed(run):
    sales = [
        make_sale(1, 1),
        make_sale(2, 1, SECOND),
        make_sale(3, 1, SECOND, business_dt=march_date(2)),
    ]
    expected = [(FIRST, 0, 1, 1, 1), (SECOND, 1, 1, 1, 8), (SECOND, 0, 1, 1, 7)]
    assert_rows_equal(
        run(plans.late_sales_profile, [*sales, make_sale(1, 1, SECOND)]), expected
    )


def test_load_gate_distinguishes_exact_duplicates_from_key_conflicts(run):
    second_snapshot = [(2, "b"), (2, "b"), (3, "c"), (3, "C"), (None, "x")]
    rows = [
        (1, "a", FIRST),
        (2, "b", FIRST),
        *((*row, SECOND) for row in second_snapshot),
    ]
    assert_rows_equal(
        run(plans.snapshot_load_gate, v_region_tr=rows).drop("table_name"),
        [(FIRST, 2, 0, 2, 0, 0, 2, 0, True), (SECOND, 5, 1, 2, 1, 1, 1, 1, False)],
    )


def test_item_surrogate_keys_are_ordered_by_first_seen_then_id(run):
    sales = [
        make_sale(1, 9),
        make_sale(1, 5, business_dt=None),
        make_sale(2, 9, SECOND, business_dt=march_date(8)),
    ]
    assert_rows_equal(
        run(
            plans.build_item_dimension,
            [*sales, make_sale(None, 1, SECOND), make_sale(3, None)],
        ),
        [
            (1, 5, FIRST, FIRST, None, None, False),
            (2, 9, FIRST, SECOND, SATURDAY, date(2025, 3, 8), True),
            (3, 1, SECOND, SECOND, SATURDAY, SATURDAY, True),
        ],
    )


def test_outlier_timestamp_adds_only_one_month_to_day_dimension(run):
    days_df = run(
        plans.build_day_dimension, [make_sale(1, 1, txn_dt=datetime(2000, 2, 1))]
    )
    assert days_df.count() == 29 + 31
    assert_rows_equal(
        days_df.filter("is_trading_day"),
        [(march_date(1), SATURDAY, 6, MONDAY, SATURDAY, True)],
    )


HIERARCHY = [
    *[
        make_hierarchy_row("V_AREA", 1, 10),
        make_hierarchy_row("V_REGION", 1, 10, 100),
        make_hierarchy_row("V_REGION", 1, 99, 101),
    ],
    *[
        make_hierarchy_row("V_DISTRICT", 2, 10, 100, 1000),
        make_hierarchy_row("V_DISTRICT", 1, 10, None, 1001),
    ],
]


def test_hierarchy_closure_stops_at_missing_parent_row(run):
    closure_df = run(plans.legacy_hierarchy_closure, legacy_views=HIERARCHY)
    assert_rows_equal(
        closure_df.select("unit_id", "ancestor_id", "distance"),
        [(10, 1, 1), (100, 10, 1), (100, 1, 2), (101, 99, 1)]
        + [(1000, 100, 1), (1000, 10, 2), (1000, 1, 3)],
    )


def test_reports_missing_and_mismatched_parents_in_legacy_hierarchy(run):
    conflicts_df = run(plans.legacy_hierarchy_conflicts, legacy_views=HIERARCHY)
    expected = [
        (101, 99, "no_parent"),
        (1000, 100, "mismatch"),
        (1001, None, "no_parent"),
    ]
    assert_rows_equal(conflicts_df.select("unit_id", "parent_id", "problem"), expected)


def test_name_matching_ignores_padding_and_ascii_case(run):
    names = {1: " SHOP ", 2: "CAFÉ", 3: None, 4: "Gone"}
    legacy_rows = [
        make_hierarchy_row("V_LOCATION", location=loc_id, name=name)
        for loc_id, name in names.items()
    ]
    live_rows = [
        make_location(1, FIRST),
        make_location(2, FIRST, "café"),
        make_location(3, FIRST, None),
        make_location(5, FIRST),
    ]
    outcomes_df = run(
        plans.legacy_location_migration,
        legacy_views=legacy_rows,
        v_location_tr=live_rows,
    )
    expected = enumerate(
        ("same", "renamed", "same", "legacy_only", "live_only"), start=1
    )
    assert_rows_equal(outcomes_df.select("loc_id", "outcome"), expected)
