"""Test warehouse loads and load reports against the row-by-row reference implementation."""

import pytest

from tests import by_hand
from tests.compare import assert_records_equal, assert_rows_equal
from tillhouse import plans, targets

AUDIT_COLUMNS = ("rec_start_ts", "rec_end_ts", "rec_close_flg")
HIERARCHY_LEVELS = ("region", "district", "channel")


def test_refresh_writes_every_target_and_audits_every_load(
    spark, source_dir, warehouse
):
    summary_df = plans.refresh_warehouse(spark, source_dir, warehouse.root.path)

    expected_summary, expected_audit = [], []
    for target in targets.STAR_TARGETS:
        rows, audit = by_hand.classic_load(source_dir, target.load_name)
        assert_records_equal(warehouse.read(target), rows)
        keys = {
            row[next(iter(by_hand.STAR_LOADS[target.load_name].keys))] for row in rows
        }
        closed_count = sum(row.get("rec_close_flg", False) for row in rows)
        key_stats = len(keys), min(keys, default=None), max(keys, default=None)
        failed_count = sum(load["merge_failed"] for load in audit)
        expected_summary.append(
            (target.load_name, len(rows), closed_count, *key_stats, failed_count)
        )
        expected_audit += audit
    assert_rows_equal(summary_df, expected_summary)
    assert_records_equal(
        plans.load_audit(spark, source_dir, warehouse.root.path), expected_audit
    )


def test_load_audit_from_empty_warehouse(spark, dirty_source):
    expected = [
        row
        for name in by_hand.STAR_LOADS
        for row in by_hand.classic_load(dirty_source, name)[1]
    ]
    assert_records_equal(plans.load_audit(spark, dirty_source), expected)


def test_resumed_refresh_matches_uninterrupted_refresh(spark, source_dir, warehouse):
    completed_loads_df = plans.resume_refresh(spark, source_dir, warehouse.root.path)

    loads = []
    for target in (targets.LOCATION, targets.SALES):
        rows, audit = by_hand.classic_load(source_dir, target.load_name)
        assert_records_equal(warehouse.read(target), rows)
        loads += [
            (load["snapshot_ts"], load["load_name"], load["target_rows"])
            for load in audit
        ]
    interrupted_at = min(4, len(loads))
    assert_rows_equal(
        completed_loads_df,
        (
            (
                load_name,
                snapshot_ts,
                1 if load_number < interrupted_at else 2,
                row_count,
            )
            for load_number, (snapshot_ts, load_name, row_count) in enumerate(
                sorted(loads), start=1
            )
        ),
    )


def test_stale_sales_keys(spark, dirty_source):
    locations, _ = by_hand.classic_load(dirty_source, "load_location")
    dimension_keys = {
        (row["loc_id"], row["loc_key"])
        for row in locations
        if row["loc_id"] is not None
    }
    sales, _ = by_hand.classic_load(dirty_source, "load_sales")
    expected = [
        (
            loc_id,
            len(lines),
            len({line["loc_key"] for line in lines}),
            sum((loc_id, line["loc_key"]) not in dimension_keys for line in lines),
            sum(line["day_key"] != line["txn_dt"] for line in lines),
        )
        for loc_id, lines in by_hand.group_rows_by(
            sales, lambda row: row["loc_id"]
        ).items()
    ]
    assert_rows_equal(plans.stale_sales_keys(spark, dirty_source), expected)
