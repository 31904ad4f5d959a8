"""Test merge edge cases under the classic rules and under each corrected rule."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tests.by_hand import OPEN_END_TS
from tests.compare import assert_rows_equal
from tests.made_up import RUN_TIMES, make_sale
from tillhouse import targets, views
from tillhouse.errors import RejectedSnapshotError
from tillhouse.operators.conform import conform_snapshot
from tillhouse.plans.loading import pruning
from tillhouse.plans.loading.load import load_snapshot
from tillhouse.sources.tables import Table
from tillhouse.specs import CORRECTED_RULES, MergeRules, layout

FIRST, SECOND, THIRD, _ = RUN_TIMES


@pytest.fixture
def load(spark, warehouse):
    """Provide a function that loads snapshots into a target at consecutive run times.

    The function returns the target DataFrame and the outcome of the last load.
    """

    def load_snapshots(target, *snapshots):
        for snapshot_ts, rows in zip(RUN_TIMES, snapshots):
            if target.is_fact:
                snapshot_df = spark.createDataFrame(
                    rows, views.SALES_HISTORY_SCHEMA
                ).drop("snapshot_ts")
            else:
                snapshot_df = spark.createDataFrame(rows, layout(**target.view.types))
            conformed = conform_snapshot(
                warehouse.save("source/snapshot", snapshot_df), target.view
            )
            outcome = load_snapshot(warehouse, target, conformed, snapshot_ts)
        return warehouse.read(target), outcome

    return load_snapshots


def make_region_target(**rules):
    return replace(targets.REGION, rules=MergeRules(**rules))


def test_surrogate_keys_start_after_max_id_and_ties_leave_gaps(load):
    df, _ = load(targets.REGION_LOC, [(1, 70), (2, 70), (3, 70), (4, 90), (5, None)])
    keys_df = df.select("loc_id", "region_loc_key")
    assert_rows_equal(keys_df, [(1, 91), (2, 91), (3, 91), (4, 94), (5, 95)])


def test_key_base_ignores_negative_ids(load):
    df, _ = load(make_region_target(), [(-5, "a"), (-2, "b")])
    assert_rows_equal(df.select("region_id", "region_key"), [(-5, 1), (-2, 2)])


@pytest.mark.parametrize(
    "key_base, keys", [("source", (4, 4, 5)), ("target", (1, 3, 2))]
)
def test_key_base(load, key_base, keys):
    df, _ = load(
        make_region_target(key_base=key_base),
        [(1, "a"), (3, "c")],
        [(1, "a"), (2, "b"), (3, "c")],
    )
    assert_rows_equal(df.select("region_id", "region_key"), zip((1, 2, 3), keys))


@pytest.mark.parametrize("null_safe, stored", [(False, "a"), (True, None)])
def test_update_to_null_requires_null_safe_comparison(load, null_safe, stored):
    df, _ = load(make_region_target(null_safe=null_safe), [(1, "a")], [(1, None)])
    assert_rows_equal(df.select("region_desc"), [(stored,)])


@pytest.mark.parametrize(
    "reopen, unchanged, changed",
    [
        ("never", (SECOND, True), (OPEN_END_TS, True)),
        ("on_change", (SECOND, True), (OPEN_END_TS, False)),
        ("always", (OPEN_END_TS, False), (OPEN_END_TS, False)),
    ],
)
def test_reappearing_closed_ids_follow_reopen_rule(load, reopen, unchanged, changed):
    df, _ = load(
        make_region_target(reopen=reopen),
        [(1, "a"), (2, "b")],
        [(3, "c")],
        [(1, "a"), (2, "B")],
    )
    reappeared_df = df.filter("region_id < 3").select(
        "region_id", "rec_end_ts", "rec_close_flg"
    )
    assert_rows_equal(reappeared_df, [(1, *unchanged), (2, *changed)])


@pytest.mark.parametrize("restamp_closed, end", [(True, THIRD), (False, SECOND)])
def test_end_timestamp_of_id_missing_from_two_snapshots(load, restamp_closed, end):
    df, _ = load(
        make_region_target(restamp_closed=restamp_closed),
        [(1, "a")],
        [(2, "b")],
        [(2, "b")],
    )
    assert_rows_equal(
        df.filter("rec_close_flg").select("region_id", "rec_end_ts"), [(1, end)]
    )


def test_null_id_prevents_closing_rows_and_is_reinserted(load):
    df, _ = load(make_region_target(), [(1, "a"), (None, "x")], [(None, "x")])
    assert_rows_equal(
        df.select("region_id", "rec_close_flg"), [(1, False), *[(None, False)] * 2]
    )


def test_empty_snapshot_closes_every_row(load):
    _, outcome = load(make_region_target(), [(1, "a"), (None, "x")], [])
    assert outcome.closed_rows == outcome.target_rows == 2


def test_snapshot_with_all_rows_rejected_closes_no_rows(load):
    _, outcome = load(make_region_target(), [(1, "a")], [(2, "x" * 41)])
    assert (outcome.source_rows, outcome.rejected_rows, outcome.unchanged_rows) == (
        1,
        1,
        1,
    )


@pytest.mark.parametrize(
    "rules, snapshot",
    [
        (MergeRules(reject_empty=True), []),
        (MergeRules(reject_null_ids=True), [(None, "x")]),
        (CORRECTED_RULES, []),
    ],
)
def test_rejected_snapshot_leaves_target_unchanged(load, warehouse, rules, snapshot):
    target = replace(targets.REGION, rules=rules)
    with pytest.raises(RejectedSnapshotError):
        load(target, [(1, "a")], snapshot)
    assert_rows_equal(
        warehouse.read(target).select("region_id", "rec_close_flg"), [(1, False)]
    )


def test_two_locations_with_same_parent_swap_on_reload(load):
    _, outcome = load(targets.REGION_LOC, *[[(1, 7), (2, 7)]] * 2)
    assert (outcome.merge_failed, outcome.updated_rows) == (False, 2)


def test_ambiguous_merge_skips_upsert_but_closes_missing_rows(load):
    links = [(1, 7), (2, 7), (3, 7)]
    df, outcome = load(targets.REGION_LOC, [*links, (4, 8)], [*links, (5, 9)])
    assert outcome.merge_failed
    assert_rows_equal(
        df.select("loc_id", "rec_start_ts", "rec_close_flg"),
        [(1, FIRST, False), (2, FIRST, False), (3, FIRST, False), (4, FIRST, True)],
    )


@pytest.mark.parametrize("copies, refused", [(1, False), (2, True)])
def test_hot_key_update_applies_only_when_unambiguous(load, copies, refused):
    hot_key_rows = [(None, 7, "Main", True)] * 200 + [
        (loc_id, 7, None, True) for loc_id in range(200)
    ]
    changed_row = (100, 7, "Renamed", None)
    df, outcome = load(
        targets.AREA, hot_key_rows[:1], hot_key_rows + [changed_row] * copies
    )
    assert outcome.merge_failed == refused
    assert_rows_equal(
        df.select(views.AREA.columns), hot_key_rows[:1] if refused else [changed_row]
    )


def test_corrected_bridge_load_is_idempotent_and_closes_moved_link(load):
    links = [(1, 7), (2, 7), (3, 7)]
    updated_links = [*links[:2], (3, 8)]
    df, outcome = load(
        targets.with_corrected_rules(targets.REGION_LOC),
        links,
        updated_links,
        updated_links,
    )
    assert outcome.unchanged_rows == outcome.target_rows == 4
    assert_rows_equal(
        df.filter("loc_id = 3"),
        [(3, 3, 7, FIRST, SECOND, True), (4, 3, 8, SECOND, OPEN_END_TS, False)],
    )


def test_validation_quarantines_invalid_rows_and_preserves_their_target_rows(
    load, warehouse
):
    second_snapshot = [
        (1, "x"),
        (1, "y"),
        (2, "z" * 41),
        (None, "n"),
        (3, "C"),
        (3, "C"),
    ]
    df, _ = load(
        targets.with_corrected_rules(targets.REGION),
        [(1, "a"), (2, "b"), (3, "c")],
        second_snapshot,
    )
    assert_rows_equal(
        df.select("region_desc", "rec_close_flg"), zip("abC", [False] * 3)
    )
    assert_rows_equal(
        warehouse.table("quarantine/sync_region").read().drop("region_desc"),
        [
            *[(1, "rows with the same id differ", SECOND)] * 2,
            (2, "region_desc is longer than 40 characters", SECOND),
            (None, "an id is null", SECOND),
        ],
    )


def test_legacy_hierarchy_updates_only_on_name_change(load):
    df, _ = load(
        targets.LEGACY_DISTRICT,
        [(1, 1, 1, 10, "a"), (1, 1, 1, 20, "b")],
        [(2, 2, 2, 10, "a"), (2, 2, 2, 20, "B")],
    )
    hierarchy_df = df.select("chain_id", "area_id", "region_id", "district_id")
    assert_rows_equal(hierarchy_df, [(1, 1, 1, 10), (2, 2, 1, 20)])


@pytest.mark.parametrize("copies, amount", [(1, 99.0), (2, 10.0)])
def test_correction_among_duplicate_lines_applies_only_when_unambiguous(
    load, copies, amount
):
    hot_key_rows = [
        make_sale(1, 1),
        make_sale(1, 1, sales_amount=None),
        make_sale(1, 1, loc_id=None),
    ] * 50
    df, _ = load(
        targets.SALES,
        hot_key_rows[:1],
        hot_key_rows + [make_sale(1, 1, sales_amount=99.0)] * copies,
    )
    assert_rows_equal(df.select("sales_amount"), [(amount,)])


def test_fact_surrogate_keys_on_initial_load(load):
    df, _ = load(
        targets.SALES, [make_sale(50, 8), make_sale(50, 9), make_sale(51, 8, loc_id=3)]
    )
    keys_df = df.select("txn_key", "txn_line_item_key", "loc_key")
    assert_rows_equal(keys_df, [(52, 10, 4), (52, 11, 4), (54, 10, 6)])


@pytest.mark.parametrize(
    "target, expected",
    [
        (targets.SALES, [(12, 345, 99.0)]),
        (targets.SYNCED_SALES, [(12, 345, 10.0), (123, 45, 99.0)]),
    ],
    ids=["classic", "corrected"],
)
def test_concatenated_key_collision(load, target, expected):
    df, _ = load(target, [make_sale(12, 345)], [make_sale(123, 45, sales_amount=99.0)])
    assert_rows_equal(df.select("txn_id", "item_id", "sales_amount"), expected)


@pytest.mark.parametrize(
    "target, day",
    [(targets.SALES, 1), (targets.SYNCED_SALES, 5)],
    ids=["classic", "corrected"],
)
def test_day_key_after_date_correction(load, target, day):
    df, _ = load(
        target,
        [make_sale(1, 1)],
        [make_sale(1, 1, txn_dt=datetime(2025, 3, 5, 13, 45))],
    )
    assert_rows_equal(
        df.select("txn_dt", "day_key"), [(datetime(2025, 3, 5), datetime(2025, 3, day))]
    )


@pytest.mark.parametrize(
    "target", [targets.SALES, targets.SYNCED_SALES], ids=["classic", "corrected"]
)
def test_aged_out_partitions_are_not_rewritten(load, warehouse, target):
    old_sale = make_sale(10_000_001, 1)
    recent_sale = make_sale(20_000_001, 1)
    df, outcome = load(
        target, [old_sale], [recent_sale], [make_sale(20_000_001, 1, sales_amount=1.0)]
    )
    assert (outcome.updated_rows, outcome.unchanged_rows, df.count()) == (1, 1, 2)
    assert warehouse.target(target).parts["1"].startswith("write=v2-")


def list_write_dirs(table, version):
    return list(Path(table.path).glob(f"data/write=v{version}-*"))


def test_failed_fact_merge_writes_nothing(load, warehouse):
    corrections = [make_sale(1, 1, sales_amount=amount) for amount in (1.0, 2.0)]
    _, outcome = load(targets.SALES, [make_sale(1, 1)], [*corrections, make_sale(2, 1)])
    assert (
        outcome.merge_failed
        and list_write_dirs(warehouse.target(targets.SALES), 3) == []
    )


def test_failed_bridge_merge_writes_once(load, warehouse):
    _, outcome = load(targets.REGION_LOC, *[[(1, 7), (2, 7), (3, 7)]] * 2)
    assert (
        outcome.merge_failed
        and len(list_write_dirs(warehouse.target(targets.REGION_LOC), 3)) == 1
    )


@pytest.mark.parametrize(
    "copies, costs", [(1, [None, 1.0, None]), (2, [None, 6.0, None])]
)
def test_update_to_row_between_min_and_max_rows_of_duplicate_key(load, copies, costs):
    target_rows = [
        make_sale(1, 1, loc_id=loc, sales_cost=6.0 if loc == 2 else None)
        for loc in (1, 2, 3)
    ]
    source_rows = [
        make_sale(1, 1, loc_id=None, sales_cost=cost)
        for cost in [None, *[1.0] * copies]
    ]
    df, outcome = load(targets.SALES, target_rows, source_rows)
    assert outcome.merge_failed == (copies == 2)
    assert_rows_equal(df.select("sales_cost"), zip(costs))


def test_inserts_all_rows_of_new_hot_key(load):
    hot_key_rows = [make_sale(2, 1, sales_amount=float(i % 50)) for i in range(200)]
    df, _ = load(
        targets.SALES,
        [make_sale(1, 1)],
        [make_sale(1, 1), *hot_key_rows, make_sale(3, 1), make_sale(None, 1)],
    )
    assert_rows_equal(
        df.groupBy("txn_id").count(), [(1, 1), (2, 200), (3, 1), (None, 1)]
    )


def test_unchanged_redelivered_partition_is_not_rewritten(load, warehouse):
    lines = [make_sale(1, 1), make_sale(2, 1)]
    load(targets.SALES, lines[:1], lines, [lines[0], make_sale(2, 1, sales_amount=1.0)])
    partitions = warehouse.target(targets.SALES).parts
    assert partitions["1"].startswith("write=v2-") and partitions["2"].startswith(
        "write=v4-"
    )


@pytest.mark.parametrize(
    "target", [targets.SALES, targets.SYNCED_SALES], ids=["classic", "corrected"]
)
def test_aged_out_partitions_are_pruned(load, monkeypatch, target):
    scanned_partitions, original_read = [], Table.read

    def spy_read(table, parts=None):
        scanned_partitions.extend(parts or ())
        return original_read(table, parts)

    load(target, [make_sale(10, 1)])
    monkeypatch.setattr(Table, "read", spy_read)
    load(
        target,
        [make_sale(20, 2)],
        [make_sale(20, 2, sales_amount=1.0), make_sale(21, 2)],
    )
    assert "2" in scanned_partitions and "1" not in scanned_partitions


def test_scans_partitions_with_overlapping_id_ranges(load, monkeypatch):
    monkeypatch.setattr(pruning, "FEW_PARTS", 0)
    old_sales = [make_sale(10_000, 1), make_sale(90_000, 1)]
    recent_sales = [make_sale(50_000, 1)]
    _, outcome = load(
        targets.SYNCED_SALES,
        old_sales,
        recent_sales,
        [make_sale(50_000, 1, sales_amount=1.0)],
    )
    assert (outcome.updated_rows, outcome.target_rows) == (1, 3)
