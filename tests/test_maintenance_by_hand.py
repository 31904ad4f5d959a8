"""Test reruns, migration, quarantine replay and audits against the row-by-row reference implementation."""

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.by_hand import line_ids
from tests.compare import assert_records_equal, assert_rows_equal
from tests.made_up import RUN_TIMES, make_sale, write_source
from tillhouse import plans, targets, views
from tillhouse.errors import FailedLoadsError, MissingTableError
from tillhouse.plans.loading.from_staging import load_staged
from tillhouse.plans.loading.migration import convert_sales_fact

SALES = "v_sales_txn_day"
LINE = ("txn_id", "item_id")
JOBS = [
    "migrate_sales_fact",
    "replay_quarantined_sales",
    "load_from_staging",
    "reconcile_extracts",
]


def expected_locations(source_dir, until=by_hand.OPEN_END_TS):
    snapshots = [
        snapshot
        for snapshot in by_hand.read_snapshots(source_dir, "v_location_tr")
        if snapshot[0] <= until
    ]
    return by_hand.apply_synced_dimension(snapshots, ("loc_id",), "loc_key")


def test_load_from_staging(result_of, source_dir):
    snapshots = by_hand.read_snapshots(source_dir, SALES)
    expected, _ = by_hand.apply_classic_load(snapshots + snapshots[-1:], "load_sales")
    assert_records_equal(result_of("load_from_staging"), expected)


def test_migrate_sales_fact(result_of, source_dir):
    snapshots = by_hand.read_snapshots(source_dir, SALES)
    classic_rows, _ = by_hand.apply_classic_load(snapshots[:-1], "load_sales")
    source_rows = [
        {name: row[name] for name in views.SALES.columns} for row in classic_rows
    ]
    migrated_rows, _ = by_hand.screen(source_rows, LINE)
    old_key_map = {
        ids: min(row["txn_key"] for row in rows)
        for ids, rows in by_hand.group_rows_by(classic_rows, line_ids).items()
        if ids in migrated_rows
    }
    fact_rows = by_hand.apply_synced_sales(
        [(None, source_rows), *snapshots[-1:]], expected_locations(source_dir)
    )
    expected = [
        dict(row, old_txn_key=old_key_map.get(line_ids(row))) for row in fact_rows
    ]
    assert_records_equal(result_of("migrate_sales_fact"), expected)


def test_replay_quarantined_sales(result_of, source_dir):
    snapshots = by_hand.read_snapshots(source_dir, SALES)
    stored_ids = set()
    latest_valid_ts = {}
    quarantined = {}
    for snapshot_ts, rows in snapshots:
        accepted, present_ids = by_hand.screen(rows, LINE)
        corrected_rows = [
            dict(row, txn_typ="RETN") if row["txn_typ"] == "REFUND" else row
            for row in rows
        ]
        valid_rows, _ = by_hand.screen(corrected_rows, LINE)
        stored_ids.update(accepted)
        latest_valid_ts.update(dict.fromkeys(valid_rows, snapshot_ts))
        quarantined.update(
            {
                (snapshot_ts, ids): valid_rows.get(ids)
                for ids in present_ids - accepted.keys()
            }
        )

    replayed_rows = [
        row
        for (snapshot_ts, ids), row in quarantined.items()
        if row and latest_valid_ts[ids] == snapshot_ts
    ]
    fact_rows = by_hand.apply_synced_sales(
        [*snapshots, (None, replayed_rows)], expected_locations(source_dir)
    )
    fact_by_ids = {line_ids(row): row for row in fact_rows}
    output_columns = (
        "txn_key",
        "txn_line_item_key",
        "loc_key",
        "txn_typ",
        "sales_amount",
    )
    expected = []
    for (snapshot_ts, ids), row in quarantined.items():
        upsert_outcome = "updated" if ids in stored_ids else "inserted"
        outcome = (
            "held"
            if not row
            else "superseded" if latest_valid_ts[ids] > snapshot_ts else upsert_outcome
        )
        expected.append(
            (
                snapshot_ts,
                *ids,
                outcome,
                *map(fact_by_ids.get(ids, {}).get, output_columns),
            )
        )
    assert_rows_equal(result_of("replay_quarantined_sales"), expected)


def test_reconcile_extracts(result_of, source_dir):
    expected = []
    for table in views.BY_NAME:
        for snapshot_ts, rows in by_hand.read_snapshots(source_dir, table):
            staged_rows = list(filter(by_hand.fits, rows))
            null_count = sum(
                value is None for row in staged_rows for value in row.values()
            )
            counts = (
                len(rows),
                len(rows),
                len(staged_rows),
                null_count,
                len(rows) - len(staged_rows),
            )
            expected.append((table, snapshot_ts, f"landing/{table}", *counts))
    assert_rows_equal(result_of("reconcile_extracts"), expected)


def test_load_fails_on_missing_staging_table_or_schema_mismatch(spark, warehouse):
    with pytest.raises(MissingTableError):
        load_staged(warehouse, "load_region")
    warehouse.save("staging/v_region_tr", spark.sql("SELECT '1.0' AS a, 'North' AS b"))
    load_staged(warehouse, "load_region")
    warehouse.save(
        "staging/v_region_tr", spark.sql("SELECT 2 AS a, 'South' AS b, 'extra' AS c")
    )
    with pytest.raises(FailedLoadsError, match="expected 2 columns"):
        load_staged(warehouse, "load_region")
    assert_rows_equal(
        warehouse.read(targets.REGION).select(views.REGION.columns), [(1, "North")]
    )
    assert [name for name in warehouse.table_names() if name.startswith("star/")] == [
        "star/region"
    ]


def test_rerunning_migration_preserves_later_loads(spark, tmp_path, warehouse):
    sales = [
        make_sale(1, 1),
        make_sale(2, 1),
        make_sale(2, 1, loc_id=2),
        make_sale(1, 1, RUN_TIMES[1], sales_amount=1.0),
    ]
    source_dir = write_source(
        tmp_path / "source", v_sales_txn_day=sales, v_location_tr=[]
    )
    for _ in range(2):
        fact_df = plans.migrate_sales_fact(spark, source_dir, warehouse.root.path)
        assert_rows_equal(
            fact_df.select("txn_id", "sales_amount", "old_txn_key"), [(1, 1.0, 3)]
        )
    assert not convert_sales_fact(warehouse)
    assert warehouse.table("quarantine/migrate_sales").read().count() == 2
    assert warehouse.target(targets.SALES).version == 2


def test_replays_never_overwrite_newer_values(spark, tmp_path, warehouse):
    def make_refund(txn_id, run_index):
        return make_sale(txn_id, 1, RUN_TIMES[run_index], txn_typ="REFUND")

    def run_replay(correction=None):
        result_df = plans.replay_quarantined_sales(
            spark, source_dir, warehouse.root.path, correction
        )
        return result_df.select("txn_id", "outcome", "txn_typ")

    sales = [
        make_sale(1, 1),
        make_refund(1, 1),
        make_sale(1, 1, RUN_TIMES[2]),
        make_sale(2, 1),
        make_refund(2, 1),
    ]
    sales += [make_sale(3, 1, txn_typ="VOIDED"), make_refund(3, 1)]
    source_dir = write_source(
        tmp_path / "source", v_sales_txn_day=sales, v_location_tr=[]
    )
    resolved_rows = [
        (1, "superseded", "SALE"),
        (2, "updated", "RETN"),
        (3, "inserted", "RETN"),
    ]
    assert_rows_equal(run_replay(), [*resolved_rows, (3, "held", "RETN")])

    version = warehouse.target(targets.SYNCED_SALES).version
    assert_rows_equal(run_replay(), [*resolved_rows, (3, "held", "RETN")])
    assert_rows_equal(
        run_replay({"txn_typ": F.lit("VOID")}),
        [*resolved_rows, (3, "superseded", "RETN")],
    )
    assert warehouse.target(targets.SYNCED_SALES).version == version
    with pytest.raises(ValueError, match="only these columns"):
        run_replay({"txn_id": F.lit(9)})
