"""Tests for incremental refreshes and job reruns against an already populated warehouse."""

from pathlib import Path
from unittest.mock import DEFAULT, Mock

import pytest

from tests.compare import assert_rows_equal
from tests.made_up import RUN_TIMES, generate_dirty_tables, make_sale, write_source
from tillhouse import plans, targets
from tillhouse.errors import FailedLoadsError, MissingSnapshotError, TypeConversionError
from tillhouse.plans.history.sales import CHANGE_FEED_TABLE, upsert_change_feed
from tillhouse.plans.loading import load
from tillhouse.plans.loading.audit import LoadAudit
from tillhouse.plans.loading.recovery import DrillStop, crash_during_load
from tillhouse.plans.loading.refresh import refresh
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.specs import View, layout
from tillhouse.views import ID, NAME


def location(loc_id, snapshot_ts):
    return loc_id, "Shop", "High street", 1, None, 1, snapshot_ts


def list_warehouse_files(warehouse):
    return sorted(Path(warehouse.root.path).rglob("*"))


@pytest.fixture
def regions(spark, tmp_path):
    rows = [(region_id, "North", ts) for ts in RUN_TIMES[:3] for region_id in (1, None)]
    return SnapshotFolder(spark, write_source(tmp_path / "source", v_region_tr=rows))


def test_refresh_stops_at_run_time_and_is_idempotent(regions, warehouse):
    def load_snapshots(run_time):
        outcomes = refresh(regions, warehouse, run_time, targets=[targets.REGION])
        return [outcome.snapshot_ts for outcome in outcomes]

    assert load_snapshots(RUN_TIMES[0]) == RUN_TIMES[:1]
    assert load_snapshots(None) == RUN_TIMES[1:3]
    files_before = list_warehouse_files(warehouse)
    assert load_snapshots(None) == []
    assert list_warehouse_files(warehouse) == files_before
    assert LoadAudit(warehouse).read().count() == 3


def test_uncommitted_load_is_not_visible_to_readers(regions, warehouse):
    with pytest.raises(DrillStop):
        refresh(
            regions, warehouse, targets=[targets.REGION], guard=crash_during_load(2)
        )
    assert warehouse.read(targets.REGION).count() == 2
    table = warehouse.target(targets.REGION)
    assert list(Path(table.path).glob(f"data/write=v{table.version + 1}-*/*.parquet"))

    refresh(regions, warehouse, targets=[targets.REGION])
    audit_df = (
        LoadAudit(warehouse).read().select("snapshot_ts", "attempt", "target_rows")
    )
    assert_rows_equal(audit_df, zip(RUN_TIMES, (1, 2, 2), (2, 3, 4)))


def test_missing_audit_record_is_backfilled_after_crash(
    regions, warehouse, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(LoadAudit, "catch_up", lambda *_: None)
        refresh(regions, warehouse, RUN_TIMES[0], targets=[targets.REGION], land=False)
    assert refresh(regions, warehouse, RUN_TIMES[0], targets=[targets.REGION]) == []
    assert_rows_equal(
        LoadAudit(warehouse).read().select("snapshot_ts"), [(RUN_TIMES[0],)]
    )


@pytest.mark.parametrize(
    "job",
    [
        plans.backfill_sales_from_files,
        plans.append_sales_work_table,
        plans.stage_sales_files,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, dirty_source, warehouse, job):
    first_run_rows = job(spark, dirty_source, warehouse.root.path).collect()
    assert_rows_equal(job(spark, dirty_source, warehouse.root.path), first_run_rows)


def test_backfill_retains_file_lines_until_superseded_by_view(
    spark, tmp_path, warehouse
):
    def run_backfill(dir_name, sales, txn_ids):
        records = [
            ("a.csv", 1 + txn, "V_SALES_TXN_DAY", f",,{txn},1,,,,,,") for txn in txn_ids
        ]
        source_dir = write_source(
            tmp_path / dir_name, v_sales_txn_day=sales, raw_stage=records
        )
        history_df = plans.backfill_sales_from_files(
            spark, source_dir, warehouse.root.path
        )
        return history_df.select("txn_id", "origin")

    first_df = run_backfill("first", [make_sale(1, 1)], [1, 2, 3])
    assert_rows_equal(first_df, [(1, "view"), (2, "file"), (3, "file")])
    second_df = run_backfill(
        "second", [make_sale(1, 1), make_sale(2, 1, RUN_TIMES[1])], [4]
    )
    assert_rows_equal(second_df, [(1, "view"), (2, "view"), (3, "file"), (4, "file")])


def test_backfill_rerun_rewrites_no_files(spark, dirty_source, warehouse):
    first_df = plans.backfill_sales_from_files(spark, dirty_source, warehouse.root.path)
    second_df = plans.backfill_sales_from_files(
        spark, dirty_source, warehouse.root.path
    )
    assert sorted(second_df.inputFiles()) == sorted(first_df.inputFiles())


def test_incremental_change_feed_matches_full_build(spark, dirty_source, warehouse):
    source = SnapshotFolder(spark, dirty_source)
    snapshot_times = source.snapshot_times(targets.SALES.view)
    for snapshot_ts in (*snapshot_times, snapshot_times[1]):
        upsert_change_feed(source, warehouse, snapshot_ts)
    assert_rows_equal(
        warehouse.table(CHANGE_FEED_TABLE).read(),
        plans.sales_change_feed(spark, dirty_source),
    )


@pytest.fixture
def keeping(tmp_path):
    """Return a function that writes a dirty source with only the sales snapshots at the given indices."""
    tables = generate_dirty_tables(seed=5)
    snapshot_times = sorted({row[-1] for row in tables["v_sales_txn_day"]})
    rows = [
        *tables["v_sales_txn_day"],
        make_sale(7, 99, snapshot_times[0]),
        make_sale(8, 0, snapshot_times[2]),
    ]

    def write_snapshots(*indices):
        selected_times = [snapshot_times[index] for index in indices]
        sales = [row for row in rows if row[-1] in selected_times]
        source_dir = tmp_path / "".join(map(str, indices))
        return write_source(source_dir, **{**tables, "v_sales_txn_day": sales})

    return write_snapshots


@pytest.mark.parametrize(
    "job",
    [
        plans.soft_close_sales,
        plans.sales_change_feed,
        plans.backfill_sales_from_files,
        plans.build_item_dimension,
        plans.publish_sales_mart,
    ],
    ids=lambda job: job.__name__,
)
def test_history_is_retained_after_source_snapshots_expire(
    spark, warehouse, keeping, job
):
    job(spark, keeping(0, 1), warehouse.root.path)
    assert_rows_equal(
        job(spark, keeping(1, 2), warehouse.root.path), job(spark, keeping(0, 1, 2))
    )


def test_change_feed_raises_if_previous_snapshot_is_missing(spark, warehouse, keeping):
    stored_df = plans.sales_change_feed(spark, keeping(0, 1), warehouse.root.path)
    with pytest.raises(MissingSnapshotError):
        plans.sales_change_feed(spark, keeping(2), warehouse.root.path)
    assert_rows_equal(warehouse.table(CHANGE_FEED_TABLE).read(), stored_df)


@pytest.mark.parametrize(
    "job",
    [plans.sales_change_feed, plans.transaction_baskets],
    ids=lambda job: job.__name__,
)
def test_late_arriving_snapshot_is_merged_into_history(spark, warehouse, keeping, job):
    job(spark, keeping(0, 2), warehouse.root.path)
    full_source_dir = keeping(0, 1, 2)
    assert_rows_equal(
        job(spark, full_source_dir, warehouse.root.path), job(spark, full_source_dir)
    )


def test_late_snapshot_is_reported_once_and_never_staged(
    spark, tmp_path, regions, warehouse
):
    rows = [(1, "Newest", RUN_TIMES[0]), (1, "Newest", RUN_TIMES[2])]
    source_with_gap = SnapshotFolder(
        spark, write_source(tmp_path / "gap", v_region_tr=rows)
    )
    refresh(source_with_gap, warehouse, targets=[targets.REGION])
    with pytest.raises(FailedLoadsError, match="arrived after"):
        refresh(regions, warehouse, targets=[targets.REGION])
    assert refresh(regions, warehouse, targets=[targets.REGION]) == []

    audit_df = (
        LoadAudit(warehouse).read().select("snapshot_ts", "outcome", "source_rows")
    )
    assert_rows_equal(audit_df, zip(RUN_TIMES, ("loaded", "late", "loaded"), (1, 2, 1)))
    assert_rows_equal(warehouse.table("staging/v_region_tr").read(), [(1, "Newest")])


def test_invalid_extract_does_not_block_other_tables_and_is_retried(
    spark, tmp_path, warehouse
):
    def make_source(channel_id):
        source_dir = write_source(
            tmp_path / channel_id, v_region_tr=[(1, "North", RUN_TIMES[0])]
        )
        schema = "id string, name string, snapshot_ts timestamp_ntz"
        channels_df = spark.createDataFrame([(channel_id, "Web", RUN_TIMES[0])], schema)
        channels_df.write.parquet(f"{source_dir}/v_channel_tr.parquet")
        return SnapshotFolder(spark, source_dir)

    load_targets = [targets.CHANNEL, targets.REGION]
    with pytest.raises(FailedLoadsError, match="load_channel"):
        refresh(make_source("seven"), warehouse, targets=load_targets)
    refresh(make_source("7"), warehouse, targets=load_targets)
    assert_rows_equal(
        LoadAudit(warehouse)
        .read()
        .select("load_name", "attempt", "message", "target_rows"),
        [
            ("load_channel", 1, "channel_id is not a bigint: seven", 0),
            ("load_region", 1, None, 1),
            ("load_channel", 2, None, 1),
        ],
    )
    assert LoadAudit(warehouse).applied(load_targets).count() == 2


def test_new_table_loads_from_its_spec_alone(spark, tmp_path, warehouse):
    rows = [
        (5, "Plain", RUN_TIMES[0]),
        (5, "Fancy", RUN_TIMES[1]),
        (3, "Basic", RUN_TIMES[1]),
    ]
    source_df = spark.createDataFrame(
        rows, "id int, label string, snapshot_ts timestamp_ntz"
    )
    source_df.write.parquet(f"{tmp_path}/v_brand.parquet")

    brand_view = View(
        "v_brand", layout(brand_id=ID, brand_name=NAME), key=("brand_id",)
    )
    target = targets.with_corrected_rules(
        targets.dimension("brand", brand_view, "brand_key")
    )
    refresh(SnapshotFolder(spark, str(tmp_path)), warehouse, targets=[target])
    stored_df = warehouse.read(target).select("brand_key", "brand_id", "brand_name")
    assert_rows_equal(stored_df, [(1, 5, "Fancy"), (2, 3, "Basic")])


def test_reads_source_partitioned_by_snapshot(spark, regions, tmp_path):
    view = targets.REGION.view
    writer = regions.history(view).write.partitionBy("snapshot_ts")
    writer.parquet(f"{tmp_path}/{view.name}.parquet")
    partitioned = SnapshotFolder(spark, str(tmp_path))
    assert partitioned.snapshot_times(view) == RUN_TIMES[:3]
    assert_rows_equal(
        partitioned.snapshot(view, RUN_TIMES[1]), regions.snapshot(view, RUN_TIMES[1])
    )


def test_source_query_preserves_column_aliases(spark, dirty_source):
    query = "SELECT max(loc_id) AS `Top Id`, '{x}' AS braces FROM V_LOCATION_TR"
    result_df = plans.run_source_query(spark, dirty_source, query)
    assert result_df.first().asDict() == {"Top Id": 13, "braces": "{x}"}


def test_source_query_does_not_replace_temp_view_on_partial_name_match(
    spark, dirty_source
):
    spark.range(1).createOrReplaceTempView("raw_stage")
    plans.run_source_query(
        spark, dirty_source, "SELECT 1 AS raw_stages FROM v_region_tr"
    )
    assert spark.table("raw_stage").columns == ["id"]


@pytest.mark.parametrize("workers", [None, 1])
def test_prefetch_error_is_audited_once_in_snapshot_order(
    spark, tmp_path, warehouse, workers
):
    rows = [
        ("1", "Web", RUN_TIMES[0]),
        ("two", "Shop", RUN_TIMES[1]),
        ("3", "Phone", RUN_TIMES[2]),
    ]
    channels_df = spark.createDataFrame(
        rows, "id string, name string, snapshot_ts timestamp_ntz"
    )
    channels_df.write.parquet(f"{tmp_path}/v_channel_tr.parquet")
    source = SnapshotFolder(spark, str(tmp_path))
    with pytest.raises(FailedLoadsError, match="not a bigint: two"):
        refresh(
            source, warehouse, targets=[targets.CHANNEL], land=False, workers=workers
        )
    audit_df = (
        LoadAudit(warehouse).read().select("snapshot_ts", "message", "target_rows")
    )
    assert_rows_equal(
        audit_df,
        zip(RUN_TIMES, (None, "channel_id is not a bigint: two", None), (1, 1, 2)),
    )


def test_prefetched_snapshot_is_prepared_only_once(regions, warehouse, monkeypatch):
    prepare_mock = Mock(wraps=load.prepare_delivery)
    monkeypatch.setattr(load, "prepare_delivery", prepare_mock)
    outcomes = refresh(regions, warehouse, targets=[targets.REGION], land=False)
    assert [outcome.snapshot_ts for outcome in outcomes] == RUN_TIMES[:3]
    assert prepare_mock.call_count == 3


def test_prefetch_error_is_audited_without_revalidation(
    regions, warehouse, monkeypatch
):
    prepare_mock = Mock(wraps=load.prepare_delivery)
    prepare_mock.side_effect = [DEFAULT, TypeConversionError("unfit"), DEFAULT, DEFAULT]
    monkeypatch.setattr(load, "prepare_delivery", prepare_mock)
    with pytest.raises(FailedLoadsError, match="unfit"):
        refresh(regions, warehouse, targets=[targets.REGION], land=False, workers=1)
    audit_df = LoadAudit(warehouse).read().select("snapshot_ts", "outcome")
    assert_rows_equal(audit_df, zip(RUN_TIMES, ("loaded", "value", "loaded")))
    assert prepare_mock.call_count == 3
