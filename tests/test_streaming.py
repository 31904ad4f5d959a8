"""Tests that streaming jobs give the same result with out-of-order input and after crash recovery."""

import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal
from tests.made_up import RUN_TIMES, generate_dirty_tables, make_sale, write_source
from tillhouse.errors import CheckpointMismatchError
from tillhouse.sources.keyed import RANGE_BITS
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import (
    HourlySales,
    LandedSales,
    LocationDimension,
    RegionSales,
    SalesUpsert,
    read_inbox,
)

SALES_VIEW = "v_sales_txn_day"


def region_sales(warehouse):
    regions_df = warehouse.spark.sql(
        "VALUES (1L, 10L), (2L, 20L) AS t(loc_id, region_id)"
    )
    return RegionSales(warehouse, regions_df)


JOBS = {
    "sales": (SalesUpsert, SALES_VIEW),
    "locations": (LocationDimension, "v_location_tr"),
    "landed": (LandedSales, "raw_stage"),
    "hourly": (HourlySales, SALES_VIEW),
    "regions": (region_sales, SALES_VIEW),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes each list of rows as one input file and processes all pending files."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(job, table, *files, files_per_batch=1):
        for rows in files:
            write_source(
                input_dir / str(len(list(input_dir.iterdir()))), **{table: rows}
            )
        return job.catch_up(
            read_inbox(spark, f"{input_dir}/*", job.input_schema, files_per_batch)
        )

    return write_and_process


def test_older_row_never_overwrites_newer_row(warehouse, deliver):
    job = SalesUpsert(warehouse)
    newer_rows = [
        make_sale(1, 1, RUN_TIMES[1], sales_cost=None),
        make_sale(None, 1),
        make_sale(2, 1, txn_typ="REFUND"),
    ]
    result_df = deliver(job, SALES_VIEW, newer_rows, [make_sale(1, 1, RUN_TIMES[0])])
    assert_rows_equal(
        result_df.select("txn_id", "sales_cost", "snapshot_ts"),
        [(1, None, RUN_TIMES[1])],
    )
    expected_reasons = [("an id is null",), ("txn_typ is longer than 5 characters",)]
    assert_rows_equal(job.quarantine.read().select("reason"), expected_reasons)


def test_location_reopens_when_the_rest_of_its_snapshot_arrives(warehouse, deliver):
    def load_close_flags(*location_runs):
        rows = [
            (loc_id, "Shop", None, 1, None, 0, RUN_TIMES[run_index])
            for loc_id, run_index in location_runs
        ]
        result_df = deliver(LocationDimension(warehouse), "v_location_tr", rows)
        return result_df.select("loc_id", "rec_close_flg")

    assert_rows_equal(load_close_flags((1, 0), (2, 0), (1, 1)), [(1, False), (2, True)])
    assert_rows_equal(load_close_flags((2, 1)), [(1, False), (2, False)])


def test_redelivered_line_is_counted_once_per_location(warehouse, deliver):
    relocated_sale = make_sale(1, 2, RUN_TIMES[1], loc_id=None)
    files = (
        [make_sale(1, 1)],
        [make_sale(1, 1, RUN_TIMES[1]), make_sale(1, 2), relocated_sale],
        [relocated_sale],
    )
    hour = datetime(2025, 3, 1, 10)
    counts_df = deliver(HourlySales(warehouse), SALES_VIEW, *files)
    assert_rows_equal(counts_df, [(1, hour, 2, 1), (None, hour, 1, 1)])


def test_correction_moves_line_to_new_region_and_drops_empty_group(warehouse, deliver):
    files = (
        [make_sale(1, 1)],
        [make_sale(1, 1, RUN_TIMES[1], loc_id=2, sales_amount=7.5)],
        [make_sale(1, 1)],
    )
    assert_rows_equal(
        deliver(region_sales(warehouse), SALES_VIEW, *files),
        [(20, date(2025, 3, 1), 1, 7.5)],
    )


def test_line_is_retracted_from_original_region_after_remapping(
    spark, warehouse, deliver
):
    deliver(region_sales(warehouse), SALES_VIEW, [make_sale(1, 1)])
    remapped_job = RegionSales(
        warehouse, spark.sql("SELECT 1L AS loc_id, 30L AS region_id")
    )
    totals_df = deliver(
        remapped_job, SALES_VIEW, [make_sale(1, 1, RUN_TIMES[1], sales_amount=7.5)]
    )
    assert_rows_equal(totals_df, [(30, date(2025, 3, 1), 1, 7.5)])


@pytest.mark.parametrize(
    "name, state",
    [
        ("sales", "sales"),
        ("hourly", "hourly_sales_ledger"),
        ("regions", "region_sales_ledger"),
    ],
)
def test_batch_rewrites_only_changed_id_range_partitions(
    warehouse, deliver, name, state
):
    def load_and_get_partition_dirs(rows):
        deliver(JOBS[name][0](warehouse), SALES_VIEW, rows)
        return set(warehouse.table(f"streams/{state}").parts.values())

    lines = [
        make_sale(range_id << RANGE_BITS, item_id)
        for range_id in range(3)
        for item_id in (1, 2)
    ]
    partition_dirs = load_and_get_partition_dirs(lines)
    assert (
        len(partition_dirs) == 3
        and load_and_get_partition_dirs(lines[1:]) == partition_dirs
    )
    assert (
        len(
            load_and_get_partition_dirs(
                [*lines, make_sale(0, 1, RUN_TIMES[1], loc_id=2)]
            )
            - partition_dirs
        )
        == 1
    )


@pytest.mark.parametrize("name", ["landed", "hourly"])
def test_rejects_new_checkpoint_or_earlier_batch_id(spark, warehouse, deliver, name):
    make_job, table = JOBS[name]
    rows = generate_dirty_tables(seed=3)[table]
    job = make_job(warehouse)
    rows_before = deliver(job, table, rows[0::3], rows[1::3]).collect()
    with pytest.raises(CheckpointMismatchError):
        job.apply(spark.createDataFrame(rows, job.input_schema), 0)

    job._checkpoint = warehouse.root / "checkpoints" / "empty"
    with pytest.raises(StreamingQueryException, match="has reached batch 1"):
        deliver(job, table, rows[2::3])
    assert_rows_equal(make_job(warehouse).result(), rows_before)


@pytest.mark.parametrize(
    "published_before_crash", [5, 6], ids=["between tables", "before commit"]
)
@pytest.mark.parametrize("name", JOBS)
def test_rows_are_processed_exactly_once_after_mid_batch_crash(
    spark, warehouse, deliver, monkeypatch, name, published_before_crash
):
    make_job, table = JOBS[name]
    rows = generate_dirty_tables(seed=3)[table]
    random.Random(1).shuffle(rows)
    original_publish = Table.publish
    published_tables = []

    def publish_then_crash(self, *args):
        original_publish(self, *args)
        published_tables.append(self)
        if len(published_tables) == published_before_crash:
            raise OSError("power cut")

    job = make_job(warehouse)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "publish", publish_then_crash)
        deliver(job, table, rows[0::3], rows[1::3], rows[2::3])
    resumed_df = deliver(make_job(warehouse), table)

    baseline_warehouse = Warehouse(spark)
    assert_rows_equal(
        resumed_df, deliver(make_job(baseline_warehouse), table, files_per_batch=3)
    )
    for table_name in baseline_warehouse.table_names():
        if table_name.startswith("quarantine/"):
            assert_rows_equal(
                warehouse.table(table_name).read(),
                baseline_warehouse.table(table_name).read(),
            )
