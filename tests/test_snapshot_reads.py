"""Tests for file pruning when reading a single snapshot from the source history."""

import pyarrow.parquet as pq

from tests.compare import assert_rows_equal
from tests.made_up import RUN_TIMES, make_sale, write_source
from tillhouse import views
from tillhouse.sources.snapshots import SnapshotFolder

SOURCE_FILE = f"{views.SALES.name}.parquet"


def count_files_read(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def test_snapshot_read_prunes_non_matching_files(spark, tmp_path):
    run_indices = [0, 0, 0, 1, 1, 1, 2, 2]
    sales = [
        make_sale(txn_id, 1, RUN_TIMES[run_index])
        for txn_id, run_index in enumerate(run_indices)
    ]
    full_table = pq.read_table(
        f"{write_source(tmp_path / 'whole', v_sales_txn_day=sales)}/{SOURCE_FILE}"
    )
    (tmp_path / SOURCE_FILE).mkdir()
    for start in range(0, len(run_indices), 2):
        pq.write_table(
            full_table.slice(start, 2),
            tmp_path / SOURCE_FILE / f"part {start} 100%.parquet",
        )

    source = SnapshotFolder(spark, str(tmp_path))
    for run_index, expected_file_count in enumerate([2, 2, 1]):
        snapshot_df = source.snapshot(views.SALES, RUN_TIMES[run_index]).select(
            "txn_id"
        )
        assert count_files_read(snapshot_df) == expected_file_count
        assert_rows_equal(
            snapshot_df,
            [
                (txn_id,)
                for txn_id, txn_run in enumerate(run_indices)
                if txn_run == run_index
            ],
        )
    assert source.snapshot(views.SALES, RUN_TIMES[3]).isEmpty()
