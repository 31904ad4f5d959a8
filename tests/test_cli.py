"""End-to-end tests for the command-line interface."""

from tests.compare import assert_rows_equal
from tests.made_up import RUN_TIMES, make_sale, write_source
from tillhouse import plans, targets
from tillhouse.cli import EXIT_DATA_REJECTED, EXIT_MERGE_REJECTED, main


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listing = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in listing] == plans.__all__


def test_run_writes_job_output(spark, dirty_source, tmp_path):
    output = str(tmp_path / "out")
    assert (
        main(
            ["run", "extract_region_loc", "--source", dirty_source, "--output", output]
        )
        == 0
    )
    assert spark.read.parquet(output).columns == ["loc_id", "region_id"]


def test_refresh_reports_rejected_merge_and_table_remains_queryable(
    tmp_path, warehouse, capsys
):
    area_versions = zip(
        ("North", "South", "South"), (RUN_TIMES[0], RUN_TIMES[1], RUN_TIMES[1])
    )
    areas = [
        ("V_AREA", 1, 7, None, None, None, name, None, snapshot_ts)
        for name, snapshot_ts in area_versions
    ]
    source_dir = write_source(tmp_path / "source", legacy_views=areas)
    warehouse_args = ["--warehouse", warehouse.root.path]

    assert (
        main(["refresh", "--family", "legacy", "--source", source_dir, *warehouse_args])
        == EXIT_MERGE_REJECTED
    )
    main(["sql", "SELECT area_desc FROM legacy_area", *warehouse_args])
    assert "|North " in capsys.readouterr().out
    main(["unused", *warehouse_args])
    assert "legacy/area/data/" in capsys.readouterr().out


def test_extract_stage_csv_and_load_run_as_separate_steps(tmp_path, warehouse):
    source_args = [
        "--source",
        write_source(tmp_path / "source", v_region_tr=[(1, "North", RUN_TIMES[0])]),
    ]
    warehouse_args = ["--warehouse", warehouse.root.path]
    assert main(["extract", "v_region_tr", *source_args, *warehouse_args]) == 0
    assert main(["load", "load_region", *warehouse_args]) == 0
    assert (
        main(
            [
                "refresh",
                "--target",
                "load_region",
                "sync_region",
                *source_args,
                *warehouse_args,
            ]
        )
        == 0
    )

    (csv_dir := tmp_path / "files").mkdir()
    (csv_dir / "good.csv").write_text("ID,NAME\n2,South\n")
    (csv_dir / "bad.csv").write_text("ID,NAME\n3,West,extra\n")
    assert (
        main(["stage-csv", "v_region_tr", str(csv_dir), *warehouse_args])
        == EXIT_DATA_REJECTED
    )
    assert main(["load", "load_region", *warehouse_args]) == 0
    regions = warehouse.read(targets.REGION).select("region_desc", "rec_close_flg")
    assert_rows_equal(regions, [("North", True), ("South", False)])

    main(["extract", "v_region_tr", *source_args, *warehouse_args])
    assert main(["load", "load_region", *warehouse_args]) == EXIT_DATA_REJECTED


def test_stream_processes_available_input_files(tmp_path, warehouse):
    inbox = write_source(
        tmp_path / "inbox", v_sales_txn_day=[make_sale(1, 1), make_sale(1, 2)]
    )
    path_args = ["--inbox", inbox, "--warehouse", warehouse.root.path]
    assert main(["stream", "hourly_sales", *path_args]) == 0
    assert warehouse.table("streams/hourly_sales").read().first().line_count == 2
