"""Test reading and staging CSV folders on disk, using synthetic files with deliberate errors."""

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tillhouse.plans.loading.csv_folder import stage_csv_folder
from tillhouse.sources.csv_records import read_records

HEADER = "any,header\n"
FILES = {
    "sub folder/a+b 100% é.csv": f'{HEADER}1,"two\n\nlines","a ""b""",1,,0\n2,{"x" * 41},,1,,0\n',
    "no last line end.csv": 'a "stray quote in the header\n1,Shop,,1,,0\n1,Shop,,1,,0',
    "header only.csv": HEADER,
    "blank.csv": f"{HEADER}3,Shop,,1,,0\n\n",
    "unclosed.csv": f'{HEADER}4,"Shop,,1,,0\n5,Shop,,1,,0\n',
    "value.csv": f"{HEADER}6,{'x' * 41},,1,,0\nseven,Shop,,1,,0\n",
}


def test_each_file_is_staged_atomically(tmp_path, warehouse):
    folder = tmp_path / "my files"
    for name, content in FILES.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content, encoding="utf-8")

    file_stats = [
        ("loaded", 1, 1, 1, 15),
        ("loaded", 2, 0, 1, 8),
        ("empty", 0, 0, 0, 0),
    ]
    file_stats += [("failed", 0, 0, 0, 0)] * 3
    expected_report = [
        ("V_LOCATION_TR", name, *stats, 0.0) for name, stats in zip(FILES, file_stats)
    ]
    for _ in range(2):
        assert_rows_equal(
            stage_csv_folder(warehouse, "V_LOCATION_TR", str(folder)), expected_report
        )
        staged_df = (
            warehouse.table("staging/v_location_tr")
            .read()
            .select("loc_name", "loc_desc")
        )
        assert_rows_equal(staged_df, [("two\n\nlines", 'a "b"'), *[("Shop", None)] * 2])
    quarantined_df = (
        warehouse.table("quarantine/v_location_tr_csv").read().drop("line_text")
    )
    assert_rows_equal(quarantined_df, [(next(iter(FILES)), 3, "length")])
    assert {
        name: (folder / name).read_text(encoding="utf-8") for name in FILES
    } == FILES


def test_reads_multiline_records_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = [f'{number},"a\nb\r\nc"' for number in range(400)]
    (tmp_path / "large.csv").write_bytes("\n".join(["header", *records]).encode())
    result_df = read_records(spark, str(tmp_path)).drop("file_name")
    assert_rows_equal(result_df, enumerate(["header", *records], start=1))


def test_large_file_is_distributed_across_partitions(
    spark, tmp_path, configure, as_if_large
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = ['a "header', *(f'{number},"a\n""b"""' for number in range(400))]
    records[100:100] = ['"' + "many blocks\n" * 150 + '"', "x" * 1500, ""]
    (tmp_path / "large.csv").write_bytes("\n".join(records).encode())
    result = (
        read_records(spark, str(tmp_path))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_rows_equal(
        [(row.line_no, row.line_text) for row in result], enumerate(records, start=1)
    )
    partition_ids = [row.task for row in result]
    assert max(map(partition_ids.count, partition_ids)) < len(records) / 2


def test_unclosed_quote_fails_file_without_merging_lines(
    spark, tmp_path, warehouse, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [
        "header",
        '0,"Shop,,1,,0',
        *(f"{number},Shop,,1,,0" for number in range(1, 400)),
    ]
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "unclosed.csv").write_bytes("\n".join(lines).encode())
    assert_rows_equal(
        read_records(spark, str(folder)).drop("file_name"), enumerate(lines, start=1)
    )
    report = stage_csv_folder(warehouse, "V_LOCATION_TR", str(folder))
    assert_rows_equal(report.select("status", "staged_rows"), [("failed", 0)])
