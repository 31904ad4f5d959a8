"""Test that snapshots round-trip through CSV and that a failed extract leaves staging unchanged."""

import csv
import random
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.compare import assert_rows_equal
from tests.made_up import EDGE_CASE_STRINGS
from tillhouse import views
from tillhouse.errors import SchemaMismatchError
from tillhouse.operators.conform import accepted
from tillhouse.operators.records import parse_records
from tillhouse.plans.loading.extract import extract_snapshot
from tillhouse.sources import landing
from tillhouse.sources.landing import read_csv


def make_regions_df(spark, rows):
    return spark.createDataFrame(rows, "ID bigint, NAME string")


def read_staged_regions(warehouse):
    return warehouse.table("staging/v_region_tr").read()


def read_landed_records(warehouse):
    files = Path(warehouse.root.path).glob("landing/v_region_tr/**/*.csv")
    return sorted(line for file in files for line in file.read_text().splitlines()[1:])


def test_strings_round_trip_through_csv(spark, warehouse):
    rng = random.Random(1)
    # Synthetic strings built from random sequences of CSV special characters.
    random_strings = [
        "".join(rng.choices('a ,"\\\n\r\t\x00#', k=rng.randrange(7)))
        for _ in range(3000)
    ]
    rows = [
        *enumerate([*EDGE_CASE_STRINGS, *random_strings]),
        (None, None),
        (None, None),
        (-(2**63), ""),
    ]
    assert_rows_equal(
        accepted(
            extract_snapshot(warehouse, views.REGION, make_regions_df(spark, rows))
        ),
        rows,
    )


def test_numbers_and_timestamps_round_trip_through_csv(spark, warehouse):
    min_ts = datetime(1, 1, 1)
    max_ts = datetime(9999, 12, 31, 23, 59, 59, 999999)
    row = [min_ts, max_ts, 2**63 - 1, None, -1, " x ", 5e-324, -2.5, 1.7e308, 0.1 + 0.2]
    sales = spark.createDataFrame([(*row, None)], views.SALES_HISTORY_SCHEMA).drop(
        "snapshot_ts"
    )
    (staged_row,) = accepted(extract_snapshot(warehouse, views.SALES, sales)).collect()
    assert list(staged_row) == [*row[:7], -3, *row[8:]]


def test_landed_files_are_standard_csv_with_source_header(spark, warehouse):
    extract_snapshot(
        warehouse, views.REGION, make_regions_df(spark, [(1, 'a,"b"')]).coalesce(1)
    )
    (file,) = Path(warehouse.root.path).glob("landing/v_region_tr/**/*.csv")
    assert list(csv.reader(file.open(newline=""))) == [["ID", "NAME"], ["1", 'a,"b"']]


def test_second_extract_overwrites_staging_and_rejects_tables(spark, warehouse):
    extract_snapshot(
        warehouse, views.REGION, make_regions_df(spark, [(1, "North"), (2, "x" * 41)])
    )
    reason = "region_desc is longer than 40 characters"
    assert_rows_equal(
        warehouse.table("rejects/v_region_tr").read(), [(2, "x" * 41, reason)]
    )

    extract_snapshot(warehouse, views.REGION, make_regions_df(spark, [(3, "South")]))
    assert_rows_equal(read_staged_regions(warehouse), [(3, "South")])
    assert warehouse.table("rejects/v_region_tr").read().isEmpty()
    assert read_landed_records(warehouse) == ["3,South"]


def test_files_landed_by_another_application_are_retained_but_not_staged(
    spark, warehouse
):
    extract_snapshot(
        warehouse, views.REGION, make_regions_df(spark, [(1, "North")]).coalesce(1)
    )
    assert not any("/landing/" in path for path in warehouse.unused_paths())

    landing._claim_landing_folder.cache_clear()
    for region in ((2, "East"), (3, "South")):
        extract_snapshot(warehouse, views.REGION, make_regions_df(spark, [region]))
    assert_rows_equal(read_staged_regions(warehouse), [(3, "South")])
    assert read_landed_records(warehouse) == ["1,North", "3,South"]
    (unused_path,) = (path for path in warehouse.unused_paths() if "/landing/" in path)
    assert "North" in Path(unused_path).read_text()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_failed_extract_leaves_staging_intact(spark, warehouse, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    extract_snapshot(warehouse, views.REGION, make_regions_df(spark, [(1, "North")]))
    with pytest.raises(SchemaMismatchError):
        extract_snapshot(
            warehouse, views.REGION, spark.sql("SELECT 1, 'North', 'extra'")
        )
    with pytest.raises(PySparkException, match="region_id is not a bigint: seven"):
        extract_snapshot(warehouse, views.REGION, spark.sql("SELECT 'seven', 'North'"))
    assert_rows_equal(read_staged_regions(warehouse), [(1, "North")])


@pytest.mark.parametrize("record", ["1", "1,North,extra"])
def test_file_with_wrong_column_count_fails(spark, tmp_path, record):
    (tmp_path / "regions.csv").write_text(f"ID,NAME\n2,South\n{record}\n")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="MALFORMED|FAILED_READ_FILE"
    ):
        read_csv(spark, [str(tmp_path)], views.REGION.columns).collect()


def test_very_long_quoted_field_is_validated_in_full(spark):
    # Deliberately oversized synthetic records; the second has an unclosed quote.
    name = '"' + 'a""' * 200_000
    records = [(f'1,{name}",,1,,1',), (f"1,{name},,1,,1",)]
    parsed_df = parse_records(
        spark.createDataFrame(records, "line_text string"), views.LOCATION
    )
    assert [row.problem for row in parsed_df.select("problem").collect()] == [
        "length",
        "layout",
    ]
