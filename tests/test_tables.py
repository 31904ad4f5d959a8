"""Tests for warehouse tables and their atomic writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import assert_rows_equal
from tillhouse.errors import (
    ConcurrentWriteError,
    SchemaMismatchError,
    MissingTableError,
)
from tillhouse.scratch import materialize, new_scratch_folder


def test_missing_table_raises_unless_schema_is_given(spark, warehouse):
    with pytest.raises(MissingTableError):
        warehouse.table("area/numbers")
    warehouse.table("area/numbers", spark.range(0).schema)
    stored_df = warehouse.table("area/numbers").read()
    assert stored_df.dtypes == [("id", "bigint")] and stored_df.isEmpty()
    assert warehouse.table_names() == ["area/numbers"]


def test_table_can_be_overwritten_from_itself(spark, warehouse):
    original_df = warehouse.save("area/numbers", spark.range(3))
    assert_rows_equal(
        warehouse.save("area/numbers", original_df.filter("id > 0")), [(1,), (2,)]
    )
    assert original_df.count() == 3


def test_save_with_different_columns_overwrites_schema(spark, warehouse):
    warehouse.save("area/numbers", spark.range(3))
    warehouse.save("area/numbers", spark.sql("SELECT 'a' AS letter, 1 AS id"), "letter")
    assert_rows_equal(warehouse.table("area/numbers").read(), [("a", 1)])


def test_failed_write_leaves_the_table_intact(spark, warehouse):
    warehouse.save("area/numbers", spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.save("area/numbers", failing_df)
    assert_rows_equal(warehouse.table("area/numbers").read(), [(0,), (1,)])


def test_append_resolves_columns_by_position_and_casts_types(spark, warehouse):
    table = warehouse.table("work/lines", StructType.fromDDL("day date, units bigint"))
    table.append(
        spark.sql("SELECT TIMESTAMP_NTZ '2025-03-01 13:45:00' AS a, 2.5D AS b")
    )
    table.append(spark.sql("SELECT '2025-03-02' AS units, '-0.5' AS day"))
    with pytest.raises(SchemaMismatchError):
        table.append(spark.range(1))
    assert_rows_equal(table.read(), [(date(2025, 3, 1), 3), (date(2025, 3, 2), -1)])
    table.truncate()
    assert warehouse.table("work/lines").read().isEmpty()


def test_append_with_same_label_is_idempotent(spark, warehouse):
    table = warehouse.table("area/numbers", spark.range(0).schema)
    for label in ("first", "second", "second"):
        table.append(spark.range(2), label)
    assert table.read().count() == 4


def test_resolves_latest_version_after_many_commits(spark, warehouse):
    table = warehouse.table("area/numbers", spark.range(0).schema)
    for version in range(1, 70):
        assert warehouse.table("area/numbers").version == version
        table.truncate()


def test_concurrent_write_is_rejected(spark, warehouse):
    first_writer = warehouse.table("area/numbers", spark.range(0).schema)
    second_writer = warehouse.table("area/numbers")
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert warehouse.table("area/numbers").read().count() == 1


def test_reads_and_overwrites_only_selected_partitions(spark, warehouse):
    df = spark.sql("VALUES (1, 'a b:c'), (2, 'plain'), (3, NULL) AS t(id, part)")
    warehouse.save("area/parts", df, partition_by="part")
    table = warehouse.table("area/parts")
    assert table.parts_holding(df) == table.parts
    with pytest.raises(ValueError, match="partitioned"):
        table.append(df)

    partitions = table.parts_holding(df.filter("id <> 2"))
    unchanged_partition = table.parts["plain"]
    table.swap(
        partitions,
        table.write(table.read(partitions).withColumn("id", F.col("id") * 10)),
    )
    assert_rows_equal(table.read(), [(10, "a b:c"), (2, "plain"), (30, None)])
    assert table.parts["plain"] == unchanged_partition
    assert table.unused_folders() == sorted(
        f"{table.path}/data/{old}" for old in partitions.values()
    )


def test_unused_folders_are_listed_but_never_removed(spark, warehouse):
    table = warehouse.table("area/numbers", spark.range(0).schema)
    table.replace(spark.range(1))
    table.write(spark.range(3))
    assert table.unused_folders() == []

    table.replace(spark.range(2))
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True, True]
    (uncommitted_folder,) = table.unused_folders(keep_versions=2)
    assert spark.read.parquet(uncommitted_folder).count() == 3


def test_scratch_space_is_in_the_shared_checkpoint_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_folder(spark).path.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
