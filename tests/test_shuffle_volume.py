"""Tests that jobs avoid unnecessary shuffles of large tables and shuffle only required columns."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, get_physical_plan
from tests.made_up import RUN_TIMES, SCHEMAS, make_sale, write_source
from tillhouse import plans, targets, views
from tillhouse.errors import FailedLoadsError
from tillhouse.operators import grouping, joins
from tillhouse.operators.matching import HOT_KEY_THRESHOLD
from tillhouse.plans.current import get_current_lines
from tillhouse.plans.loading.extract import extract_snapshot
from tillhouse.plans.loading.migration import convert_sales_fact, get_old_key_map
from tillhouse.plans.loading.refresh import refresh
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.streaming import HourlySales, RegionSales, SalesUpsert

SALES_VIEW = views.SALES.name
SOURCE_FILE = f"{SALES_VIEW}.parquet"
CORRECTED_SALES = [
    make_sale(1, 1),
    make_sale(2, 1),
    make_sale(1, 1, RUN_TIMES[1], sales_amount=7.5),
    make_sale(2, 1, RUN_TIMES[1]),
]


@pytest.fixture
def shuffles_of(configure, monkeypatch):
    """Return a function that lists the schema of each full-table shuffle, given part of the table's path."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffles = []
    original_write = DataFrameWriter.parquet

    def trace_full_scans(node):
        name, children = node.nodeName(), node.children()
        paths = [
            path
            for i in range(children.size())
            for path in trace_full_scans(children.apply(i))
        ]
        if name.startswith("Scan parquet"):
            return [node.relation().location().rootPaths().head().toString()]
        if name == "Exchange":
            shuffles.append((" ".join(paths), node.schema().catalogString()))
        is_filter = (
            name == "BroadcastHashJoin" and node.joinType().toString() == "LeftSemi"
        )
        is_filter |= (
            name == "Filter" and "isnull(loc_key" in node.condition().toString()
        )
        return [] if is_filter or name.endswith("Exchange") else paths

    def record_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan()
        trace_full_scans(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return lambda table: [schema for paths, schema in shuffles if table in paths]


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a function that writes a source with the given sales rows and all other tables empty."""
    empty_tables = dict.fromkeys(SCHEMAS, [])
    return lambda rows: write_source(
        tmp_path_factory.mktemp("source"), **{**empty_tables, SALES_VIEW: rows}
    )


@pytest.fixture
def source_of(spark, folder_of):
    return lambda rows: SnapshotFolder(spark, folder_of(rows))


def test_saturated_bloom_filter_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 4)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 7) AS key", "id")
    keys_df = spark.range(50).selectExpr("int(nullif(id, 7)) AS key")
    candidates, non_candidates = (
        split_df.collect()
        for split_df in joins.split_by_candidate_keys(df, keys_df, ["key"])
    )
    assert_rows_equal(df, candidates + non_candidates)
    candidate_keys = {row.key for row in candidates}
    assert candidate_keys > {None, *range(50)} - {7}
    assert non_candidates and candidate_keys.isdisjoint(
        row.key for row in non_candidates
    )


def test_hot_key_is_pre_aggregated_before_shuffle(spark):
    skewed_df = spark.range(101_000, numPartitions=4).selectExpr(
        "greatest(id - 99999, 0) AS key"
    )
    counts_df = grouping.aggregate_by_key(
        skewed_df, ["key"], lambda df: df.groupBy("key").count()
    )
    assert "Union" in get_physical_plan(counts_df)
    assert_rows_equal(counts_df, [(0, 100_000), *((key, 1) for key in range(1, 1001))])


@pytest.mark.parametrize("all_hot", [False, True])
def test_region_batch_shuffles_ledger_once(
    spark, warehouse, source_of, shuffles_of, monkeypatch, all_hot
):
    if all_hot:
        monkeypatch.setattr(grouping, "SAMPLED", 1.0)
        monkeypatch.setattr(grouping, "HOT_ROWS", 1)
    job = RegionSales(warehouse, spark.sql("SELECT 1L AS loc_id, 10L AS region_id"))
    job.fold(source_of([*CORRECTED_SALES[:2], make_sale(3, 1)]).table(SALES_VIEW), 0)
    job.fold(
        source_of(
            [*CORRECTED_SALES, make_sale(1, 1, RUN_TIMES[1], sales_amount=1.0)]
        ).table(SALES_VIEW),
        1,
    )
    assert_rows_equal(job.result(), [(10, date(2025, 3, 1), 4, 28.5)])
    assert (
        sum("sales_cost" in schema for schema in shuffles_of("region_sales_ledger"))
        == 1
    )


def test_merge_from_staging_shuffles_fact_table_once(spark, folder_of, shuffles_of):
    fact_df = plans.load_from_staging(spark, folder_of(CORRECTED_SALES))
    assert_rows_equal(fact_df.select("txn_id", "sales_amount"), [(1, 7.5), (2, 10.0)])
    second_load_schema, rerun_schema = shuffles_of("star/sales")
    assert "txn_key" not in second_load_schema + rerun_schema


def test_duplicate_detection_shuffles_only_keys(warehouse, source_of, shuffles_of):
    source = source_of([make_sale(1, 1), make_sale(1, 1), make_sale(2, 1)])
    (outcome,) = refresh(source, warehouse, targets=[targets.SALES])
    assert outcome.inserted_rows == 3
    assert (
        shuffles_of("staging/")[0]
        == "struct<match_key:string,reason:string,count:bigint>"
    )


def test_landed_timestamps_omit_zero_fractional_seconds(warehouse, source_of):
    txn_times = [datetime(2025, 3, 9, 2, 10), datetime(2025, 3, 9, 2, 10, 0, 250), None]
    source = source_of([make_sale(1, 1, txn_dt=ts) for ts in txn_times])
    staged_df = extract_snapshot(warehouse, views.SALES, source.snapshot(views.SALES))
    assert_rows_equal(staged_df.select("txn_dt"), zip(txn_times))
    (csv_path,) = Path(warehouse.root.path).glob(f"landing/{SALES_VIEW}/*.csv")
    assert "2025-03-09 02:10:00,2025-03-01 00:00:00," in csv_path.read_text()


def test_fact_conversion_groups_only_duplicate_lines(warehouse, source_of, shuffles_of):
    lines = [
        make_sale(1, 1),
        make_sale(1, 1),
        make_sale(2, 1),
        make_sale(3, 1),
        make_sale(3, 1, sales_amount=1.0),
    ]
    refresh(source_of(lines), warehouse, targets=[targets.SALES], land=False)
    assert convert_sales_fact(warehouse)
    assert_rows_equal(get_old_key_map(warehouse).read(), [(1, 1, 4), (2, 1, 6)])
    assert set(shuffles_of("star/sales")) == {
        "struct<txn_id:bigint,item_id:bigint,count:bigint>"
    }


def test_interrupted_merge_and_retry_each_shuffle_fact_table_once(
    spark, folder_of, shuffles_of
):
    audit_df = plans.resume_refresh(spark, folder_of(CORRECTED_SALES))
    assert_rows_equal(audit_df.select("attempt", "target_rows"), [(1, 2), (2, 2)])
    assert len(shuffles_of("star/sales")) == 2


def test_rows_are_quarantined_without_shuffling_snapshot(
    warehouse, source_of, shuffles_of
):
    source = source_of([*CORRECTED_SALES, make_sale(1, 1, sales_amount=1.0)])
    refresh(source, warehouse, targets=[targets.SYNCED_SALES])
    assert warehouse.table("quarantine/sync_sales").read().count() == 2
    assert_rows_equal(
        warehouse.table("quarantine/sync_sales_overtaken").read(),
        [(1, 1, RUN_TIMES[1])],
    )
    assert not any("sales_amount" in schema for schema in shuffles_of("staging/"))


def test_upsert_batch_shuffles_target_table_once(warehouse, source_of, shuffles_of):
    job = SalesUpsert(warehouse)
    for batch_id, rows in enumerate(
        [[make_sale(None, 1)], CORRECTED_SALES[:2], CORRECTED_SALES]
    ):
        job.fold(source_of(rows).table(SALES_VIEW), batch_id)
    assert_rows_equal(
        job.result().select("txn_id", "sales_amount"), [(1, 7.5), (2, 10.0)]
    )
    assert len(shuffles_of("streams/sales")) == 1


def test_current_lines_shuffle_once_without_duplicating_columns(
    source_of, shuffles_of, tmp_path
):
    lines_df = get_current_lines(
        source_of([*CORRECTED_SALES, make_sale(1, 1, RUN_TIMES[1], sales_amount=1.0)])
    )
    lines_df.write.parquet(str(tmp_path / "lines"))
    assert_rows_equal(
        lines_df.select("txn_id", "sales_amount"), [(1, 1.0), (1, 7.5), (2, 10.0)]
    )
    assert [schema.count("sales_amount") for schema in shuffles_of(SOURCE_FILE)] == [1]


def test_target_duplicates_are_compared_ungrouped_and_counted_once(
    warehouse, source_of, shuffles_of
):
    source = source_of(
        [*CORRECTED_SALES, make_sale(1, 1), make_sale(1, 1, sales_amount=7.5)]
    )
    *_, outcome = refresh(source, warehouse, targets=[targets.SALES], land=False)
    assert (outcome.updated_rows, outcome.unchanged_rows) == (2, 2)
    assert warehouse.read(targets.SALES).count() == 4
    assert [schema.count("sales_amount") for schema in shuffles_of("star/sales")] == [1]


def test_hot_target_key_is_pre_aggregated_and_shuffled_once(
    spark, folder_of, shuffles_of
):
    fact_df = plans.load_sales(
        spark, folder_of([*CORRECTED_SALES, *[make_sale(1, 1)] * HOT_KEY_THRESHOLD])
    )
    assert_rows_equal(
        fact_df.select("sales_amount"), [(10.0,), *[(7.5,)] * (HOT_KEY_THRESHOLD + 1)]
    )
    assert ["count:" in schema for schema in shuffles_of("star/sales")] == [True]


def test_stale_keys_report_shuffles_fact_values_once(spark, folder_of, shuffles_of):
    redated_sale = make_sale(1, 1, RUN_TIMES[1], txn_dt=datetime(2025, 3, 5))
    report_df = plans.stale_sales_keys(
        spark, folder_of([make_sale(1, 1), make_sale(2, 1), redated_sale])
    )
    assert_rows_equal(report_df.select("line_count", "stale_day_key_lines"), [(2, 1)])
    assert sum("sales_amount" in schema for schema in shuffles_of("star/sales")) == 1


def test_stale_keys_report_looks_up_dimension_members_during_aggregation(
    spark, folder_of, as_if_large
):
    report_df = plans.stale_sales_keys(
        spark, folder_of([make_sale(1, 1), make_sale(2, 1, loc_id=None)])
    )
    assert get_physical_plan(report_df).count("Exchange") == 2
    assert_rows_equal(report_df, [(1, 1, 1, 1, 0), (None, 1, 1, 1, 0)])


def test_quarantine_replay_does_not_shuffle_fact_table(
    spark, folder_of, shuffles_of, tmp_path
):
    source_dir = folder_of([make_sale(1, 1), make_sale(2, 1, txn_typ="EXCHANGE")])
    report_df = plans.replay_quarantined_sales(spark, source_dir)
    report_df.write.parquet(str(tmp_path / "report"))
    assert_rows_equal(report_df.select("txn_id", "outcome"), [(2, "held")])
    assert shuffles_of("synced/sales") == []


def test_hourly_batch_shuffles_ledger_once(warehouse, source_of, shuffles_of):
    job = HourlySales(warehouse)
    for batch_id, rows in enumerate(
        [[make_sale(None, 1)], CORRECTED_SALES, [*CORRECTED_SALES, make_sale(1, 2)]]
    ):
        job.fold(source_of(rows).table(SALES_VIEW), batch_id)
    assert_rows_equal(job.result(), [(1, datetime(2025, 3, 1, 10), 3, 2)])
    assert len(shuffles_of("hourly_sales_ledger")) == 1


def test_invalid_snapshot_fails_without_grouping_fact_values(
    warehouse, source_of, shuffles_of, monkeypatch
):
    source = source_of(CORRECTED_SALES)
    refresh(source, warehouse, RUN_TIMES[0], targets=[targets.SALES], land=False)
    # Inject synthetic amounts that cannot be cast to double.
    invalid_df = source.snapshot(views.SALES).withColumn("sales_amount", F.lit("n/a"))
    monkeypatch.setattr(source, "snapshot", lambda *_: invalid_df)
    with pytest.raises(FailedLoadsError, match="sales_amount is not a double: n/a"):
        refresh(source, warehouse, targets=[targets.SALES], land=False)
    assert_rows_equal(
        warehouse.read(targets.SALES).select("sales_amount"), [(10.0,)] * 2
    )
    assert [schema.count("sales_amount") for schema in shuffles_of("star/sales")] == [1]
