"""Migrate a classic fact table to the corrected rules, keeping history no longer in the source."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.operators.calendar import parse_snapshot_metadata
from tillhouse.operators.conform import conform_snapshot
from tillhouse.operators.grouping import split_duplicate_candidates
from tillhouse.plans.loading.attempt import LoadAttempt
from tillhouse.plans.loading.load import load_snapshot
from tillhouse.plans.loading.refresh import refresh
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import layout
from tillhouse.targets import SALES, SYNCED_LOCATION, SYNCED_SALES
from tillhouse.views import ID

LOAD_NAME = "migrate_sales"


def convert_sales_fact(warehouse: Warehouse) -> bool:
    """Initialize the corrected sales fact from the classic one, which is left unchanged.

    The classic rows are loaded atomically as a single snapshot under the corrected rules. Exact
    duplicates are removed, lines with null ids or conflicting versions go to
    `quarantine/migrate_sales`, and surrogate keys are reassigned. Later loads resume after the
    classic fact's last snapshot.

    Returns False and does nothing if the classic fact has no loads or the corrected one has any.
    """
    loaded_times = parse_snapshot_metadata(warehouse.target(SALES).note)
    if not loaded_times or parse_snapshot_metadata(warehouse.target(SYNCED_SALES).note):
        return False
    classic_df = warehouse.read(SALES)
    view = SALES.view
    attributes = F.struct(*view.attributes)
    duplicate_candidates_df, unique_df = split_duplicate_candidates(
        classic_df.filter(all_not_null(*view.key)), view.key
    )
    get_old_key_map(warehouse).replace(
        duplicate_candidates_df.groupBy(*view.key)
        .agg(
            F.when(F.min(attributes) == F.max(attributes), F.min("txn_key")).alias(
                "old_txn_key"
            )
        )
        .filter(F.isnotnull("old_txn_key"))
        .union(unique_df.select(*view.key, "txn_key"))
    )
    conformed_df = conform_snapshot(classic_df.select(view.columns), view)
    with LoadAttempt(warehouse, [SYNCED_SALES]) as attempt:
        run_load = partial(load_snapshot, name=LOAD_NAME, includes=loaded_times)
        run_load(
            warehouse, SYNCED_SALES, conformed_df, max(loaded_times), attempt.number
        )
    return True


def get_old_key_map(warehouse: Warehouse) -> Table:
    """Return the map from each migrated line to its smallest old `txn_key`, for existing reports."""
    return warehouse.table(
        f"keys/{LOAD_NAME}", layout(txn_id=ID, item_id=ID, old_txn_key=ID)
    )


def migrate_sales_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Migrate the classic sales fact to the corrected rules, then load the latest snapshot into it.

    The classic fact is first refreshed up to the second-latest snapshot. A rerun skips the
    conversion and loads only new snapshots. Returns the corrected fact, with each line's
    `old_txn_key`.
    """
    source = SnapshotFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_refresh = partial(refresh, source, warehouse, land=False)
    earlier_times = source.snapshot_times(SALES.view)[:-1]
    if earlier_times and not parse_snapshot_metadata(
        warehouse.target(SYNCED_SALES).note
    ):
        run_refresh(earlier_times[-1], targets=[SALES, SYNCED_LOCATION])
    convert_sales_fact(warehouse)
    run_refresh(targets=[SYNCED_LOCATION, SYNCED_SALES])

    fact_df = warehouse.read(SYNCED_SALES)
    joined_df = fact_df.join(
        get_old_key_map(warehouse).read(), list(SALES.view.key), "left"
    )
    return joined_df.select(*fact_df.columns, "old_txn_key")
