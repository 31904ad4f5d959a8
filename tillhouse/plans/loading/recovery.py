"""Fault injection to verify that a refresh recovers from a crash on its actual storage backend."""

from __future__ import annotations

from contextlib import suppress
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.loading.audit import LoadAudit
from tillhouse.plans.loading.load import PrePublishHook
from tillhouse.plans.loading.outcomes import LoadOutcome
from tillhouse.plans.loading.refresh import refresh
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import SNAPSHOT_TS
from tillhouse.targets import LOCATION, SALES


class DrillStop(Exception):
    """Raised to abort a refresh after a load's files are written but before they are published."""


def crash_during_load(load_number: int) -> PrePublishHook:
    """Return a pre-publish hook that raises `DrillStop` on load `load_number` (1-based)."""
    load_counter = count(1)

    def crash_hook(outcome: LoadOutcome) -> None:
        if next(load_counter) == load_number:
            raise DrillStop(
                f"stopped during {outcome.load_name} at {outcome.snapshot_ts}"
            )

    return crash_hook


def resume_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    crash_at_load: int = 4,
) -> DataFrame:
    """Simulate a mid-load crash while refreshing locations and sales, then resume the refresh.

    Loads run sequentially. The first attempt crashes during load `crash_at_load`, or the last load
    if there are fewer. The second resumes using only the state persisted in the warehouse. Returns
    each completed load with the attempt that completed it and the resulting target row count.
    """
    source = SnapshotFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    targets = (LOCATION, SALES)
    load_count = sum(len(source.snapshot_times(target.view)) for target in targets)

    run_refresh = partial(
        refresh, source, warehouse, targets=targets, land=False, workers=1
    )
    with suppress(DrillStop):
        run_refresh(guard=crash_during_load(min(crash_at_load, load_count)))
    run_refresh()
    completed_df = LoadAudit(warehouse).applied(targets)
    return completed_df.select("load_name", SNAPSHOT_TS, "attempt", "target_rows")
