"""Load a single target from its staging table, independently of the extract job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import targets
from tillhouse.operators.calendar import parse_snapshot_metadata
from tillhouse.plans.loading.attempt import LoadAttempt
from tillhouse.plans.loading.extract import extract_snapshot, read_staged
from tillhouse.plans.loading.load import load_snapshot
from tillhouse.plans.loading.outcomes import LoadOutcome
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import Target


def load_staged(warehouse: Warehouse, target: Target | str) -> LoadOutcome:
    """Merge a view's staging table into a single target, such as `"load_sales"`.

    Does not read the source or the landed files, and does not modify staging or other targets.
    Always runs a full merge as of the extract's timestamp, even if that snapshot has already been
    loaded. The outcome reports whether the merge was rejected as ambiguous.

    Raises:
        MissingTableError: If the view has never been staged.
        FailedLoadsError: If staging has invalid columns or values, or is older than the target.
    """
    target = targets.BY_NAME[target] if isinstance(target, str) else target
    staged = read_staged(warehouse, target.view)
    with (
        LoadAttempt(warehouse, [target]) as attempt,
        attempt.delivering([target], staged.time, staged.accepted.count),
    ):
        return load_snapshot(
            warehouse, target, staged.conformed(), staged.time, attempt.number
        )


def load_from_staging(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_name: str = "load_sales",
) -> DataFrame:
    """Extract and load each pending snapshot into one target, then rerun only the last load.

    The rerun demonstrates that loads are not idempotent under the classic rules: rows with a null
    id are inserted again, and a row with two source versions switches to the other version.
    Snapshots that are already loaded are not extracted again. Returns the target table.
    """
    source = SnapshotFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    target = targets.BY_NAME[load_name]
    loaded_times = parse_snapshot_metadata(warehouse.target(target).note)
    pending_times = [
        ts for ts in source.snapshot_times(target.view) if ts not in loaded_times
    ]
    for snapshot_ts in pending_times:
        extract_snapshot(
            warehouse,
            target.view,
            source.snapshot(target.view, snapshot_ts),
            snapshot_ts,
        )
        load_staged(warehouse, target)
    if pending_times:
        load_staged(warehouse, target)
    return warehouse.read(target)
