"""Correct quarantined rows and merge them into their fact table without rereading the source."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.calendar import in_snapshots, parse_snapshot_metadata
from tillhouse.operators.conform import (
    accepted,
    conform_snapshot,
    conform_history,
    rejected,
)
from tillhouse.operators.delivery import screen, to_target_schema
from tillhouse.operators.joins import (
    lookup_join,
    split_by_candidate_keys,
    union_by_name,
)
from tillhouse.plans.loading.attempt import LoadAttempt
from tillhouse.plans.loading.load import load_snapshot
from tillhouse.plans.loading.quarantine import Quarantine
from tillhouse.plans.loading.refresh import load_history
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import REJECT_REASON, SNAPSHOT_TS, Target
from tillhouse.targets import SYNCED_LOCATION, SYNCED_SALES

HELD = "held"
SUPERSEDED = "superseded"


def replay_quarantine(
    warehouse: Warehouse, fact: Target, corrections: Mapping[str, Column]
) -> None:
    """Apply column corrections to a fact's quarantined rows and revalidate them per snapshot.

    The fact must have row validation (`rules.screen`) enabled. Rows that still fail are `held`:
    they stay in quarantine with their original values and a new reject reason. The rest are
    recorded in the `settled` table. They are `superseded` if a later snapshot has a valid row with
    the same merge key, and otherwise `updated` or `inserted` in a single upsert. The quarantine is
    updated last, so an interrupted replay can be retried and rerunning a completed one is a no-op.
    """
    merge_keys, view = list(fact.match_on), fact.view
    if not (fact.is_fact and fact.rules.screen):
        raise ValueError(f"{fact.load_name} is not a fact under screening rules")
    if not corrections.keys() <= set(view.attributes):
        raise ValueError(
            f"only these columns can be corrected: {', '.join(view.attributes)}"
        )
    quarantine = Quarantine(warehouse, fact)
    loaded_times = parse_snapshot_metadata(warehouse.target(fact).note)
    # Skip any part left by an interrupted load; retrying that load will replace it.
    labels = {HELD, *map(datetime.isoformat, loaded_times)}
    parts = {
        label: part for label, part in quarantine.rows.parts.items() if label in labels
    }
    if not parts:
        return

    quarantined_df = quarantine.rows.read(parts)
    settled_table = quarantine.settled
    entry_keys = [SNAPSHOT_TS, *merge_keys]
    corrected_df = quarantined_df.select(*view.columns, SNAPSHOT_TS).withColumns(
        dict(corrections)
    )
    validated_df = materialize(
        screen(to_target_schema(conform_history(corrected_df, view), fact), entry_keys)
    )
    accepted_versions_df = union_by_name(
        [
            quarantine.overtaken.read().filter(in_snapshots(loaded_times)),
            settled_table.read(),
        ]
    )
    resolved_df = materialize(
        _with_replay_outcome(
            accepted(validated_df),
            accepted_versions_df,
            warehouse.read(fact),
            merge_keys,
        )
    )

    upserts_df = resolved_df.filter(F.col("outcome") != SUPERSEDED).select(view.columns)
    if not upserts_df.isEmpty():
        with LoadAttempt(warehouse, [fact]) as attempt:
            conformed_df = conform_snapshot(upserts_df, view)
            load_name = f"{fact.load_name}_replay"
            load_snapshot(
                warehouse,
                fact,
                conformed_df,
                max(loaded_times),
                attempt.number,
                name=load_name,
            )

    settled_table.append(
        resolved_df.join(settled_table.read(), entry_keys, "left_anti").select(
            settled_table.schema.names
        )
    )
    reasons_df = rejected(validated_df).select(*entry_keys, REJECT_REASON)
    held_df = lookup_join(
        quarantined_df.drop(REJECT_REASON),
        reasons_df,
        entry_keys,
        "inner",
        match_nulls=True,
    )
    quarantine.rows.swap(
        parts, quarantine.rows.write(held_df.select(quarantined_df.columns), HELD)
    )


def replay_quarantined_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    corrections: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Load the synced sales fact, then correct its quarantined rows and merge those now valid.

    By default, the type `REFUND`, which is one character too long, is replaced with `RETN`. Returns
    every snapshot and line ever quarantined, with its outcome and current values in the fact table.
    """
    warehouse = load_history(
        spark, source_dir, warehouse_dir, SYNCED_LOCATION, SYNCED_SALES
    )
    if corrections is None:
        txn_type = F.col("txn_typ")
        corrections = {
            "txn_typ": F.when(txn_type == "REFUND", "RETN").otherwise(txn_type)
        }
    replay_quarantine(warehouse, SYNCED_SALES, corrections)

    merge_keys = SYNCED_SALES.match_on
    quarantine = Quarantine(warehouse, SYNCED_SALES)
    held_df = (
        quarantine.rows.read()
        .select(SNAPSHOT_TS, *merge_keys, F.lit(HELD).alias("outcome"))
        .distinct()
    )
    entries_df = materialize(union_by_name([held_df, quarantine.settled.read()]))
    output_columns = (
        "txn_key",
        "txn_line_item_key",
        "loc_key",
        "txn_typ",
        "sales_amount",
    )
    fact_df = warehouse.read(SYNCED_SALES).select(*merge_keys, *output_columns)
    return lookup_join(
        entries_df,
        _get_matching_stored_rows(entries_df, fact_df, list(merge_keys)),
        merge_keys,
    )


def _with_replay_outcome(
    valid_df: DataFrame,
    accepted_versions_df: DataFrame,
    stored_df: DataFrame,
    merge_keys: list[str],
) -> DataFrame:
    versions_df = union_by_name(
        df.select(*merge_keys, SNAPSHOT_TS) for df in (valid_df, accepted_versions_df)
    )
    latest_df = versions_df.groupBy(merge_keys).agg(F.max(SNAPSHOT_TS).alias("_newest"))
    existing_keys_df = _get_matching_stored_rows(
        valid_df, stored_df, merge_keys
    ).select(*merge_keys, F.lit(True).alias("_is_stored"))
    outcome = (
        F.when(F.col(SNAPSHOT_TS) < F.col("_newest"), SUPERSEDED)
        .when(F.col("_is_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        valid_df.join(latest_df, merge_keys)
        .join(existing_keys_df, merge_keys, "left")
        .withColumn("outcome", outcome)
    )


def _get_matching_stored_rows(
    small_df: DataFrame, stored_df: DataFrame, merge_keys: list[str]
) -> DataFrame:
    """Return stored rows whose keys are in `small_df`, without shuffling the whole fact table."""
    candidates_df, _ = split_by_candidate_keys(stored_df, small_df, merge_keys)
    return candidates_df.join(small_df.select(merge_keys), merge_keys, "left_semi")
