"""The two phases of a merge: comparing the source with the stored rows, and applying changes."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.dates import OPEN_END_TS, timestamp_literal
from tillhouse.functions.logic import all_not_null
from tillhouse.operators.delivery import MergeSource
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.operators.matching import (
    CANDIDATES,
    concat_ids,
    has_tracked_changes,
    match_columns,
    candidate_columns,
    with_match_key,
)
from tillhouse.scratch import materialize_partitions
from tillhouse.specs import Target

UPDATED = "_updated"
CLOSED = "_closed"


class MergeComparison(NamedTuple):
    """The result of comparing a merge source with the stored rows.

    Attributes:
        new_rows: Source rows that match no stored row, including duplicates and rows with null ids.
        offers: Candidates for the matched keys; for a fact table, only keys that may change a row.
        changed_partitions: The partitions containing keys that may change a row.
        is_ambiguous: Whether multiple source rows would update the same stored row.
    """

    new_rows: DataFrame
    offers: DataFrame
    changed_partitions: frozenset[str] = frozenset()
    is_ambiguous: bool = False


def compare(
    delivery: MergeSource,
    stored: DataFrame,
    target: Target,
    partition: Column,
    crowded: bool = True,
) -> MergeComparison:
    """Classify every source key in a single join, before anything is written to the target.

    All stored rows of a key must be in the same `partition`. Set `crowded` if the stored rows may
    have hot keys: each key is then aggregated to its min and max rows to avoid skew. Otherwise a
    fact table is joined row by row, which shuffles much narrower rows.
    """
    keys = list(match_columns(target))
    row_by_row = target.is_fact and not crowded
    join_stored = _join_stored_rows if row_by_row else _join_stored_min_max
    min_max = F.col("_lowest"), F.col("_highest")
    change_count = F.greatest(
        *(F.array_size(_changed_candidates(row, target)) for row in min_max)
    )
    # Rows between the min and max are not compared, so any candidate may change one of them.
    has_uncompared_rows = (F.col("_stored") > 2) & (min_max[0] != min_max[1])
    max_changes = F.when(has_uncompared_rows, F.array_size(CANDIDATES)).otherwise(
        F.col("_changes")
    )
    is_new = F.isnull("_stored")
    # Most fact keys have a single unchanged row. Codegen filters these out within the join, so only
    # the rest reach the higher-order functions and the observation, which run in interpreted mode.
    is_unchanged = (
        F.col("_stored").eqNullSafe(1)
        & F.col("_is_single")
        & ~has_tracked_changes(F.col("_first"), min_max[0], target).eqNullSafe(True)
    )

    observation = Observation()
    classified = (
        join_stored(delivery.offers, stored, target, partition)
        .filter(~is_unchanged | F.lit(not target.is_fact))
        .withColumn("_changes", F.when(~is_new, change_count))
        .withColumn("_most_changes", max_changes)
        .observe(
            observation,
            F.max("_changes").alias("certain"),
            F.max("_most_changes").alias("possible"),
            F.collect_set(
                F.when(F.col("_most_changes") > 0, F.col("_partition"))
            ).alias("changed"),
        )
        .filter(is_new | (F.col("_most_changes") > 0) | F.lit(not target.is_fact))
        .select(*keys, CANDIDATES, is_new.cast("int").alias("is_new"))
    )
    matched, unmatched = materialize_partitions(classified, "is_new", 2)
    if row_by_row and not target.rules.screen:
        matched = matched.dropDuplicates(keys)
    metrics = observation.get
    is_ambiguous = (metrics["certain"] or 0) > 1 or (
        (metrics["possible"] or 0) > 1 and _has_ambiguous_match(stored, matched, target)
    )
    new_rows = _get_source_rows(unmatched, delivery, target)
    return MergeComparison(
        new_rows, matched, frozenset(metrics["changed"]), is_ambiguous
    )


def apply_updates_and_closures(
    stored: DataFrame,
    offers: DataFrame,
    target: Target,
    as_of: datetime,
    closable: Column,
) -> DataFrame:
    """Return all stored rows with updates and closures applied, plus a flag column for each.

    A row is `UPDATED` if a candidate changes it; the caller must ensure that at most one does. A
    `closable` dimension row is `CLOSED` if its key is missing from `offers`.
    """
    flagged = (
        lookup_join(with_match_key(stored, target), offers, match_columns(target))
        .withColumn(
            "_change", F.get(_changed_candidates(_stored_row_struct(target), target), 0)
        )
        .withColumns(
            {
                UPDATED: F.isnotnull("_change"),
                CLOSED: F.isnull(CANDIDATES) & _should_close(closable, target),
            }
        )
    )

    update_values = {name: F.col(f"_change.{name}") for name in target.updated}
    update_values.update(open_audit_values(target, as_of))
    if target.rules.reopen == "never":
        update_values.pop("rec_close_flg", None)
    columns = {name: F.col(name) for name in stored.columns}
    for flag, values in (
        (UPDATED, update_values),
        (CLOSED, _close_audit_values(target, as_of)),
    ):
        is_flagged = F.col(flag)
        for name, value in values.items():
            columns[name] = (
                F.when(is_flagged, value).otherwise(columns[name]).alias(name)
            )
    return flagged.select(*columns.values(), UPDATED, CLOSED)


def to_key_only_candidates(offers: DataFrame) -> DataFrame:
    """Empty the candidate arrays, so that rows with these keys are neither updated nor closed."""
    return offers.withColumn(
        CANDIDATES, F.array().cast(offers.schema[CANDIDATES].dataType)
    )


def open_audit_values(target: Target, as_of: datetime) -> dict[str, Column]:
    """Return the audit columns for a row inserted or updated at `as_of`. Fact tables have none."""
    if target.is_fact:
        return {}
    return {
        "rec_start_ts": timestamp_literal(as_of),
        "rec_end_ts": timestamp_literal(OPEN_END_TS),
        "rec_close_flg": F.lit(target.close_flags.open),
    }


def is_closed(target: Target) -> Column:
    """Check whether a stored row is closed. Always false for a fact table."""
    return (
        F.lit(False)
        if target.is_fact
        else F.col("rec_close_flg") == target.close_flags.closed
    )


def _join_stored_min_max(
    offers: DataFrame, stored: DataFrame, target: Target, partition: Column
) -> DataFrame:
    """Left join each key's candidates to its min and max stored rows."""
    keys = list(match_columns(target))
    stored_summary = (
        with_match_key(stored, target)
        .groupBy(keys)
        .agg(
            F.min(_stored_row_struct(target)).alias("_lowest"),
            F.max(_stored_row_struct(target)).alias("_highest"),
            F.count("*").alias("_stored"),
            F.min(partition).cast("string").alias("_partition"),
        )
    )
    helper_columns = {
        "_first": F.get(CANDIDATES, 0),
        "_is_single": F.array_size(CANDIDATES) == 1,
    }
    return offers.join(stored_summary, keys, "left").withColumns(helper_columns)


def _join_stored_rows(
    offers: DataFrame, stored: DataFrame, target: Target, partition: Column
) -> DataFrame:
    """Join like `_join_stored_min_max`, but per stored row, using that row as both min and max.

    Only flat columns are shuffled. Structs, single-candidate arrays and the concatenated key would
    widen every row, so they are built after the join.
    """
    id_columns = target.match_on
    array_type = offers.schema[CANDIDATES].dataType
    fields = array_type.elementType.names
    flat_source = offers.select(
        *(name for name in id_columns if name not in fields),
        *(F.get(CANDIDATES, 0)[name].alias(name) for name in fields),
        F.when(F.array_size(CANDIDATES) != 1, F.col(CANDIDATES)).alias("_listed"),
    )
    stored_aliases = {name: f"_their_{name}" for name in (*id_columns, *target.tracked)}
    flat_stored = stored.filter(all_not_null(*id_columns)).select(
        *(F.col(name).alias(alias) for name, alias in stored_aliases.items()),
        partition.alias("_partition"),
    )
    if target.concatenate_ids:
        # Concatenated ids share long prefixes and sort slowly, so their hash is the first join key.
        source_key = concat_ids(*id_columns)
        stored_key = concat_ids(*(stored_aliases[name] for name in id_columns))
        condition = [
            F.xxhash64(source_key) == F.xxhash64(stored_key),
            source_key == stored_key,
        ]
    else:
        condition = [F.col(name) == F.col(stored_aliases[name]) for name in id_columns]
    tracked_values = (
        F.col(stored_aliases[name]).alias(name) for name in target.tracked
    )
    stored_row = F.struct(*tracked_values, is_closed(target).alias("_is_closed"))
    return with_match_key(
        flat_source.join(flat_stored, condition, "left"), target
    ).withColumns(
        {
            CANDIDATES: F.coalesce("_listed", F.array(F.struct(*fields))),
            "_first": F.struct(*fields),
            "_is_single": F.isnull("_listed"),
            "_lowest": stored_row,
            "_highest": stored_row,
            "_stored": F.when(F.isnotnull(stored_aliases[id_columns[0]]), 1),
            "_partition": F.col("_partition").cast("string"),
        }
    )


def _stored_row_struct(target: Target) -> Column:
    """Build a struct of the stored values used for change detection."""
    return F.struct(*target.tracked, is_closed(target).alias("_is_closed"))


def _changed_candidates(stored_row: Column, target: Target) -> Column:
    """Return the candidates that would change `stored_row`, a `_stored_row_struct`."""
    should_reopen = (
        stored_row["_is_closed"] if target.rules.reopen == "always" else F.lit(False)
    )
    return F.filter(
        CANDIDATES,
        lambda candidate: has_tracked_changes(candidate, stored_row, target)
        | should_reopen,
    )


def _has_ambiguous_match(stored: DataFrame, offers: DataFrame, target: Target) -> bool:
    duplicate_keys = offers.filter(F.array_size(CANDIDATES) > 1)
    matched = lookup_join(
        with_match_key(stored, target), duplicate_keys, match_columns(target), "inner"
    )
    return not matched.filter(
        F.array_size(_changed_candidates(_stored_row_struct(target), target)) > 1
    ).isEmpty()


def _get_source_rows(
    offers: DataFrame, delivery: MergeSource, target: Target
) -> DataFrame:
    """Return all source rows for the keys in `offers`, plus the rows with a null key."""
    keys = match_columns(target)
    source = with_match_key(delivery.irregular, target)
    uncollected = []
    if delivery.census.accepted_null_id_rows:
        uncollected.append(source.filter(~all_not_null(*target.match_on)))
    if delivery.crowded is not None:
        hot_keys = lookup_join(
            delivery.crowded, offers.drop(CANDIDATES), keys, "left_semi"
        )
        uncollected.append(lookup_join(source, hot_keys, keys, "left_semi"))
        offers = lookup_join(offers, delivery.crowded, keys, "left_anti")
    values = {
        name: F.col("_offer")[name] for name in candidate_columns(delivery.rows, target)
    }
    exploded = offers.select(*keys, F.explode(CANDIDATES).alias("_offer")).withColumns(
        values
    )
    return union_by_name(
        rows.select(delivery.rows.columns) for rows in (exploded, *uncollected)
    )


def _close_audit_values(target: Target, as_of: datetime) -> dict[str, Column]:
    if target.is_fact:
        return {}
    return {
        "rec_end_ts": timestamp_literal(as_of),
        "rec_close_flg": F.lit(target.close_flags.closed),
    }


def _should_close(closable: Column, target: Target) -> Column:
    if target.is_fact:
        return F.lit(False)
    return closable if target.rules.restamp_closed else closable & ~is_closed(target)
