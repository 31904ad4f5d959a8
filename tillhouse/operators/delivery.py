"""Prepare a snapshot for merging, optionally rejecting rows with null or conflicting ids."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.errors import EmptySnapshotError, RejectedSnapshotError
from tillhouse.functions.logic import all_not_null
from tillhouse.operators.conform import accepted, rejected
from tillhouse.operators.grouping import split_duplicate_candidates
from tillhouse.operators.joins import (
    lookup_join,
    split_by_candidate_keys,
    union_by_name,
)
from tillhouse.operators.matching import (
    HOT_KEY_THRESHOLD,
    KEY_GROUP,
    CANDIDATES,
    collect_candidates,
    key_group,
    typical_id_digits,
    match_columns,
    candidate_columns,
    row_group,
    unique_key_candidates,
    with_match_key,
)
from tillhouse.scratch import COMPACT_CODEC, materialize, materialize_partitions
from tillhouse.specs import REJECT_REASON, Target

NULL_ID_REASON = "an id is null"
CONFLICT_REASON = "rows with the same id differ"


class SnapshotStats(NamedTuple):
    """Statistics collected in one pass over a snapshot.

    Attributes:
        source_rows: Total row count, including duplicates and rejected rows.
        rejected_rows: Number of rejected rows.
        most_rows_per_key: Maximum number of accepted rows that share a match key; 0 if none do.
        null_id_rows: Number of rows with a null id.
        accepted_null_id_rows: Number of rows with a null id that are included in the merge.
        id_bounds: Minimum and maximum accepted value of each id used for matching or key generation.
    """

    source_rows: int
    rejected_rows: int
    most_rows_per_key: int
    null_id_rows: int
    accepted_null_id_rows: int
    id_bounds: Mapping[str, Sequence]


@dataclass(frozen=True)
class MergeSource:
    """The source side of a merge, built from one snapshot.

    Attributes:
        rows: Rows to insert when not matched.
        irregular: A subset of `rows` that includes every row with a null id or a duplicate key.
        offers: One row per match key in the snapshot, with its candidate update values.
        group: A grouping key always shared by matching rows, and usually by a transaction's lines.
        crowded: Hot keys whose candidate lists in `offers` omit some of their rows, if any.
        set_aside: Rejected rows, with their `reason`.
        closable: Predicate for the stored rows to close if their key is missing from `offers`.
    """

    rows: DataFrame
    irregular: DataFrame
    offers: DataFrame
    group: Column
    crowded: DataFrame | None
    set_aside: DataFrame
    closable: Column
    census: SnapshotStats


def to_target_schema(conformed_df: DataFrame, target: Target) -> DataFrame:
    """Map conformed rows to the target schema, passing through columns that are not in the view."""
    cast_exprs = [
        f"CAST({target.derived.get(name, name)} AS {data_type.simpleString()}) AS {name}"
        for name, data_type in target.fed_types.items()
    ]
    extra_columns = [
        name for name in conformed_df.columns if name not in target.view.columns
    ]
    return conformed_df.selectExpr(*cast_exprs, *extra_columns)


def prepare_delivery(rows: DataFrame, target: Target) -> MergeSource:
    """Build a snapshot's merge source. Raises `RejectedSnapshotError` if it violates the target's rules."""
    return (
        _build_validated_source(rows, target)
        if target.rules.screen
        else _build_unvalidated_source(rows, target)
    )


def screen(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key, with its row `count` and reject `reason`, if any.

    A key's rows are identical if their min equals their max. Both support partial aggregation
    before the shuffle.
    """
    values = F.struct(*(name for name in rows.columns if name not in keys))
    reject_reason = (
        F.when(~all_not_null(*keys), NULL_ID_REASON)
        .when(F.col("_conflict"), CONFLICT_REASON)
        .otherwise(F.col(REJECT_REASON))
    )
    return (
        rows.groupBy(*keys)
        .agg(
            F.min(values).alias("_lowest"),
            (F.min(values) != F.max(values)).alias("_conflict"),
            F.count("*").alias("count"),
        )
        .select(*keys, "_lowest.*", "_conflict", "count")
        .withColumn(REJECT_REASON, reject_reason)
        .drop("_conflict")
    )


def _build_unvalidated_source(rows: DataFrame, target: Target) -> MergeSource:
    keys = match_columns(target)
    keyed_df = with_match_key(rows, target)
    is_duplicate = F.col("count") > 1
    observation = Observation()
    flagged_keys_df = materialize(
        keyed_df.groupBy(*keys, REJECT_REASON)
        .count()
        .filter(is_duplicate | F.isnotnull(REJECT_REASON) | ~all_not_null(*keys))
        .observe(observation, *_stats_aggregates(target, ()))
    )
    duplicate_keys_df = accepted(flagged_keys_df).filter(is_duplicate)
    hot_keys_df = duplicate_keys_df.filter(F.col("count") > HOT_KEY_THRESHOLD).drop(
        "count"
    )
    # Rescanning the ids is much cheaper than carrying them through the shuffle.
    totals = _compute_snapshot_totals(keyed_df, target)
    stats = _build_validated_stats({**observation.get, **totals}, target)
    id_digits = totals["digits"]

    irregular_df = rows
    unique_candidate_dfs = []
    group = row_group(target, id_digits)
    if target.is_fact:
        # Fact tables are large and nearly all keys have one valid row, so those skip the aggregation.
        # The remaining rows are materialised once and reused by every step that needs only them.
        flagged_groups_df = flagged_keys_df.select(
            key_group(target, id_digits).alias(KEY_GROUP)
        )
        splits = split_by_candidate_keys(
            keyed_df.withColumn(KEY_GROUP, group), flagged_groups_df, [KEY_GROUP]
        )
        flagged_df, unique_df = (df.select(rows.columns) for df in splits)
        irregular_df = materialize(flagged_df, COMPACT_CODEC)
        unique_candidate_dfs = [
            unique_key_candidates(unique_df.drop(REJECT_REASON), target)
        ]
    candidates_df = collect_candidates(
        accepted(irregular_df), target, duplicate_keys_df, stats.most_rows_per_key
    )

    # Closing follows `id NOT IN (snapshot)` semantics: always true for an empty snapshot, and never
    # true if it contains a null. A fully rejected snapshot gives no evidence of which ids were deleted.
    if not stats.source_rows:
        closable = F.lit(True)
    elif stats.accepted_null_id_rows or stats.rejected_rows == stats.source_rows:
        closable = F.lit(False)
    else:
        closable = all_not_null(*target.match_on)
    return MergeSource(
        rows=accepted(rows),
        irregular=accepted(irregular_df),
        offers=union_by_name([candidates_df, *unique_candidate_dfs]),
        group=group,
        crowded=hot_keys_df if stats.most_rows_per_key > HOT_KEY_THRESHOLD else None,
        set_aside=rejected(irregular_df),
        closable=closable,
        census=stats,
    )


def _build_validated_source(rows: DataFrame, target: Target) -> MergeSource:
    keys = match_columns(target)
    keyed_df = with_match_key(rows, target)
    bound_columns = {
        alias: F.col(name) for alias, (_, name) in _id_bound_aggregates(target).items()
    }
    observation = Observation()
    validated_df = (
        (_validate_fact_rows if target.is_fact else screen)(keyed_df, keys)
        .withColumns(bound_columns)
        .observe(observation, *_stats_aggregates(target, bound_columns))
        .select(
            *keyed_df.columns, F.isnotnull(REJECT_REASON).cast("int").alias("withheld")
        )
    )
    valid_df, invalid_df = materialize_partitions(validated_df, "withheld", 2)
    stats = _build_validated_stats(observation.get, target)

    accepted_df = valid_df.select(rows.columns).drop(REJECT_REASON)
    single_candidate = F.array(F.struct(*candidate_columns(accepted_df, target)))
    candidates = F.when(F.isnull(REJECT_REASON), single_candidate).otherwise(F.array())
    reasons_df = invalid_df.select(*keys, REJECT_REASON)
    possible_rejects_df = (
        split_by_candidate_keys(keyed_df, invalid_df, keys)[0]
        if target.is_fact
        else keyed_df
    )
    rejected_df = lookup_join(
        possible_rejects_df.drop(REJECT_REASON),
        reasons_df,
        keys,
        "inner",
        match_nulls=True,
    )
    return MergeSource(
        rows=accepted_df,
        irregular=accepted_df.limit(0),
        offers=valid_df.union(invalid_df).select(*keys, candidates.alias(CANDIDATES)),
        group=F.col(keys[0]),
        crowded=None,
        set_aside=rejected_df.select(rows.columns),
        closable=F.lit(True),
        census=stats,
    )


def _validate_fact_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `screen`, but skip the aggregation for unique keys, which are nearly all fact keys."""
    possible_duplicates_df, unique_df = split_duplicate_candidates(rows, keys)
    reject_reason = F.when(~all_not_null(*keys), NULL_ID_REASON).otherwise(
        F.col(REJECT_REASON)
    )
    validated_unique_df = unique_df.withColumns(
        {REJECT_REASON: reject_reason, "count": F.lit(1)}
    )
    return screen(possible_duplicates_df, keys).unionByName(validated_unique_df)


def _compute_snapshot_totals(
    keyed_df: DataFrame, target: Target
) -> dict[str, int | str | None]:
    """Compute a snapshot's row count, accepted id bounds, and the id digit count used to group keys."""
    bounds = (
        agg_fn(F.when(F.isnull(REJECT_REASON), F.col(name))).alias(alias)
        for alias, (agg_fn, name) in _id_bound_aggregates(target).items()
    )
    id_digits = typical_id_digits(target) if target.concatenate_ids else F.lit(0)
    row_count = F.count("*").alias("source_rows")
    return keyed_df.agg(row_count, id_digits.alias("digits"), *bounds).first().asDict()


def _stats_aggregates(target: Target, bound_columns: Collection[str]) -> list[Column]:
    """Return the aggregate expressions that compute `SnapshotStats` from per-key row counts."""
    is_accepted = F.isnull(REJECT_REASON)
    has_ids = all_not_null(*match_columns(target))
    row_count = F.col("count")
    metrics = {
        "source_rows": F.sum(row_count),
        "rejected_rows": F.sum(F.when(~is_accepted, row_count)),
        "most_rows_per_key": F.max(F.when(is_accepted & has_ids, row_count)),
        "null_id_rows": F.sum(F.when(~has_ids, row_count)),
        "accepted_null_id_rows": F.sum(F.when(is_accepted & ~has_ids, row_count)),
    }
    for alias, (agg_fn, _) in _id_bound_aggregates(target).items():
        if alias in bound_columns:
            metrics[alias] = agg_fn(F.when(is_accepted, F.col(alias)))
    return [metric.alias(name) for name, metric in metrics.items()]


def _build_validated_stats(
    metrics: Mapping[str, int | None], target: Target
) -> SnapshotStats:
    counts = {name: metrics[name] or 0 for name in SnapshotStats._fields[:-1]}
    bounds = {
        name: (metrics[f"min_{name}"], metrics[f"max_{name}"]) for name in _ids(target)
    }
    stats = SnapshotStats(**counts, id_bounds=bounds)
    if target.rules.reject_empty and not stats.source_rows:
        raise EmptySnapshotError(f"{target.view.name} is empty")
    if target.rules.reject_null_ids and stats.null_id_rows:
        raise RejectedSnapshotError(
            f"{target.view.name} has {stats.null_id_rows} null ids"
        )
    return stats


def _ids(target: Target) -> list[str]:
    ranked_ids = (key.ids[0] for key in target.ranked_keys)
    mapped_keys = target.mapped_keys
    return sorted(
        {match_columns(target)[0], *ranked_ids, *(key.id for key in mapped_keys)}
    )


def _id_bound_aggregates(
    target: Target,
) -> dict[str, tuple[Callable[..., Column], str]]:
    """Map each `min_<id>` and `max_<id>` alias to its aggregate function and id column."""
    agg_fns = {"min": F.min, "max": F.max}
    return {
        f"{prefix}_{name}": (agg_fns[prefix], name)
        for name in _ids(target)
        for prefix in agg_fns
    }
