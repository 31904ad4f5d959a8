"""Match keys, candidate source rows and change detection for merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import any_of, all_not_null
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.specs import Target

MATCH_KEY = "match_key"
CANDIDATES = "_offers"
KEY_GROUP = "_group"

# A key with more source rows than this is a hot key: its rows are never all collected in one array.
HOT_KEY_THRESHOLD = 64


def concat_ids(*id_columns: str) -> Column:
    """Concatenate the ids as strings, or return null if any is. (12, 345) and (123, 45) collide."""
    return F.concat(*(F.col(name).cast("string") for name in id_columns))


def match_columns(target: Target) -> tuple[str, ...]:
    """Return the join key columns to use after `with_match_key` has been applied."""
    return (MATCH_KEY,) if target.concatenate_ids else target.match_on


def with_match_key(rows: DataFrame, target: Target) -> DataFrame:
    if not target.concatenate_ids:
        return rows
    return rows.withColumn(MATCH_KEY, concat_ids(*target.match_on))


def id_bucket(name: str) -> Column:
    """Bucket an id column into ranges of 1,024 consecutive ids."""
    return F.shiftright(name, 10)


def match_bucket(target: Target) -> Column:
    """Return a coarse bucket that matching rows always share and nearby ids usually share."""
    if target.concatenate_ids:
        return F.left(concat_ids(*target.match_on), F.lit(8))
    return id_bucket(target.match_on[0])


def typical_id_digits(target: Target) -> Column:
    """Return an aggregate for the first id's average digit count, capped to fit in a long."""
    digits = F.round(F.avg(F.floor(F.log10(target.match_on[0])) + 1))
    return F.least(F.coalesce(digits, F.lit(1)), F.lit(18)).cast("int")


def key_group(target: Target, digits: int) -> Column:
    """Return the first id, or the first `digits` of a concatenated key. Matching rows share it."""
    if target.concatenate_ids:
        return F.left(MATCH_KEY, F.lit(digits)).try_cast("long")
    return F.col(target.match_on[0])


def row_group(target: Target, digits: int) -> Column:
    """Compute `key_group` without building a string when the first id has `digits` digits.

    Unlike `key_group`, this also requires the id columns.
    """
    if not target.concatenate_ids:
        return key_group(target, digits)
    first_id = F.col(target.match_on[0])
    has_typical_length = first_id.between(
        10 ** (digits - 1), 10**digits - 1
    ) & all_not_null(*target.match_on)
    return F.when(has_typical_length, first_id).otherwise(key_group(target, digits))


def has_tracked_changes(
    candidate: Column, stored_row: Column, target: Target
) -> Column:
    """Check whether a candidate struct differs from a stored row struct in any tracked column."""
    if target.rules.null_safe:
        return any_of(
            ~F.equal_null(candidate[name], stored_row[name]) for name in target.tracked
        )
    return any_of(candidate[name] != stored_row[name] for name in target.tracked)


def candidate_columns(source: DataFrame, target: Target) -> list[str]:
    """Return the candidate struct's fields, which rebuild a source row along with the match key."""
    keys = match_columns(target)
    return [name for name in source.columns if name not in keys] or list(keys)


def collect_candidates(
    source: DataFrame, target: Target, duplicate_keys: DataFrame, max_rows_per_key: int
) -> DataFrame:
    """Return one row per match key, with a bounded array of its candidate source rows.

    Each stored row then joins to at most one row, whereas joining the source directly would be
    many-to-many on duplicate keys. An array has at most `HOT_KEY_THRESHOLD` entries, or about four
    per tracked column for a hot key. The merge result is exact in both cases.

    Args:
        duplicate_keys: The match keys that have multiple source rows, with their `count`.
        max_rows_per_key: The largest of those counts.
    """
    keys = match_columns(target)
    candidate = F.struct(*candidate_columns(source, target))
    rows = with_match_key(source, target).filter(all_not_null(*keys))
    is_hot_key = F.col("count") > HOT_KEY_THRESHOLD
    regular_rows, representatives = rows, []
    if max_rows_per_key > HOT_KEY_THRESHOLD:
        hot_keys = duplicate_keys.filter(is_hot_key)
        representatives = [
            _select_representative_rows(
                lookup_join(rows, hot_keys, keys, "left_semi"), target
            )
        ]
        regular_rows = lookup_join(rows, hot_keys, keys, "left_anti")
    return (
        union_by_name([regular_rows, *representatives])
        .groupBy(*keys)
        .agg(F.collect_list(candidate).alias(CANDIDATES))
    )


def unique_key_candidates(source: DataFrame, target: Target) -> DataFrame:
    """Build the output of `collect_candidates` without a shuffle, for a source with unique keys."""
    candidates = F.array(F.struct(*candidate_columns(source, target))).alias(CANDIDATES)
    return with_match_key(source, target).select(*match_columns(target), candidates)


def _select_representative_rows(rows: DataFrame, target: Target) -> DataFrame:
    """Select each key's min and max rows by every tracked column, then repeat on the remainder.

    A merge needs to know whether zero, one or multiple source rows differ from a stored row, and
    which one. If any row differs in a column, so does the min or max row by that column. The first
    pass therefore finds a differing row if one exists, and both passes find two if several exist.
    """
    keys, row = match_columns(target), F.col("_row")
    min_max_aggs = [F.min(row)]
    for name in target.tracked:
        is_comparable = row[name].isNotNull() | F.lit(target.rules.null_safe)
        sort_key = F.when(is_comparable, F.struct(row[name], row))
        min_max_aggs += [F.min(sort_key)["_row"], F.max(sort_key)["_row"]]
    min_max_rows = F.array_distinct(F.array_compact(F.array(*min_max_aggs))).alias(
        "_layer"
    )

    # Exact duplicates also make a match ambiguous, so keep up to two numbered copies of each row.
    numbered = (
        rows.groupBy(*rows.columns)
        .agg(F.sequence(F.lit(1), F.least(F.count("*"), F.lit(2))).alias("_copies"))
        .withColumn("_copy", F.explode("_copies"))
        .select(
            *keys, F.struct(*candidate_columns(rows, target), "_copy").alias("_row")
        )
    )
    first_pass = numbered.groupBy(*keys).agg(min_max_rows)
    remaining = lookup_join(numbered, first_pass, keys).filter(
        ~F.array_contains("_layer", row)
    )
    second_pass = remaining.groupBy(*keys).agg(min_max_rows)
    values = {name: row[name] for name in candidate_columns(rows, target)}
    representatives = first_pass.union(second_pass).select(
        *keys, F.explode("_layer").alias("_row")
    )
    return representatives.withColumns(values).drop("_row")
