"""Count how many source rows would update each stored row, without a pairwise join.

Under SQL's `<>`, two rows differ if some column is non-null in both and the values are unequal. So
they are *equivalent* exactly when they are equal on the columns that are non-null in both. Rows are
therefore grouped by null pattern, and for each pair of patterns the equivalent source rows are
counted with an equi-join on the shared non-null columns. All other rows with that key differ.

The cost is the number of distinct rows times the number of patterns per key, which is bounded by
the column count. It is not quadratic in the number of rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.scratch import materialize


def find_ambiguous_matches(
    stored_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
) -> DataFrame:
    """Return stored rows that multiple source rows would update, with a `changed_matches` count.

    Rows match if their `keys` are equal and not null. Duplicate rows are counted separately.
    """
    duplicate_keys_df = materialize(
        source_df.groupBy(*keys)
        .agg(F.count("*").alias("_matches"))
        .filter(F.col("_matches") > 1)
    )
    multi_match_df = lookup_join(stored_df, duplicate_keys_df, keys, "left_semi")
    combined_df = union_by_name(
        [
            multi_match_df.select(*keys, *compared, F.lit(True).alias("_is_stored")),
            lookup_join(source_df, duplicate_keys_df, keys, "left_semi").select(
                *keys, *compared, F.lit(False).alias("_is_stored")
            ),
        ]
    )
    non_null_mask = sum(
        F.isnotnull(name).cast("long") * 2**bit for bit, name in enumerate(compared)
    )
    distinct_df = materialize(
        combined_df.groupBy(*keys, *compared, "_is_stored")
        .count()
        .withColumn("_pattern", non_null_mask)
    )

    shared_columns = [f"_shared_{name}" for name in compared]
    join_keys = [*keys, "_stored_pattern", "_source_pattern", *shared_columns]
    expanded_df = _expand_by_opposite_null_pattern(
        distinct_df, keys, compared, shared_columns
    )
    source_counts_df = (
        expanded_df.filter(~F.col("_is_stored"))
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("_agreeing"))
    )
    equivalent_counts_df = (
        lookup_join(
            expanded_df.filter("_is_stored"),
            source_counts_df,
            join_keys,
            match_nulls=True,
        )
        .groupBy(*keys, *compared)
        .agg(F.coalesce(F.sum("_agreeing"), F.lit(0)).alias("_agreeing"))
    )
    ambiguous_df = (
        lookup_join(equivalent_counts_df, duplicate_keys_df, keys, "inner")
        .select(
            *keys,
            *compared,
            (F.col("_matches") - F.col("_agreeing")).alias("changed_matches"),
        )
        .filter(F.col("changed_matches") > 1)
    )
    return lookup_join(
        multi_match_df, ambiguous_df, [*keys, *compared], "inner", match_nulls=True
    )


def _expand_by_opposite_null_pattern(
    distinct_df: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
    shared_columns: Sequence[str],
) -> DataFrame:
    """Repeat each row per null pattern on its key's opposite side, adding the shared non-null values."""
    opposite_patterns_df = distinct_df.select(
        *keys,
        (~F.col("_is_stored")).alias("_is_stored"),
        F.col("_pattern").alias("_opposite"),
    ).distinct()
    is_stored = F.col("_is_stored")
    row_mask = F.col("_pattern")
    opposite_mask = F.col("_opposite")
    shared_mask = row_mask.bitwiseAND(opposite_mask)
    return lookup_join(
        distinct_df, opposite_patterns_df, [*keys, "_is_stored"], "inner"
    ).withColumns(
        {
            "_stored_pattern": F.when(is_stored, row_mask).otherwise(opposite_mask),
            "_source_pattern": F.when(is_stored, opposite_mask).otherwise(row_mask),
            **{
                alias: F.when(shared_mask.bitwiseAND(2**bit) != 0, F.col(name))
                for bit, (name, alias) in enumerate(zip(compared, shared_columns))
            },
        }
    )
