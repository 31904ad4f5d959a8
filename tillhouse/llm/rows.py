"""Row keys for joining results back to documents, so intermediate steps need not shuffle text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(*columns: str) -> Column:
    """Build a non-null `row_key` struct from the id and a hash of the text and the given `columns`.

    Unlike `doc_id` alone, it distinguishes different documents whose ids are null or equal.
    """
    return F.struct("doc_id", F.xxhash64("text", *columns).alias("content")).alias(
        "row_key"
    )


def deduplicate_and_join(
    docs: DataFrame, key: Column, right_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate `docs` by `key` and join the result to the materialized `right_df`.

    One row per key is chosen deterministically and returned as a `row` struct. The texts are
    shuffled once, and duplicate rows are combined before the shuffle.
    """
    # Materializing made the key's fields nullable. Cast up front, since an implicit cast in the
    # join would add a shuffle.
    join_key = key.cast(right_df.schema["row_key"].dataType).alias("row_key")
    tie_breaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    return (
        docs.select(join_key, F.struct("*").alias("row"))
        .groupBy("row_key")
        .agg(F.min_by("row", tie_breaker).alias("row"))
        .join(right_df, "row_key", how)
    )


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `row_key` in `keys`, with its columns unchanged."""
    return deduplicate_and_join(docs, row_key(), keys, "left_semi").select("row.*")
