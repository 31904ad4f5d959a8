"""Conform incoming rows to a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from tillhouse.errors import SchemaMismatchError
from tillhouse.functions.casts import convert
from tillhouse.specs import REJECT_REASON, SNAPSHOT_TS, View, layout


def validate_column_count(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise `SchemaMismatchError` unless `df` has the expected number of columns."""
    if len(df.columns) != len(columns):
        raise SchemaMismatchError(
            f"expected {len(columns)} columns ({', '.join(columns)}), "
            f"got {len(df.columns)} ({', '.join(df.columns)})"
        )


def cast_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to match `schema` by position, ignoring their original names."""
    validate_column_count(df, schema.names)
    source_types = [field.dataType for field in df.schema]
    target_types = [field.dataType for field in schema]
    renamed_df = df if df.columns == schema.names else df.toDF(*schema.names)
    return (
        renamed_df
        if source_types == target_types
        else renamed_df.select(*map(convert, schema.names, source_types, target_types))
    )


def length_violation_reason(view: View) -> Column:
    """Return a reject reason for the first text column over its length limit, or null if none is."""
    reasons = [
        F.when(F.length(name) > limit, f"{name} is longer than {limit} characters")
        for name, limit in view.text_limits.items()
    ]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def conform_snapshot(df: DataFrame, view: View) -> DataFrame:
    """Cast a snapshot to its staging schema and add a reject `reason` for invalid rows."""
    return cast_by_position(df, layout(**view.types)).withColumn(
        REJECT_REASON, length_violation_reason(view)
    )


def conform_history(history_df: DataFrame, view: View) -> DataFrame:
    """Like `conform_snapshot`, but for rows with a trailing `snapshot_ts` column."""
    schema = layout(**view.types).add(SNAPSHOT_TS, TimestampNTZType())
    return cast_by_position(history_df, schema).withColumn(
        REJECT_REASON, length_violation_reason(view)
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the valid rows, without the `reason` column."""
    return df.filter(F.isnull(REJECT_REASON)).drop(REJECT_REASON)


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows that have a reject `reason`."""
    return df.filter(F.isnotnull(REJECT_REASON))
