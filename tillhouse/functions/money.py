"""Sums of measures, computed as decimals so that results do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(measure: str | Column) -> Column:
    """Cast a floating-point measure back to the decimal value stored in the source."""
    return (F.col(measure) if isinstance(measure, str) else measure).cast(
        "decimal(32, 8)"
    )


def round_to_cents(amount: str | Column) -> Column:
    """Round an exact amount to two decimals and cast it to double for reporting. Null becomes 0."""
    return F.round(F.coalesce(amount, F.lit(0)), 2).cast("double")


def total(measure: str | Column) -> Column:
    """Sum a measure, treating nulls as 0, and round the result to two decimals."""
    return round_to_cents(F.sum(to_decimal(measure)))
