"""Helpers for order-independent row comparison and query plan inspection."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}

# Matches a Window operator with no partition columns.
GLOBAL_WINDOW_PATTERN = re.compile(
    r"Window \[[^\[\]]*\](, \[[^\[\]]* (ASC|DESC) [^\[\]]*\])?$", re.M
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Return the rows as a multiset, with floats rounded to 14 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.14g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Iterable]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {extra.most_common(3)}; "
        f"{missing.total()} missing rows, such as {missing.most_common(3)}"
    )


def assert_records_equal(actual: DataFrame, expected: list[dict]) -> None:
    assert all(set(record) == set(actual.columns) for record in expected[:1])
    columns = actual.columns
    assert_rows_equal(
        actual, ([record[name] for name in columns] for record in expected)
    )


def run_duckdb_query(
    source_dir: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over `source_dir` and return its schema (as Spark dtypes) and rows."""
    with duckdb.connect() as conn:
        for file in Path(source_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        result = conn.sql(sql)
        dtypes = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), result.fetchall()


def assert_matches_sql(actual: DataFrame, source_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_duckdb_query(source_dir, sql)
    assert actual.dtypes == expected_dtypes
    assert_rows_equal(actual, expected_rows)
