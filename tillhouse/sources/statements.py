"""Run user-supplied SQL against tables that are not registered in the Spark catalog."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    statement: str,
    table_names: Iterable[str],
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Register a temp view for each table named as a whole word in `statement`, then run the SQL."""
    for name in table_names:
        if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", statement, re.IGNORECASE):
            read_table(name).createOrReplaceTempView(name)
    return spark.sql(statement)
