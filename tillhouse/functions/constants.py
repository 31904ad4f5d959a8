"""Helpers for embedding small Python values in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def nested_literal(value: object, data_type: str | ArrayType) -> Column:
    """Return nested lists and dicts as one literal. `lit` would build an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few dicts, without requiring Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, ArrayType(schema)))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
