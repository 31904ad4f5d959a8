"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import os
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.folders import Folder
from tillhouse.functions.constants import create_empty_df

# Environment variable for the fallback folder in local mode, if `spark.checkpoint.dir` is unset.
LOCAL_SCRATCH_ENV_VAR = "TILLHOUSE_LOCAL_SCRATCH"

# Parquet codec for large tables of IDs and measures, which compress poorly with Snappy.
COMPACT_CODEC = "zstd"


def new_scratch_folder(spark: SparkSession) -> Folder:
    """An unused folder under `spark.checkpoint.dir`, which lasts as long as the application."""
    return _get_application_folder(spark, _get_checkpoint_dir(spark)) / uuid.uuid4().hex


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast only if it is small.
    """
    path = new_scratch_folder(df.sparkSession).path
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_partitions(
    df: DataFrame, partition_column: str, num_partitions: int
) -> list[DataFrame]:
    """Materialize one DataFrame per `partition_column` value from 0 to `num_partitions - 1`.

    Each has its own size statistics, so a small one is broadcast even if the others are large.
    """
    spark = df.sparkSession
    schema = df.drop(partition_column).schema
    folder = new_scratch_folder(spark)
    df.write.parquet(
        folder.path, partitionBy=partition_column, compression=COMPACT_CODEC
    )
    partitions = [
        folder / f"{partition_column}={value}" for value in range(num_partitions)
    ]
    return [
        (
            spark.read.schema(schema).parquet(partition.path)
            if partition.exists()
            else create_empty_df(spark, schema)
        )
        for partition in partitions
    ]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and spark.sparkContext.master.partition("[")[0] == "local":
        checkpoint_dir = os.environ.get(LOCAL_SCRATCH_ENV_VAR)
    if not checkpoint_dir:
        raise TillhouseError(
            "set spark.checkpoint.dir to a folder that every executor can reach, "
            f"or on one machine the variable {LOCAL_SCRATCH_ENV_VAR}"
        )
    return checkpoint_dir


@cache
def _get_application_folder(spark: SparkSession, shared_path: str) -> Folder:
    return Folder(spark, shared_path).temporary_child()
