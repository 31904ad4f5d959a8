"""Shared fixtures for the Spark session and source data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import get_physical_plan
from tests.made_up import SCHEMAS, generate_dirty_tables, write_source
from tillhouse import plans
from tillhouse.scratch import materialize
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def steps(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return captured_plans


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_source():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample sources")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty_source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="module", params=["sample", "dirty", "empty"])
def source_dir(request):
    return request.getfixturevalue(f"{request.param}_source")


@pytest.fixture(scope="module")
def result_of(spark, source_dir, request):
    """Yield a function that returns the result of one of the test module's `JOBS` by name.

    Jobs are submitted to a thread pool up front, since a single job leaves most cores idle.
    """

    def run_job(name):
        return materialize(getattr(plans, name)(spark, source_dir))

    pool = ThreadPoolExecutor(4)
    futures = {name: pool.submit(run_job, name) for name in request.module.JOBS}
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)
