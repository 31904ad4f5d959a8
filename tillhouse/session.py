"""Spark session configuration and concurrent job submission."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# One location or parent key can account for a third of a table, so joins rely on AQE skew handling.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
SETTINGS = {
    **SKEW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Prefer a shuffled hash join to sort-merge when every build-side partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A refresh reuses a few hundred plan fragments for every snapshot; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes building a merge several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. If `master` is omitted, spark-submit supplies it.

    An active session is updated with `SKEW_SETTINGS` and any `settings` modifiable at runtime.
    """
    if active_session := SparkSession.getActiveSession():
        for name, value in {**SKEW_SETTINGS, **(settings or {})}.items():
            if active_session.conf.isModifiable(name):
                active_session.conf.set(name, value)
            elif active_session.conf.get(name, None) != value:
                log.warning(
                    "%s cannot be changed, since the session is running already", name
                )
        return active_session
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def side_by_side(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    workers: int | None = None,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets small jobs use the cores that a large job leaves idle. The actions inherit the
    caller's job group and tags. The first failure is raised after all actions finish. With one
    worker, the actions run sequentially and stop at the first failure.
    """
    actions = list(actions)
    if workers == 1 or len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(workers or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
