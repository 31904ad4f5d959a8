"""Source views stored as Parquet, with the full snapshot history across warehouse runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.folders import Folder
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.calendar import SnapshotCalendar
from tillhouse.session import side_by_side
from tillhouse.sources.statements import run_sql
from tillhouse.specs import SNAPSHOT_TS, View

_FILE_NAME_COLUMN = "_metadata.file_name"


class Source(Protocol):
    """The interface that a refresh requires of a source system."""

    def snapshot_times(self, view: View) -> list[datetime]:
        """Return the view's available snapshot timestamps, oldest first."""

    def snapshot(self, view: View, snapshot_ts: datetime | None = None) -> DataFrame:
        """Return the view's data columns at `snapshot_ts`, defaulting to the latest snapshot."""


class SnapshotFolder:
    """A folder with one `<view>.parquet` per view, whose last column is `snapshot_ts`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._tables: dict[str, DataFrame] = {}
        self._calendars: dict[View, SnapshotCalendar] = {}
        self._file_spans: dict[View, list[Row]] = {}

    def table(self, name: str) -> DataFrame:
        """Read a table with its original source column names and types."""
        if name not in self._tables:
            path = (self._folder / f"{name}.parquet").path
            df = self.spark.read.parquet(path)
            if dict(df.dtypes).get(SNAPSHOT_TS, "timestamp_ntz") != "timestamp_ntz":
                # Override the type Spark infers from folder names when partitioned by snapshot.
                schema = df.drop(SNAPSHOT_TS).schema.add(SNAPSHOT_TS, "timestamp_ntz")
                df = self.spark.read.schema(schema).parquet(path)
            self._tables[name] = df
        return self._tables[name]

    def history(self, view: View) -> DataFrame:
        """Return all snapshots of a view."""
        if view.stacked_in is None:
            return self.table(view.name)
        stacked_df = self.table(view.stacked_in)
        return stacked_df.filter(F.col("view_name") == view.name.upper()).select(
            *view.columns, SNAPSHOT_TS
        )

    def histories(self, views: Sequence[View]) -> dict[View, DataFrame]:
        """Load the `history` of several views concurrently."""
        history_dfs = side_by_side(
            self.spark, (partial(self.history, view) for view in views)
        )
        return dict(zip(views, history_dfs))

    def calendar(self, view: View) -> SnapshotCalendar:
        if view not in self._calendars:
            self._calendars[view] = SnapshotCalendar.of(self.history(view))
        return self._calendars[view]

    def snapshot_times(self, view: View) -> list[datetime]:
        return self.calendar(view).times

    def snapshot(self, view: View, snapshot_ts: datetime | None = None) -> DataFrame:
        snapshot_ts = snapshot_ts or self.calendar(view).newest
        history_df = self._history_around(view, snapshot_ts)
        return history_df.filter(
            F.col(SNAPSHOT_TS) == timestamp_literal(snapshot_ts)
        ).drop(SNAPSHOT_TS)

    def query(self, statement: str) -> DataFrame:
        """Run Spark SQL against the folder's tables, registering those referenced as temp views."""
        file_names = [
            name for name in self._folder.names() if name.endswith(".parquet")
        ]
        table_names = [name.removesuffix(".parquet") for name in file_names]
        return run_sql(self.spark, statement, table_names, self.table)

    def _history_around(self, view: View, snapshot_ts: datetime | None) -> DataFrame:
        """Return the view's history, pruning files whose timestamp range excludes `snapshot_ts`.

        Spark does not push `timestamp_ntz` filters down to Parquet, so each snapshot read would
        otherwise scan the full history. Per-file min/max timestamps are collected once and cached.
        """
        history_df = self.history(view)
        if snapshot_ts is None or view.stacked_in or len(history_df.inputFiles()) < 2:
            return history_df
        if view not in self._file_spans:
            file_stats_df = history_df.groupBy(F.col(_FILE_NAME_COLUMN)).agg(
                F.min(SNAPSHOT_TS), F.max(SNAPSHOT_TS)
            )
            self._file_spans[view] = file_stats_df.dropna().collect()
        file_names = [
            name
            for name, min_ts, max_ts in self._file_spans[view]
            if min_ts <= snapshot_ts <= max_ts
        ]
        return history_df.filter(F.col(_FILE_NAME_COLUMN).isin(file_names))
