"""Parquet tables with atomic commits.

Parquet cannot be updated in place, and overwriting a folder deletes it before the new data is
durable. Every change is therefore written to new folders, then committed by a versioned JSON
manifest listing the table's folders. Until that manifest exists, readers see the previous version.

A table consists of labelled *parts*, one folder each. In a partitioned table the labels are the
values of the partition column. Unchanged parts are reused without being copied.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import ConcurrentWriteError, MissingTableError
from tillhouse.folders import Folder
from tillhouse.functions.constants import create_empty_df
from tillhouse.operators.conform import cast_by_position

PartitionPaths = Mapping[str, str]
TableMetadata = Mapping[str, Any]

# The folder name that Spark gives to a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark sizes read tasks by bytes, and duplicate rows compress extremely well. Without a row limit,
# one small file could assign a third of a table to a single task.
ROWS_PER_FILE = 4_000_000


class Table:
    """A versioned table, pinned to the latest version at open time or to its own last commit.

    If a schema is given, the table is created if it does not exist. New files use the Parquet codec
    `compression`, which defaults to the session's codec.

    Attributes:
        version: The number of commits so far; a new, empty table is at version 1.
        parts: Mapping from part label to folder.
        note: Metadata committed with the data, such as the ID of the last applied batch.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | None = None,
        partition_by: str | None = None,
        compression: str | None = None,
    ) -> None:
        self.spark = folder.spark
        self.path = folder.path
        self._compression = compression
        self._data = folder / "data"
        self._versions = folder / "versions"
        self.version = self._newest_version()
        if self.version:
            manifest = self._state(self.version)
            self.schema = StructType.fromJson(manifest["schema"])
            self.partition_by = manifest["partition_by"]
            self.parts: PartitionPaths = manifest["parts"]
            self.note: TableMetadata = manifest["note"]
        elif schema is not None:
            self.schema = schema
            self.partition_by = partition_by
            self.publish({}, note={})
        else:
            raise MissingTableError(f"there is no table at {folder.path}")

    def read(self, parts: PartitionPaths | None = None) -> DataFrame:
        """Read the whole table, or only the given parts, which may be uncommitted."""
        folders = (self.parts if parts is None else parts).values()
        if folders:
            return self._read_files([(self._data / folder).path for folder in folders])
        return create_empty_df(self.spark, self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self.publish(self.write(rows))

    def recreate(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the table, adopting the schema of `rows` and the given partitioning."""
        self.schema, self.partition_by = rows.schema, partition_by
        self.replace(rows)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows, replacing any part with the same label so labelled retries are idempotent."""
        if self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned, so whole partitions must be swapped"
            )
        self.swap((), self.write(rows, label))

    def truncate(self) -> None:
        self.publish({})

    def write(self, rows: DataFrame, label: str | None = None) -> PartitionPaths:
        """Write rows to new folders without committing, and return the new parts.

        As in SQL `INSERT`, columns are matched by position and cast to the table's types.
        """
        write_dir = self._new_folder()
        typed_df = cast_by_position(rows, self.schema)
        self._write_files(typed_df, (self._data / write_dir).path, self.partition_by)
        if not self.partition_by:
            return {label or write_dir: write_dir}
        partitions = (self._data / write_dir).names()
        return {
            unquote(name.partition("=")[2]): f"{write_dir}/{name}"
            for name in partitions
        }

    def write_diverting(
        self, rows: DataFrame, condition: Column, other: Table, label: str | None = None
    ) -> tuple[PartitionPaths, PartitionPaths]:
        """Write rows matching `condition` to `other` and the rest to this table, without committing.

        The input is evaluated only once, which matters when it is parsed from text. Both tables
        must be unpartitioned, and each resolves its columns by name. Returns the new parts of this
        table and those of `other`.
        """
        write_dir = self._new_folder()
        folder = self._data / write_dir
        is_diverted = F.coalesce(condition, F.lit(False))
        other_only_columns = [
            name for name in other.schema.names if name not in self.schema.names
        ]
        flagged_df = rows.select(
            *self.schema.names,
            *(
                F.when(is_diverted, F.col(name)).alias(name)
                for name in other_only_columns
            ),
            is_diverted.alias("diverted"),
        )
        self._write_files(flagged_df, folder.path, "diverted")
        partitions = folder.names()
        retained_parts, diverted_parts = {}, {}
        if "diverted=false" in partitions:
            retained_parts[label or write_dir] = f"{write_dir}/diverted=false"
        if "diverted=true" in partitions:
            other_write_dir = other._new_folder()
            (folder / "diverted=true").move_into(other._data, other_write_dir)
            diverted_parts[label or other_write_dir] = other_write_dir
        return retained_parts, diverted_parts

    def swap(
        self,
        old_labels: Iterable[str],
        new_parts: PartitionPaths,
        note: TableMetadata | None = None,
    ) -> None:
        """Remove the parts in `old_labels` and add `new_parts` in a single commit."""
        self.publish(self.parts_after(old_labels, new_parts), note)

    def parts_after(
        self, old_labels: Iterable[str], new_parts: PartitionPaths
    ) -> PartitionPaths:
        """Return the parts that the table would have after `swap`, without committing."""
        dropped = set(old_labels)
        retained = {
            label: folder
            for label, folder in self.parts.items()
            if label not in dropped
        }
        return {**retained, **new_parts}

    def publish(self, parts: PartitionPaths, note: TableMetadata | None = None) -> None:
        """Atomically commit `parts` as the next version. Metadata is kept unless `note` is given."""
        note = self.note if note is None else note
        manifest = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "parts": parts,
            "note": note,
        }
        try:
            self._versions.create_text(
                _manifest_file_name(self.version + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed after it was opened"
            ) from error
        self.version, self.parts, self.note = self.version + 1, parts, note

    def notes_after(self, version: int) -> list[TableMetadata]:
        """Return the metadata of each commit after `version` that changed it, oldest first."""
        versions = range(max(version, 1), self.version + 1)
        history = [self._state(number)["note"] for number in versions]
        return [
            current
            for previous, current in zip(history, history[1:])
            if current != previous
        ]

    def part_label(self) -> Column:
        """Return an expression for each row's partition label."""
        return F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )

    def parts_holding(self, rows: DataFrame) -> PartitionPaths:
        """Return the existing parts that `rows` map to. Collects at most one label per partition."""
        if not self.parts:
            return {}
        if not self.partition_by:
            return {} if rows.isEmpty() else self.parts
        labels = rows.select(self.part_label()).distinct().collect()
        return {label: self.parts[label] for (label,) in labels if label in self.parts}

    def parts_sharing(
        self, bucket: Column, rows: DataFrame, parts: PartitionPaths
    ) -> PartitionPaths:
        """Prune `parts` to those that share a value of the `bucket` expression with `rows`.

        When `bucket` groups IDs into ranges, this finds the partitions that may contain matches by
        scanning only the ID columns, and shuffles only the distinct bucket values.
        """
        stored_df = (
            self.read(parts).select(bucket.alias("zone"), self.partition_by).distinct()
        )
        incoming_df = rows.select(bucket.alias("zone")).distinct()
        return self.parts_holding(stored_df.join(incoming_df, "zone"))

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders not referenced by the latest `keep_versions` versions, for cleanup.

        Folders for the next version are excluded because a write may still be in progress.
        """
        versions = range(self.version, 0, -1)[: max(keep_versions, 1)]
        used = {
            folder
            for version in versions
            for folder in self._state(version)["parts"].values()
        }
        parent_dirs = {folder.partition("/")[0] for folder in used} - used
        candidates = [name for name in self._data.names() if name not in parent_dirs]
        candidates += [
            f"{parent}/{name}"
            for parent in parent_dirs
            for name in (self._data / parent).names()
        ]
        return [
            (self._data / folder).path
            for folder in sorted(candidates)
            if folder not in used and not folder.startswith(self._next_write())
        ]

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not (self._versions / _manifest_file_name(version)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        return (
            bisect_left(range(upper_bound), True, upper_bound // 4 + 1, key=is_missing)
            - 1
        )

    def _state(self, version: int) -> dict[str, Any]:
        return json.loads(self._versions.read_text(_manifest_file_name(version)))

    def _next_write(self) -> str:
        # Use Hive-style naming so that Spark reads partitions from multiple writes as one table.
        return f"write=v{self.version + 1}-"

    def _new_folder(self) -> str:
        return self._next_write() + uuid.uuid4().hex[:12]

    def _read_files(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if not self.partition_by:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self._data.path)
            .parquet(*paths)
            .select(self.schema.names)
        )

    def _write_files(
        self, rows: DataFrame, path: str, partition_by: str | None
    ) -> None:
        writer = rows.write.option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.parquet(path, partitionBy=partition_by, compression=self._compression)


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"
