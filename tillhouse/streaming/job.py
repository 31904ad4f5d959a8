"""Base class and shared helpers for streaming jobs.

Sales arrive weeks late and none may be dropped, so a watermark could never evict state. The jobs
therefore keep their state in warehouse tables instead of Spark's state store. Each micro-batch
reads only the ID ranges that it touches, and rewrites only those that it changes.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.errors import CheckpointMismatchError
from tillhouse.sources.warehouse import Warehouse

BATCH_NO = "batch_no"


def read_inbox(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to warehouse tables.

    The checkpoint is stored in the warehouse alongside those tables. On restart, Spark replays the
    unfinished batch with the same batch ID, so `fold` must be idempotent.

    Attributes:
        name: Name used for the job's checkpoint and tables.
        input_schema: Expected schema of the input stream.
    """

    name: ClassVar[str]
    input_schema: ClassVar[StructType]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._checkpoint = warehouse.root / "checkpoints" / self.name
        self._progress = warehouse.table(f"streams/{self.name}_progress", StructType())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch against the recorded progress, then process it with `fold`.

        A new checkpoint restarts batch IDs at 0, so new batches would be mistaken for replays.
        Raises `CheckpointMismatchError` if the query ID has changed or the batch precedes the last
        one started.
        """
        query_id = self._query_id()
        progress = self._progress.note
        if progress and (
            query_id != progress["query_id"] or batch_id < progress[BATCH_NO]
        ):
            raise CheckpointMismatchError(
                f"{self.name} has reached batch {progress[BATCH_NO]} of query {progress['query_id']}, "
                f"but was given batch {batch_id} of query {query_id}"
            )
        self._progress.publish({}, {"query_id": query_id, BATCH_NO: batch_id})
        self.fold(batch_df, batch_id)

    @abstractmethod
    def fold(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent under full or partial replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the batches applied so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute") or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self.apply).trigger(**trigger)
        return writer.option("checkpointLocation", self._checkpoint.path).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _query_id(self) -> str | None:
        """Return the query ID from the checkpoint metadata, or None if there is no checkpoint."""
        if not (self._checkpoint / "metadata").exists():
            return None
        return json.loads(self._checkpoint.read_text("metadata"))["id"]
