"""Exact deduplication using an extendible hash index on shared storage.

Texts are duplicates if their bytes match after ASCII lowercasing. The index is a table with one
entry per distinct text and one partition per bucket. Adding documents takes four steps:

1. Compute keys and sizes, and split the buckets that would overflow.
2. Pre-aggregate duplicates within each batch, so a frequent text is shuffled once per batch.
3. Each owner task reads a key range in sorted order. Distinct texts with the same key form a
   collision chain, which is searched by comparing bytes. Only buckets that gain rows are rewritten.
4. Join rows to their entries by key, or by bytes where keys collide. A hash match alone is never
   treated as equality.

On a large corpus, even one row per batch can overload a single owner. Step 3 therefore salts these
hot keys (`crowded`) across many owners, and a second pass over just their buckets merges the
partial entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.folders import Folder
from tillhouse.llm.batches import (
    MAX_SLICE_BYTES,
    MAX_SLICE_ROWS,
    map_texts,
    iter_with_memory_release,
    iter_slices,
)
from tillhouse.llm.hash_directory import HashDirectory
from tillhouse.llm.rows import select_rows_by_key, row_key
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize, new_scratch_folder
from tillhouse.sources.tables import PartitionPaths, Table

ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "body": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "link": pa.int32(),
        "chain_length": pa.int32(),
        "bucket": pa.int32(),
    }
)

# The directory has at most 2 ** MAX_DIRECTORY_DEPTH slots. Beyond that, buckets exceed their
# capacity, which needs no extra memory because owner tasks stream them.
MAX_DIRECTORY_DEPTH = 16

# Per-entry overhead in bytes, excluding the text.
ENTRY_BYTES = 32

# Limits both the number of hot keys to salt and the number of owners each is spread across. Any
# other key goes to a single owner and accounts for less than 1 / SALT_BUCKETS of the duplicate load.
SALT_BUCKETS = 1_024


class TextIndex:
    """An index of the distinct texts in all documents added so far.

    Args:
        path: Where the index is persisted between runs. Defaults to scratch space.
        bucket_bytes: Size threshold above which a bucket is split.
        key_bits: Key length for a new index, at most 63. Shorter keys cause more collisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        bucket_bytes: int = 16 << 20,
        key_bits: int = 63,
    ) -> None:
        folder = Folder(spark, path) if path else new_scratch_folder(spark)
        self.table = Table(folder, from_arrow_schema(ENTRY_SCHEMA), "bucket")
        self.bucket_bytes = bucket_bytes
        self.key_bits = self.table.note.get("key_bits", key_bits)

    @property
    def directory(self) -> HashDirectory:
        return HashDirectory(np.array(self.table.note.get("slots", [1]), np.int32))

    def add(self, docs: DataFrame) -> DataFrame:
        """Atomically add `docs` to the index and look up the entry for each row.

        Returns `row_key` and `text_sha256`, the `key` and `link` of the row's entry, and that
        entry's `keep_id` and `group_size` across all documents added so far.
        """
        text_metadata = map_texts(
            partial(_compute_text_metadata, self.key_bits),
            "key long, size long, text_sha256 string",
        )
        rows = docs.select(row_key(), text_metadata.alias("is"))
        rows = materialize(
            rows.select("row_key", "is.*", F.spark_partition_id().alias("task"))
        )
        self._insert(docs, self._loads(rows), self._crowded_keys(rows))

        entries = self.table.read()
        unique_key_entries = entries.where(F.col("chain_length") == 1)
        output_columns = [
            "row_key",
            "text_sha256",
            "key",
            "link",
            "keep_id",
            "group_size",
        ]
        key_matches = lookup_join(rows, unique_key_entries, "key", "inner").select(
            output_columns
        )
        colliding_entries = entries.where(F.col("chain_length") > 1)
        if colliding_entries.isEmpty():
            return key_matches
        body = map_texts(lambda texts: [_normalise_texts(texts)], "body binary")["body"]
        body_matches = lookup_join(
            docs.select(row_key(), body.alias("body")),
            colliding_entries,
            "body",
            "inner",
        )
        return key_matches.union(
            body_matches.withColumn("text_sha256", F.sha2("body", 256)).select(
                output_columns
            )
        )

    def _loads(self, key_sizes: DataFrame) -> np.ndarray:
        """Sum distinct entry sizes per key prefix, for at most 2 ** `MAX_DIRECTORY_DEPTH` prefixes."""
        depth = min(MAX_DIRECTORY_DEPTH, self.key_bits)
        totals = (
            key_sizes.select("key", "size")
            .distinct()
            .groupBy(F.shiftright("key", self.key_bits - depth).alias("prefix"))
            .agg(F.sum(F.col("size") + ENTRY_BYTES).alias("load"))
            .toArrow()
        )
        loads = np.zeros(1 << depth, np.int64)
        loads[totals["prefix"].to_numpy()] = totals["load"].to_numpy()
        return loads

    def _crowded_keys(self, rows: DataFrame) -> np.ndarray:
        """Return the top hot keys, for which one row per additional task would overflow a bucket."""
        load = (F.count_distinct("task") - 1) * (F.max("size") + ENTRY_BYTES)
        key_loads = rows.groupBy("key").agg(load.alias("load"))
        hot_keys = key_loads.where(F.col("load") > self.bucket_bytes)
        return (
            hot_keys.orderBy(F.desc("load"), "key")
            .limit(SALT_BUCKETS)
            .toArrow()["key"]
            .to_numpy()
        )

    def _insert(self, docs: DataFrame, loads: np.ndarray, crowded: np.ndarray) -> None:
        old_directory = self.directory
        affected_buckets = old_directory.slots[
            loads.reshape(len(old_directory.slots), -1).any(axis=1)
        ]
        affected_labels = set(map(str, affected_buckets.tolist())) & set(
            self.table.parts
        )
        existing_entries = self.table.read(
            {label: self.table.parts[label] for label in affected_labels}
        )
        if affected_labels:
            loads = loads + self._loads(
                existing_entries.withColumn("size", F.length("body"))
            )
        directory = old_directory.grown(loads, self.bucket_bytes)

        new_rows = docs.select(
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
            F.col("doc_id").cast("long").alias("keep_id"),
            F.lit(1).cast("long").alias("group_size"),
        )
        partitions = self._write(
            new_rows.union(_entries_to_input_rows(existing_entries)), directory, crowded
        )
        if len(crowded):
            salted_labels = map(
                str, directory.buckets_of(crowded, self.key_bits).tolist()
            )
            entries = self.table.read(
                {label: partitions[label] for label in salted_labels}
            )
            partitions = {
                **partitions,
                **self._write(_entries_to_input_rows(entries), directory),
            }
        metadata = {"key_bits": self.key_bits, "slots": directory.slots.tolist()}
        self.table.swap(affected_labels, partitions, metadata)

    def _write(
        self, rows: DataFrame, directory: HashDirectory, crowded: Sequence = ()
    ) -> PartitionPaths:
        """Write uncommitted buckets with one entry per text, or several if its key is in `crowded`."""
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        owner_count = (
            num_partitions
            if len(crowded)
            else min(num_partitions, len(directory.buckets))
        )
        return self.table.write(
            rows.mapInArrow(
                partial(
                    _assign_buckets, directory, self.key_bits, owner_count, crowded
                ),
                "key long, body binary, keep_id long, group_size long, bucket int, owner int",
            )
            .repartitionById(owner_count, "owner")
            .sortWithinPartitions("key")
            .mapInArrow(_build_index_entries, from_arrow_schema(ENTRY_SCHEMA))
        )


def group_exact_duplicates(
    docs: DataFrame, index: TextIndex | None = None
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    The largest id in each duplicate group is kept. Texts are compared in full regardless of length,
    and null is treated as empty. Duplicate rows each count towards `group_size` and get the same
    result. A null id is kept only if its group has no non-null id. Other columns are ignored, and
    empty input produces empty output.

    If `index` is given, the documents are added to it and grouped with those already indexed.
    """
    matches = (index or TextIndex(docs.sparkSession)).add(docs)
    is_kept = F.equal_null("row_key.doc_id", "keep_id").alias("kept")
    return matches.select(
        "row_key.doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, index: TextIndex | None = None) -> DataFrame:
    """Return the rows that `group_exact_duplicates` keeps, with all their columns.

    Only one row per group is kept even if ids are duplicated or null, using the row hash as a
    tie-breaker.
    """
    matches = (index or TextIndex(docs.sparkSession)).add(docs)
    candidates = matches.where(F.equal_null("row_key.doc_id", "keep_id"))
    return select_rows_by_key(
        docs, candidates.groupBy("key", "link").agg(F.min("row_key").alias("row_key"))
    )


def _normalise_texts(texts: pa.StringArray) -> pa.BinaryArray:
    return pc.ascii_lower(texts).cast(pa.binary())


def _compute_hash_keys(bodies: pa.BinaryArray, key_bits: int) -> np.ndarray:
    hashes = (
        xxhash.xxh3_64_intdigest(body.as_buffer()) >> (64 - key_bits) for body in bodies
    )
    return np.fromiter(hashes, np.int64, len(bodies))


def _compute_text_metadata(key_bits: int, texts: pa.StringArray) -> list:
    bodies = _normalise_texts(texts)
    digests = [hashlib.sha256(body.as_buffer()).hexdigest() for body in bodies]
    return [_compute_hash_keys(bodies, key_bits), pc.binary_length(bodies), digests]


def _entries_to_input_rows(entries: DataFrame) -> DataFrame:
    return entries.select(
        F.col("body").cast("string").alias("text"), "keep_id", "group_size"
    )


def _assign_buckets(
    directory: HashDirectory,
    key_bits: int,
    owner_count: int,
    crowded: Sequence,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate duplicates within each batch and assign each result a bucket and an owner."""
    bucket_owners = directory.owners(owner_count)
    salt = np.int32(TaskContext.get().partitionId() % SALT_BUCKETS)
    for batch in iter_with_memory_release(batches):
        rows = pa.table(batch).append_column("body", _normalise_texts(batch["text"]))
        groups = rows.group_by("body", use_threads=False)
        aggregated = groups.aggregate([("keep_id", "max"), ("group_size", "sum")])
        keys = _compute_hash_keys(aggregated["body"], key_bits)
        buckets = directory.buckets_of(keys, key_bits)
        columns = {
            "key": keys,
            "body": aggregated["body"],
            "keep_id": aggregated["keep_id_max"],
            "group_size": aggregated["group_size_sum"],
            "bucket": buckets,
            "owner": (bucket_owners[buckets] + salt * np.isin(keys, crowded))
            % owner_count,
        }
        yield from pa.table(columns).to_batches()


def _build_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert an owner's key-sorted rows to index entries, one collision chain at a time."""
    rows = (
        row
        for batch in iter_with_memory_release(batches)
        for batch_slice in iter_slices(
            batch, pc.binary_length(batch["body"]), MAX_SLICE_BYTES
        )
        for row in batch_slice.to_pylist()
    )
    buffer, buffered_bytes = [], 0
    for _, key_rows in groupby(rows, itemgetter("key")):
        chain = _build_collision_chain(key_rows)
        for chain_index, entry in enumerate(chain):
            buffer.append(entry | {"link": chain_index, "chain_length": len(chain)})
            buffered_bytes += len(entry["body"])
        if buffered_bytes >= MAX_SLICE_BYTES or len(buffer) >= MAX_SLICE_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, ENTRY_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, ENTRY_SCHEMA)


def _build_collision_chain(rows: Iterator[dict[str, Any]]) -> list[dict[str, Any]]:
    """Merge rows that share a key into one entry per distinct text."""
    chain: list[dict[str, Any]] = []
    for row in rows:
        entry = next((entry for entry in chain if entry["body"] == row["body"]), None)
        if entry is None:
            chain.append(row)
        else:
            entry["group_size"] += row["group_size"]
            entry["keep_id"] = max(
                {entry["keep_id"], row["keep_id"]} - {None}, default=None
            )
    return sorted(chain, key=itemgetter("body"))
