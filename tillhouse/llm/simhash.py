"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques", 2002)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts
from tillhouse.llm.hamming import FINGERPRINT_BITS, find_spanning_edges
from tillhouse.llm.rows import select_rows_by_key, row_key
from tillhouse.llm.words import iter_word_chunks
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

SEED = 42


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute a text's SimHash fingerprint as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are all
    sequences of `shingle_words` consecutive words, including duplicates, joined by a space and
    ASCII-lowercased. A shorter text forms a single shingle. A null or blank text yields 0.
    """

    def fingerprint_batch(texts: pa.StringArray) -> list[list[int]]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [
            [
                _compute_fingerprint(text_bytes.lower(), shingle_words)
                for text_bytes in encoded
            ]
        ]

    return map_texts(fingerprint_batch, "fingerprint long", text)["fingerprint"]


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row.

    Fingerprints are connected if their Hamming distance is at most `radius`, and `component_id` is
    the smallest id in the row's connected component. Texts are never truncated. Null and empty
    texts have fingerprint 0, which is matched like any other. Duplicate rows get the same result.
    Rows with a null id are matched too; `component_id` is null if all ids in the component are
    null. Other columns are ignored, and empty input yields empty output.
    """
    members = _assign_components(docs, shingle_words, radius).withColumn(
        "doc_id", F.col("row_key.doc_id")
    )
    components = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members, components, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, with all its columns.

    Exactly one row is kept even if ids are duplicated or null; a hash of the row breaks ties.
    """
    sort_key = F.struct(F.isnull("row_key.doc_id"), "row_key")
    representatives = (
        _assign_components(docs, shingle_words, radius)
        .groupBy("root")
        .agg(F.min(sort_key).alias("first"))
    )
    return select_rows_by_key(docs, representatives.select("first.row_key"))


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's key, its `fingerprint`, and the `root` fingerprint of its component."""
    fingerprints = materialize(
        docs.select(row_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    edges = find_spanning_edges(fingerprints.select("fingerprint"), radius)
    roots = find_connected_components(edges).toDF("fingerprint", "root")
    return lookup_join(fingerprints, roots, "fingerprint").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles, one chunk of words at a time."""
    carryover: list[bytes] = []
    word_count = 0
    for chunk in iter_word_chunks(text):
        words = carryover + chunk
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        carryover = words[max(len(words) - shingle_words + 1, 0) :]
        word_count += len(chunk)
    if 0 < word_count < shingle_words:
        yield [b" ".join(carryover)]
