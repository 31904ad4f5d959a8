"""Helpers for running Python UDFs over text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 << 20
MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 4096

# Takes non-null texts and returns one sequence per result field, each the same length as the input.
Kernel = Callable[[pa.StringArray], Sequence]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `MAX_BATCH_BYTES`, unless the session already configures a limit.

    Full documents fill Spark's default 64 MB batches, and each task holds several copies of a
    batch: off-heap, in transit and in the Python worker. The batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def map_texts(
    kernel: Kernel,
    schema_ddl: str,
    text: Column | str = "text",
    slice_bytes: int = MAX_SLICE_BYTES,
    slice_rows: int = MAX_SLICE_ROWS,
) -> Column:
    """Apply `kernel` to whole texts and return a struct column with the fields in `schema_ddl`.

    Null is treated as an empty string. Each kernel call receives at most `slice_rows` texts
    totaling at most `slice_bytes`, or a single oversized text, so its memory use does not depend
    on the session's batch size.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            texts = batch.fill_null("")
            for batch_slice in iter_slices(
                texts, pc.binary_length(texts), slice_bytes, slice_rows
            ):
                results = zip(kernel(batch_slice), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    column = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(apply_kernel, schema)(column.cast("string"))


def iter_with_memory_release(
    batches: Iterator[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield the batches unchanged, releasing unused Arrow memory to the OS after each one.

    Spark keeps idle Python workers alive, and each would otherwise retain its peak allocation.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def iter_slices(
    values: pa.Array, sizes: pa.Array, max_size: int, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_rows` values whose `sizes` fit within `max_size`.

    A value larger than `max_size` gets its own slice.
    """
    offsets = lengths_to_offsets(sizes.to_numpy())
    start = 0
    while start < len(values):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield values[start:stop]
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: each start position, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets
