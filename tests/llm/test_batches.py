"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest

from tillhouse.llm.batches import (
    MAX_BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
)


@pytest.fixture(autouse=True)
def no_batch_size(spark):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    yield
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def test_limits_batch_size_without_truncating_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    limit_arrow_batch_size(spark)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "lpad(id, 100000, 'x') AS text"
    )
    batch_sizes = [
        row.size for row in texts_df.mapInArrow(measure_batches, "size long").collect()
    ]
    assert (
        sum(batch_sizes) == 20_000_000 and max(batch_sizes) <= MAX_BATCH_BYTES + 100_000
    )


def test_preserves_explicitly_configured_batch_size(spark):
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
