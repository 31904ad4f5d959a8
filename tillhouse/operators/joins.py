"""Join and union helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null

# Maximum Bloom filter size in 64-bit words. More keys only raise the false positive rate.
SIEVE_WORDS = 2**19


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows`, which may be skewed on the join key, to a lookup `table` with few rows per key.

    Spark broadcasts the table only if it estimates it to be small. Otherwise adaptive query
    execution (AQE) splits skewed partitions across tasks. That requires the table to have its own
    shuffle before the join, which an aggregate grouped by the join keys would not have. The
    null-safe comparison used here forces that shuffle; a plain equality does not.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        table = table.filter(all_not_null(*keys))
    right_keys = {key: f"_their_{key}" for key in keys}
    condition = [F.equal_null(key, right_key) for key, right_key in right_keys.items()]
    return rows.join(table.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def split_by_candidate_keys(
    rows: DataFrame, candidate_keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that may match `candidate_keys` and those that definitely do not.

    A Bloom filter of bounded size is broadcast, so `rows` is never shuffled, regardless of the
    number of keys. The first result can contain false positives and still needs an exact join or
    aggregate. All rows with the same key end up in the same result, and null is treated as a value.
    """
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    bit_positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (40, 48, 56)
    )
    bitmask = reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    keys = candidate_keys.select(
        *(F.col(name).cast(rows.schema[name].dataType) for name in on)
    )
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
