"""Leaving out of a fact's merge the transactions that a snapshot merely sends again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import any_of, all_not_null
from tillhouse.operators.delivery import MergeSource
from tillhouse.operators.joins import split_by_candidate_keys, union_by_name
from tillhouse.operators.matching import (
    KEY_GROUP,
    CANDIDATES,
    candidate_columns,
    with_match_key,
)
from tillhouse.scratch import COMPACT_CODEC, materialize
from tillhouse.specs import Target

# Two unrelated hashes, of 64 and 32 bits, make up the digest of a row.
_HASH_FUNCTIONS = {"_long_hash": F.xxhash64, "_short_hash": F.hash}


def skip_unchanged_groups(
    delivery: MergeSource, stored: DataFrame, target: Target
) -> tuple[DataFrame, DataFrame]:
    """The offers that may insert or change a row, and all stored rows that match them.

    Only a count and a 96-bit digest of each group of keys are shuffled. A group is left out if
    nothing is offered for it, or if each of its keys has one offer and both sides agree in count
    and digest. The others stay whole, to be compared value by value.
    """
    first = {
        name: F.get(CANDIDATES, 0)[name]
        for name in candidate_columns(delivery.rows, target)
    }
    sent = delivery.offers.withColumns(first).withColumn(KEY_GROUP, delivery.group)
    matchable = stored.filter(all_not_null(*target.match_on))
    known = with_match_key(matchable, target).withColumn(KEY_GROUP, delivery.group)

    is_single = (F.array_size(CANDIDATES) == 1).alias("_is_single")
    digest = _digest_columns(target)
    sides = [
        sent.select(KEY_GROUP, *digest, F.lit(1).alias("_surplus"), is_single),
        known.select(KEY_GROUP, *digest, F.lit(-1).alias("_surplus")),
    ]
    balances = (
        union_by_name(sides)
        .groupBy(KEY_GROUP)
        .agg(
            *(F.bit_xor(name).alias(name) for name in _HASH_FUNCTIONS),
            F.sum("_surplus").alias("_surplus"),
            F.bool_and("_is_single").alias("_is_single"),
        )
    )
    is_uneven = any_of(F.col(name) != 0 for name in (*_HASH_FUNCTIONS, "_surplus"))
    is_open = F.isnotnull("_is_single") & (is_uneven | ~F.col("_is_single"))
    wanted = materialize(balances.filter(is_open).select(KEY_GROUP), COMPACT_CODEC)
    # Both sides pass the same sieve, so a group that slips through does so with all of its rows.
    return (
        split_by_candidate_keys(sent, wanted, [KEY_GROUP])[0].select(
            delivery.offers.columns
        ),
        split_by_candidate_keys(known, wanted, [KEY_GROUP])[0].select(stored.columns),
    )


def _digest_columns(target: Target) -> list[Column]:
    # The hashes skip nulls, so they are also told where these are.
    values = [*target.match_on, *target.tracked, *map(F.isnull, target.tracked)]
    return [digest(*values).alias(name) for name, digest in _HASH_FUNCTIONS.items()]
