"""Mix sources by target weight into shuffled shards, using only Spark SQL.

Each source's documents are concatenated in random order. That stream is repeated until it reaches
the source's target and is split into blocks with a fixed word count. A splitting tree divides each
source's exact quota of blocks among the shards. Each shard then takes its own range of a random
permutation of each source's blocks and shuffles them. All randomness comes from hashes, so the
result is deterministic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.mix_targets import with_target_sizes
from tillhouse.llm.rows import deduplicate_and_join, row_key
from tillhouse.llm.splitting_tree import split_quotas, repartition_for_explode
from tillhouse.llm.words import word_count
from tillhouse.scratch import materialize

# Running totals use 2 ** LANE_BITS hash buckets per source, so no task processes a whole source.
LANE_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Size and sharding settings for a corpus mix.

    Attributes:
        share: Size of the mix, as a multiple of the total word count of the documents.
        most_epochs: Maximum number of passes over any source.
        block_words: Number of words per block; only a source's last block may be shorter.
        shard_words: Approximate maximum number of words per shard, which sets the shard count.
        least_shards: Minimum number of shards.
        seed: Random seed for sampling and shuffling.
    """

    share: float = 1.0
    most_epochs: int = 3
    block_words: int = 1_024
    shard_words: int = 8_000_000
    least_shards: int = 16
    seed: int = 0


class CorpusMix:
    """A mix of `docs` by `source`, weighted by `weights`, a table of `source` and `weight`.

    Null is treated as a regular source. Sources without a positive weight are excluded, and the
    weights of a source listed more than once are summed. Sizes are word counts of the untruncated
    text; null and empty texts have size 0 and are never sampled. Every row is a separate document,
    including duplicates and rows with a null id. Other columns are ignored, and empty input yields
    empty output.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
    ) -> None:
        self._docs, self._recipe = docs, recipe
        # Wrap the source in a struct to make it a null-safe join and grouping key.
        source = F.struct(F.col("source").cast("string").alias("name")).alias("source")
        size = word_count("text").alias("size")
        doc_sizes = materialize(docs.select(row_key("source"), source, size))
        source_weights = (
            weights.filter(F.col("weight") > 0).groupBy(source).agg(F.sum("weight"))
        )
        sources = materialize(
            doc_sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights.toDF("source", "weight"), "source", "left")
            .withColumn(
                "weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
            )
        )
        sources = with_target_sizes(sources, recipe.share, recipe.most_epochs)
        self._sources = sources.withColumn(
            "stream_words", F.round("target").cast("long")
        )
        (total_words,) = self._sources.agg(F.sum("stream_words")).first()
        self.shards = max(
            math.ceil((total_words or 0) / recipe.shard_words), recipe.least_shards
        )
        self._placed = materialize(
            self._end_to_end(doc_sizes, "row_key", F.col("size"))
        )

    def blocks(self) -> DataFrame:
        """Return the `shard` of each `block` of each `source`, and its `position` in that shard."""
        return self._blocks().withColumn("source", F.col("source.name"))

    def spans(self) -> DataFrame:
        """Return the mix as spans of `words` words of `doc_id`, starting at `first_word`.

        `first_word` is zero-based. Read each shard ordered by `position` and `offset`.
        """
        return self._spans().select(
            "shard",
            "position",
            "offset",
            "row_key.doc_id",
            "epoch",
            "first_word",
            "words",
        )

    def report(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target` and words sampled (`taken`).

        For each source, `taken` sums to the rounded target.
        """
        join_keys = ["source", "start", "size"]
        sampled_words = (
            self._spans().groupBy(join_keys).agg(F.sum("words").alias("taken"))
        )
        return self._placed.join(sampled_words, join_keys, "left").select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            F.col("source.name").alias("source"),
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole `docs` rows, including repeats, one sorted partition per shard.

        Each document is placed at the position of its middle word, so a source deviates from its
        target by at most half a document.
        """
        midpoint_offset = F.shiftright("size", 1) - F.col("first_word")
        midpoint_spans = self._spans().filter(
            midpoint_offset.between(0, F.col("words") - 1)
        )
        return (
            deduplicate_and_join(self._docs, row_key("source"), midpoint_spans)
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("position", "offset")
            .select("row.*")
        )

    def _blocks(self) -> DataFrame:
        quota = F.ceil(F.col("stream_words") / self._recipe.block_words).alias("quota")
        shard_ranges = split_quotas(
            self._sources.select("source", quota), self.shards, self._recipe.seed
        )
        draw_index = F.explode(
            F.sequence("first", F.col("first") + F.col("count") - 1)
        ).alias("draw")
        shuffle_window = Window.partitionBy("shard").orderBy(
            self._luck("draw", "source"), "source"
        )
        draws = materialize(
            repartition_for_explode(shard_ranges, "shard")
            .select("shard", "source", draw_index)
            .withColumn("position", F.row_number().over(shuffle_window) - 1)
        )
        permuted = self._end_to_end(draws, "draw", F.lit(1))
        return permuted.select(
            "source", F.col("start").alias("block"), "shard", "position"
        )

    def _spans(self) -> DataFrame:
        """Return one row for each block that each copy of a document overlaps."""
        block_words = self._recipe.block_words
        doc_start = F.col("start") + F.col("epoch") * F.col("source_size")
        doc_end = F.least(doc_start + F.col("size"), "stream_words")
        last_epoch = _integer_divide(
            F.col("stream_words") - F.col("start") - 1, F.col("source_size")
        )
        block_ids = F.sequence(
            _integer_divide(doc_start, F.lit(block_words)),
            _integer_divide(doc_end - 1, F.lit(block_words)),
        )
        block_start = F.col("block") * block_words
        span_start = F.greatest(doc_start, block_start)
        return (
            self._placed.filter(
                (F.col("size") > 0) & (F.col("start") < F.col("stream_words"))
            )
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
            .withColumn("block", F.explode(block_ids))
            .withColumns(
                {
                    "offset": span_start - block_start,
                    "first_word": span_start - doc_start,
                    "words": F.least(doc_end, block_start + block_words) - span_start,
                }
            )
            .join(self._blocks(), ["source", "block"])
        )

    def _end_to_end(self, df: DataFrame, id_col: str, size: Column) -> DataFrame:
        """Add each row's `start` offset in a random ordering of its source, plus source stats."""
        df = df.withColumn("luck", self._luck("source", id_col))
        df = df.withColumn("lane", F.shiftright("luck", 64 - LANE_BITS))
        buckets = df.groupBy("source", "lane").agg(F.sum(size).alias("lane_size"))
        bucket_start = _exclusive_running_sum(F.col("lane_size"), ["source"], ["lane"])
        buckets = buckets.withColumn("lane_start", bucket_start).join(
            self._sources, "source"
        )
        offset_in_bucket = _exclusive_running_sum(
            size, ["source", "lane"], ["luck", id_col]
        )
        return (
            df.join(buckets, ["source", "lane"])
            .withColumn("start", F.col("lane_start") + offset_in_bucket)
            .drop("luck", "lane", "lane_size", "lane_start")
        )

    def _luck(self, *columns: str) -> Column:
        return F.xxhash64(F.lit(self._recipe.seed), *columns)


def _exclusive_running_sum(
    size: Column, partition_cols: list[str], order_cols: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(size).over(window) - size


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
