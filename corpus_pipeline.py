"""Five-stage pipeline that turns raw documents into shuffled token ids.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
return rows of their input with every column unchanged, regardless of its name. Empty input produces
empty output, and no stage truncates text.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import queries
from tillhouse.llm.batches import limit_arrow_batch_size
from tillhouse.llm.bpe import encode_texts
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.language import filter_by_language_score, train_language_model
from tillhouse.llm.mix_targets import assign_cyclic_weights
from tillhouse.llm.mixing import CorpusMix
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.training import held_out
from tillhouse.scratch import LOCAL_SCRATCH_ENV_VAR, materialize

# Allow local runs without a checkpoint directory. This fallback is never used on a cluster.
os.environ.setdefault(LOCAL_SCRATCH_ENV_VAR, tempfile.gettempdir())


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier and drop documents that clearly match none of its languages.

    Texts that are null or contain no letters are dropped. Rows with a null `lang` or id are scored
    like any other row.
    """
    limit_arrow_batch_size(spark)
    model = train_language_model(
        docs, docs.filter(~held_out()).select("doc_id", "lang")
    )
    return filter_by_language_score(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping one row with the largest id per group.

    Null text is treated as empty.
    """
    limit_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per SimHash cluster.

    Null text is treated as empty.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows (at most 3x) to match cyclic source weights of 1, 2 and 3.

    The null source sorts last, and texts with no words are dropped. The output is partitioned into
    shuffled shards.
    """
    return CorpusMix(
        docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    ).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids`, with digests of the ids and of the decoded text.

    Null text is treated as empty.
    """
    limit_arrow_batch_size(spark)
    tokens_df = encode_texts(docs, queries.load_standard_bpe(), round_trip=True)
    return tokens_df.select("doc_id", *queries.token_digest_columns(), "ids")


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
