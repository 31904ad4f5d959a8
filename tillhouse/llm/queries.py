"""Entry points that run each operator on a corpus directory with our production parameters.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`) and, for quality and
toxicity scoring, `labels.parquet` (`doc_id`, `quality`, `toxic`). Models are trained on two thirds
of the ids; the rest are flagged as `held_out` in the results so that accuracy can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import limit_arrow_batch_size
from tillhouse.llm.bpe import ByteBpe, encode_texts
from tillhouse.llm.exact_dedup import group_exact_duplicates
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mix_targets import assign_cyclic_weights
from tillhouse.llm.mixing import CorpusMix
from tillhouse.llm.personal_data import PII_KINDS, find_personal_data
from tillhouse.llm.quality_model import score_quality, train_quality_model
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tillhouse.llm.training import held_out

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (1, 2, 3)
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus and limit the session's Arrow batch size for passing full texts to Python."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def load_standard_bpe(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the 50,000-token vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return ByteBpe.from_rank_file(os.path.join(directory, RANK_FILE))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read_documents(spark, corpus_dir)
    model = train_toxicity_model(
        docs, _read_training_labels(spark, corpus_dir, "toxic")
    )
    return _with_prediction(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Mix the sources with round-robin weights 1, 2 and 3 and report words sampled per document."""
    docs = read_documents(spark, corpus_dir)
    return CorpusMix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of every document."""
    docs = read_documents(spark, corpus_dir)
    model = train_language_model(
        docs, docs.filter(~held_out()).select("doc_id", "lang")
    )
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List every document's PII spans. Per-kind counts and the digest exclude obfuscated spans."""
    detections = find_personal_data(read_documents(spark, corpus_dir))
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text."""
    docs = read_documents(spark, corpus_dir)
    tokens = encode_texts(docs, load_standard_bpe(tokenizer_dir), round_trip=True)
    return tokens.select("doc_id", *token_digest_columns())


def token_digest_columns() -> list[Column]:
    """Return the `n_tokens`, `ids_sha256` and `decoded_sha256` columns for a round-trip result."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for quality."""
    docs = read_documents(spark, corpus_dir)
    model = train_quality_model(
        docs, _read_training_labels(spark, corpus_dir, "quality")
    )
    return _with_prediction(score_quality(docs, model), QUALITY_THRESHOLD)


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Give every document its SimHash and the smallest id among its near duplicates."""
    groups = group_near_duplicates(
        read_documents(spark, corpus_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map every document to the canonical id among the documents with identical text."""
    return group_exact_duplicates(read_documents(spark, corpus_dir))


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Check every document against the length, repetition and per-source boilerplate rules."""
    return apply_quality_rules(read_documents(spark, corpus_dir), host="source").drop(
        "text"
    )


def license_notices(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return every document's best-matching license and all its notices with their spans."""
    formatted_notices = F.transform(
        "notices",
        lambda notice: F.concat_ws(
            ":", notice["license"], notice["start"], notice["end"]
        ),
    )
    scanned = scan_licenses(read_documents(spark, corpus_dir))
    return scanned.withColumn("notices", F.array_join(formatted_notices, ","))


def _read_training_labels(
    spark: SparkSession, corpus_dir: str, label: str
) -> DataFrame:
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    return labels.filter(~held_out()).select("doc_id", label)


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)
