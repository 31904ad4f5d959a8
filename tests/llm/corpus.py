"""Small synthetic corpora for tests. All text is meaningless."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    dict(doc_id=pa.int64(), text=pa.string(), lang=pa.string(), source=pa.string())
)
LABELS_SCHEMA = pa.schema(dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()))

SYLLABLES = {
    "en": ("th", "ing", "wh", "ly", "ea", "ou", "st", "er"),
    "de": ("sch", "ung", "ei", "pf", "ü", "keit", "st", "er"),
    "ru": ("ов", "ни", "ка", "ть", "ще", "ра", "мы", "ло"),
}

# Covers whitespace variants, non-BMP characters, and letters with unusual case mappings.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "a",
        "A b",
        " \t lead and trail \r\n",
        "v\x0bt f\x0cf n\x00l",
    ),
    *(
        "no\N{NO-BREAK SPACE}break \N{LINE SEPARATOR} \x1f \x85",
        "ÉCOLE école İi STRASSE Straße",
    ),
    *(
        "🛒🛒 東京 🛒",
        "e\N{COMBINING ACUTE ACCENT} é",
        "123 456",
        "it's I'LL <|endoftext|>",
    ),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int = 80, lang: str = "en") -> str:
    """Generate random pseudo-words, ten per line, with each line ending in a period."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 10]) + "." for start in range(0, num_words, 10)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    return spark.createDataFrame(_table(rows, DOCUMENTS_SCHEMA)).repartition(partitions)


def write_corpus(
    output_dir: Path, rows: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    pq.write_table(_table(rows, DOCUMENTS_SCHEMA), output_dir / "documents.parquet")
    pq.write_table(_table(labels, LABELS_SCHEMA), output_dir / "labels.parquet")
    return str(output_dir)


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def _table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
