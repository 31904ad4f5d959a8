"""Heuristic filters that reject short, repetitive and mostly boilerplate documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts
from tillhouse.llm.line_frequency import (
    LineFrequencyLimits,
    find_frequent_lines,
    remove_lines,
)
from tillhouse.llm.rows import row_key
from tillhouse.operators.joins import lookup_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    Attributes:
        least_words: Minimum word count.
        most_repeat_percent: Maximum percentage of words in n-grams repeated within the text.
        lines: Per-host frequency limits for boilerplate line removal.
        least_words_left: Minimum fraction of words that must remain after boilerplate removal.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    lines: LineFrequencyLimits = LineFrequencyLimits()
    least_words_left: float = 0.5


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, remove boilerplate lines, and flag which rows to keep.

    Returns `doc_id` and these columns computed on the original text: `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier one), `n_repeat_words`
    (words in a trigram that occurs more than once) and `base_failed`. Also returns `kept`,
    `removed_lines`, `removed_words` and the cleaned `text`, which is shuffled only if the caller
    selects it.

    Texts are never truncated. A null text is treated as empty, so all its metrics are 0. Null hosts
    are grouped as one host. Duplicate rows count as one document and get the same result; different
    texts are separate documents even if their ids are null or equal. Other columns are ignored, and
    empty input yields empty output.
    """
    metrics = map_texts(
        _compute_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    docs_with_metrics = docs.select(row_key(host), "text", metrics.alias("measures"))
    joined = lookup_join(
        docs_with_metrics.select("row_key", "text", "measures.*"),
        find_frequent_lines(docs, host, rules.lines),
        "row_key",
    )
    total_words = F.col("n_words")
    removed_words = F.coalesce("words", F.lit(0))
    line_numbers = F.coalesce("line_numbers", F.array().cast("array<int>"))
    too_repetitive = (
        100 * F.col("n_repeat_words") > rules.most_repeat_percent * total_words
    )
    base_failed = (total_words < rules.least_words) | too_repetitive
    too_much_boilerplate = (
        total_words - removed_words < rules.least_words_left * total_words
    )
    return joined.select(
        "row_key.doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_much_boilerplate).alias("kept"),
        F.size(line_numbers).cast("long").alias("removed_lines"),
        removed_words.alias("removed_words"),
        remove_lines("text", line_numbers).alias("text"),
    )


def _compute_metrics(texts: pa.StringArray) -> list:
    """Compute the `METRIC_COLUMNS` for each text."""
    tokens = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(tokens.flatten()).to_numpy()
    is_word = lengths > 0
    words = tokens.flatten().filter(is_word)
    doc_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    return [
        np.bincount(doc_indices, minlength=len(texts)),
        np.bincount(doc_indices, lengths[is_word], len(texts)).astype(np.int64),
        pc.count_substring_regex(texts, SYMBOL_PATTERN),
        list(map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist())),
        np.bincount(
            doc_indices[_in_repeated_window(words, doc_indices)], minlength=len(texts)
        ),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: pa.StringArray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that is repeated within their document."""
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    end_doc_indices = doc_indices[WINDOW_WORDS - 1 :]
    starts = np.flatnonzero(doc_indices[: len(end_doc_indices)] == end_doc_indices)

    # Build n-gram ids one word at a time, which avoids collisions. Unique prefixes are dropped.
    ngram_ids = doc_indices[starts]
    for offset in range(WINDOW_WORDS):
        extended_ids = pa.array(
            ngram_ids.astype(np.int64) * vocab_size + word_ids[starts + offset]
        )
        ngram_ids = extended_ids.dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]

    is_covered = np.zeros(len(words), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[starts + offset] = True
    return is_covered
