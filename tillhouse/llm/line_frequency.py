"""Detect boilerplate lines (menus, footers, notices) repeated across a host's documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.rows import row_key
from tillhouse.llm.words import WHITESPACE_PATTERN
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize


@dataclass(frozen=True)
class LineFrequencyLimits:
    """Per-host document frequency thresholds above which a line is removed.

    Attributes:
        most_share: Maximum fraction of a host's documents that a line may appear in.
        most_documents: Maximum number of a host's documents that a line may appear in.
        always_allowed: Lines in at most this many documents are always kept, which protects
            small hosts.
    """

    most_share: float = 0.01
    most_documents: int = 10_000
    always_allowed: int = 3

    def allowed(self, host_doc_count: Column) -> Column:
        limit = F.least(host_doc_count * self.most_share, F.lit(self.most_documents))
        return F.greatest(limit, F.lit(self.always_allowed))


def split_lines(text: Column | str) -> Column:
    """Split a text into lines. A null text yields one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def normalise_line(line: Column | str) -> Column:
    """Lowercase a line, replace each number with `0`, and collapse whitespace."""
    digits_masked = F.regexp_replace(F.lower(line), "[0-9]+", "0")
    return F.trim(
        F.regexp_replace(digits_masked, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )


def find_frequent_lines(
    docs: DataFrame, host_col: str, limits: LineFrequencyLimits
) -> DataFrame:
    """Return the `line_numbers` and total `words` of each document's lines that exceed the limits.

    The result is keyed by `row_key(host_col)` and omits documents with no such lines. Lines are
    zero-indexed and compared by a 64-bit hash of their normalised form; blank lines are ignored.
    Null is treated as a regular host, and duplicate rows count as one document. Lines are shuffled
    only as hashes and are aggregated per document first, so a common line does not cause skew.
    """
    exploded = docs.select(
        row_key(host_col),
        F.col(host_col).alias("host"),
        F.posexplode(split_lines("text")),
    ).withColumn("col", normalise_line("col"))
    lines = materialize(
        exploded.select(
            "row_key",
            "host",
            F.col("pos").alias("number"),
            F.xxhash64("col").alias("line"),
            F.when(F.col("col") != "", F.size(F.split("col", " "))).alias("words"),
        )
    )
    non_blank_lines = lines.filter(F.isnotnull("words"))
    host_counts = lines.groupBy("host").agg(
        F.count_distinct("row_key").alias("host_documents")
    )
    line_counts = non_blank_lines.groupBy("host", "line").agg(
        F.count_distinct("row_key").alias("documents")
    )
    candidate_lines = line_counts.filter(F.col("documents") > limits.always_allowed)
    frequent_lines = materialize(
        lookup_join(candidate_lines, host_counts, "host", match_nulls=True)
        .filter(F.col("documents") > limits.allowed(F.col("host_documents")))
        .select("host", "line")
    )
    return (
        lookup_join(
            non_blank_lines,
            frequent_lines,
            ["host", "line"],
            "left_semi",
            match_nulls=True,
        )
        .dropDuplicates(["row_key", "number"])
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_list("number")).alias("line_numbers"),
            F.sum("words").alias("words"),
        )
    )


def remove_lines(text: Column | str, line_numbers: Column | str) -> Column:
    """Remove the given lines from a text, in time linear in the text's length."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    # The single-element array binds the lines to a lambda variable, so the text is split only once.
    return F.transform(F.array(split_lines(text)), join_remaining_lines)[0]
