"""Read CSV files as raw records, for loads that need strict per-record validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.folders import Folder
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

# Identifies a block: one Spark input split of a file.
_BLOCK_KEY = ["file_name", "block"]


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively and return each record's `file_name`, `line_no` and `line_text`.

    File names are relative to the folder. A file's first line is always record 1; after that, a
    line feed ends a record unless it is inside quotes. Spark skips empty files and files whose
    names start with `_` or `.`.

    A file with an unclosed quote cannot be split into records. Each of its lines is returned as a
    separate record, so at least one has an odd number of quotes and is malformed.

    A line's quote state depends on all preceding lines. Quotes are counted per block, and only the
    block totals are accumulated per file, so no single task has to process a whole file.
    """
    lines_df = materialize(_read_lines_with_quote_counts(spark, folder))
    line_no = F.col("records_before") + _record_start_count()
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "lines", "line")))
    return (
        lookup_join(lines_df, _compute_block_states(lines_df), _BLOCK_KEY)
        .groupBy("file_name", line_no.alias("line_no"))
        .agg(F.array_join(sorted_lines["line"], "\n").alias("line_text"))
    )


def _read_lines_with_quote_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line with its `quotes` count and per-block running counts `lines` and `even_lines`.

    A line is even if it is preceded by an even number of quotes within its block.
    """
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    lines_df = reader.text(folder).select(
        _relative_file_name(Folder(spark, folder)).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    block_window = Window.partitionBy(_BLOCK_KEY).orderBy("place")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_header = (F.col("block") == 0) & (F.col("lines") == 1)
    is_even = (F.sum("quotes").over(running_window) - F.col("quotes")) % 2 == 0
    return (
        lines_df.withColumn("lines", F.count("*").over(running_window))
        .withColumn(
            "quotes", F.when(is_header, 0).otherwise(F.regexp_count("line", F.lit('"')))
        )
        .withColumn("is_even", is_even)
        .withColumn("even_lines", F.count_if("is_even").over(running_window))
        .drop("place", "is_even")
    )


def _compute_block_states(lines_df: DataFrame) -> DataFrame:
    """Compute `records_before`, `starts_quoted` and the file-level `is_unclosed` flag per block."""
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    line_counts = [F.max(name).alias(name) for name in ("lines", "even_lines")]
    return (
        lines_df.groupBy(_BLOCK_KEY)
        .agg(F.sum("quotes").alias("quotes"), *line_counts)
        .withColumn("is_unclosed", F.sum("quotes").over(file_window) % 2 == 1)
        .withColumn(
            "starts_quoted",
            (F.sum("quotes").over(running_window) - F.col("quotes")) % 2 == 1,
        )
        .withColumn(
            "records_before",
            F.sum(_record_start_count()).over(running_window) - _record_start_count(),
        )
        .select(*_BLOCK_KEY, "is_unclosed", "starts_quoted", "records_before")
    )


def _record_start_count() -> Column:
    """Count the records that start within the first `lines` lines of a block."""
    return (
        F.when(F.col("is_unclosed"), F.col("lines"))
        .when(F.col("starts_quoted"), F.col("lines") - F.col("even_lines"))
        .otherwise(F.col("even_lines"))
    )


def _relative_file_name(folder: Folder) -> Column:
    # Spark reports the path as a URI, where `+` is literal. Escape it so it is not decoded as a space.
    path = F.parse_url("_metadata.file_path", F.lit("PATH"))
    decoded_path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded_path, F.lit(len(folder.absolute_path()) + 2))
