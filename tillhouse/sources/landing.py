"""The landing zone, which stores each view's latest full extract as plain CSV files.

The dialect is RFC 4180 with a header. An empty field is null and `""` is an empty string, so all
values round-trip, including surrounding whitespace and line breaks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.folders import Folder
from tillhouse.functions.dates import utc_now
from tillhouse.operators.conform import validate_column_count
from tillhouse.specs import layout

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # This defaults to NUL, which would cause NUL characters to be dropped from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable, so each file is read by a single task.
RECORDS_PER_FILE = 1_000_000

# Prefix of the subfolder used when an earlier application has already landed files for the view.
RUN_FOLDER_PREFIX = "run-"


def read_csv(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read CSV files as string columns, mapped by position.

    A record with the wrong number of fields fails any job that reads all the columns.
    """
    # Spark reads every field equal to `nullValue` as null, even if quoted. A random sentinel that
    # appears in no file ensures that only unquoted empty fields become null.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.schema(layout(**dict.fromkeys(columns, StringType()))).csv(
        list(paths)
    )


class LandingZone:
    """An application's landing path for one view, overwritten by each of its extracts.

    The view's landing folder is used directly if it does not exist yet.
    Otherwise a new subfolder is used, because the library never deletes files written by an earlier
    application.
    """

    def __init__(self, folder: Folder, columns: Sequence[str]) -> None:
        self._spark, self._columns = folder.spark, columns
        self.path = _claim_landing_folder(folder.spark, folder.path).path

    def replace(self, df: DataFrame) -> None:
        """Overwrite the extract with `df` as uncompressed CSV, using its column names as the header."""
        validate_column_count(df, self._columns)
        _format_timestamps(df).write.mode("overwrite").options(
            **CSV_OPTIONS,
            compression="none",
            timestampFormat=TIME_FORMAT,
            maxRecordsPerFile=RECORDS_PER_FILE,
        ).csv(self.path)

    def read(self) -> DataFrame:
        """Read all files in the landing path as string columns."""
        return read_csv(self._spark, [self.path], self._columns)


def list_superseded_extracts(folder: Folder) -> list[str]:
    """List the files and subfolders in a view's landing folder that predate its latest extract."""
    names = folder.names()
    latest_run = max(
        (name for name in names if name.startswith(RUN_FOLDER_PREFIX)), default=None
    )
    return [(folder / name).path for name in names if latest_run and name != latest_run]


def _format_timestamps(df: DataFrame) -> DataFrame:
    """Cast `timestamp_ntz` columns to strings, as no format pattern trims trailing fractional zeros."""
    positional_names = [f"_{index}" for index in range(len(df.columns))]
    string_casts = {
        name: F.col(name).cast("string")
        for name, (_, dtype) in zip(positional_names, df.dtypes)
        if dtype == "timestamp_ntz"
    }
    return df.toDF(*positional_names).withColumns(string_casts).toDF(*df.columns)


@cache
def _claim_landing_folder(spark: SparkSession, path: str) -> Folder:
    folder = Folder(spark, path)
    if folder.exists():
        return (
            folder
            / f"{RUN_FOLDER_PREFIX}{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
    return folder
