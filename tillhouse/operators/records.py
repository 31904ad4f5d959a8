"""Parse and validate raw CSV records into typed rows.

Spark's built-in CSV parser repairs stray quotes and is lenient with dates and numbers. Quarantining
bad records requires strict parsing, so each record is validated against a regex before it is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillhouse.functions.casts import try_convert
from tillhouse.functions.logic import any_of
from tillhouse.operators.conform import length_violation_reason
from tillhouse.specs import View

PARSE_ERROR = "problem"
PARSE_ERROR_TYPES = ("layout", "value", "length")

# Possessive quantifiers keep matching linear in time and constant in stack depth.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_NUMBER_PATTERN = r"-?[0-9]{1,18}(?:\.[0-9]++)?"

# The required text format for each data type.
_TYPE_PATTERNS = {
    LongType(): _NUMBER_PATTERN,
    DoubleType(): _NUMBER_PATTERN,
    BooleanType(): "[01]",
    TimestampNTZType(): "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def parse_records(
    records: DataFrame, view: View, text_column: str = "line_text"
) -> DataFrame:
    """Parse `text_column` by position into the view's columns, and add a `problem` column.

    `problem` is the first error that applies, or null: `layout` for a stray or unclosed quote or a
    wrong field count, `value` for a field that is invalid for its type, and `length` for text that
    is too long. All parsed columns of an invalid record are null. Empty fields become null, and
    whitespace is not trimmed.
    """
    is_well_formed = F.col(text_column).rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(view.columns) - 1}}}\z"
    )
    raw_columns = {name: f"_raw_{name}" for name in view.columns}
    has_invalid_value = any_of(
        F.isnotnull(raw_columns[name]) & F.isnull(name) for name in view.columns
    )
    parse_error = (
        F.when(F.isnull("_fields"), "layout")
        .when(has_invalid_value, "value")
        .when(length_violation_reason(view).isNotNull(), "length")
    )
    is_valid = F.isnull(PARSE_ERROR)
    return (
        records.withColumn(
            "_fields", F.when(is_well_formed, _split_fields(F.col(text_column)))
        )
        .withColumns(
            {
                name: _unquote_field(F.get("_fields", i))
                for i, name in enumerate(raw_columns.values())
            }
        )
        .withColumns(
            {
                name: _parse_field(F.col(raw_columns[name]), data_type)
                for name, data_type in view.types.items()
            }
        )
        .withColumn(PARSE_ERROR, parse_error)
        .select(
            *records.columns,
            *(F.when(is_valid, F.col(name)).alias(name) for name in view.columns),
            PARSE_ERROR,
        )
    )


def _split_fields(record: Column) -> Column:
    """Split a well-formed record into raw fields, using a plain split if it has no quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.substring(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    is_empty = field.isin("", '""')
    is_quoted = field.startswith('"')
    return F.when(is_empty, None).when(is_quoted, unescaped).otherwise(field)


def _parse_field(field: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return field
    return F.when(
        field.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"),
        try_convert(field, StringType(), data_type),
    )
