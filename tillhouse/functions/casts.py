"""Casts from source data types to the types declared in the warehouse schema."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegralType, StringType

from tillhouse.errors import TypeConversionError

# Extracts the error message raised by `convert` from the exception of a failed Spark job.
_CONVERSION_ERROR_PATTERN = re.compile(
    r"\[USER_RAISED_EXCEPTION\] (\w+ is not a .*?) SQLSTATE", re.DOTALL
)


def try_convert(value: Column, found: DataType, wanted: DataType) -> Column:
    """Convert a value from type `found` to type `wanted`, returning null on failure.

    Conversions to integral types round half away from zero, whereas a plain cast would truncate
    `2.5` and reject the string `1.0`. For booleans, any nonzero number or numeric string is true.
    """
    if isinstance(wanted, IntegralType) and not isinstance(found, IntegralType):
        value = value.try_cast("decimal(38, 0)")
    converted = value.try_cast(wanted.simpleString())
    if isinstance(wanted, BooleanType) and isinstance(found, StringType):
        return F.coalesce(converted, value.try_cast("double") != 0)
    return converted


def convert(name: str, found: DataType, wanted: DataType) -> Column:
    """Like `try_convert`, but fail the job on an invalid value, regardless of ANSI mode."""
    value = F.col(name)
    if found == wanted:
        return value
    message = F.concat(
        F.lit(f"{name} is not a {wanted.simpleString()}: "), value.cast("string")
    )
    error_expr = F.when(value.isNotNull(), F.raise_error(message))
    return F.coalesce(try_convert(value, found, wanted), error_expr).alias(name)


@contextmanager
def reporting_unfit_values() -> Iterator[None]:
    """Re-raise Spark errors caused by `convert` as `TypeConversionError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := _CONVERSION_ERROR_PATTERN.search(str(error)):
            raise TypeConversionError(match[1]) from error
        raise
