"""Boolean predicates over any number of columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with SQL `OR`. Returns false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, map(F.isnotnull, columns))
