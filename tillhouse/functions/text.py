"""String comparison helpers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: str | Column) -> Column:
    """Uppercase ASCII letters only. `upper` would also map the German sharp s to `SS`."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)
