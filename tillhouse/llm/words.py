"""Whitespace tokenisation: a word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Long texts are tokenised in chunks of this size, since a word list takes ten times the memory.
WORD_CHUNK_BYTES = 1 << 20

_WORD_BOUNDARY_PATTERN = re.compile(rf"{WHITESPACE_PATTERN}|\Z".encode())


def word_count(text: Column | str) -> Column:
    """Return the number of words as a long, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield all words of a UTF-8 text in order, as lists of bounded length."""
    start = 0
    while start < len(text):
        stop = _WORD_BOUNDARY_PATTERN.search(text, start + WORD_CHUNK_BYTES).end()
        yield text[start:stop].split()
        start = stop
