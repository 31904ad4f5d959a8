"""Hashed character n-gram features, as presence indicators or counts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Longer texts are read in overlapping windows of this many characters, to bound memory.
WINDOW = 1 << 18

# The 32-bit golden ratio constant, the standard multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of `shortest` to `longest` characters into `2 ** bits` buckets."""

    shortest: int
    longest: int
    bits: int

    @property
    def bucket_count(self) -> int:
        return 1 << self.bits

    def present_in(self, text: str) -> np.ndarray:
        """Return the sorted distinct buckets of the whole text, lowercased and space-padded."""
        buckets = np.empty(0, np.uint32)
        for window in self._windows(text):
            buckets = sorted_distinct(np.append(buckets, window))
        return buckets

    def counted_in(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the same buckets as `present_in`, along with the n-gram count of each."""
        windows = (
            np.unique(window, return_counts=True) for window in self._windows(text)
        )
        buckets, counts = next(windows)
        for window_buckets, window_counts in windows:
            buckets, inverse = np.unique(
                np.append(buckets, window_buckets), return_inverse=True
            )
            counts = np.bincount(inverse, np.append(counts, window_counts)).astype(
                np.int64
            )
        return buckets, counts

    def _windows(self, text: str) -> Iterator[np.ndarray]:
        """Yield the bucket of every n-gram, grouped by the window in which it starts."""
        padded = f" {text.lower()} ".replace("\n", " ")
        for start in range(0, len(padded), WINDOW):
            code_points = to_code_points(
                padded[start : start + WINDOW + self.longest - 1]
            )
            yield np.concatenate(
                [buckets[:WINDOW] for buckets in self._buckets_by_length(code_points)]
            )

    def _buckets_by_length(self, code_points: np.ndarray) -> list[np.ndarray]:
        buckets = []
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for length in range(1, self.longest + 1):
            prefix_hashes = hashes[:-1]
            hashes = (
                (prefix_hashes ^ (prefix_hashes >> 15)) + code_points[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length >= self.shortest:
                buckets.append(hashes >> (32 - self.bits))
        return buckets


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Maps the hash buckets that a model uses to the columns of its matrices."""

    ngrams: NgramHasher
    buckets: np.ndarray

    def __len__(self) -> int:
        return len(self.buckets)

    def has(self, buckets: np.ndarray) -> np.ndarray:
        return self._numbers.take(buckets) > 0

    def columns_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return the column indices of `buckets`, skipping any that are out of vocabulary."""
        column_numbers = self._numbers.take(buckets)
        return column_numbers[column_numbers > 0] - 1

    @cached_property
    def _numbers(self) -> np.ndarray:
        column_numbers = np.zeros(self.ngrams.bucket_count, np.int32)
        column_numbers[self.buckets] = np.arange(1, len(self) + 1)
        return column_numbers


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values.

    Equivalent to `np.unique`, which hashes integers and is several times slower on them.
    """
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
