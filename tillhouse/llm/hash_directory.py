"""The directory of an extendible hash index (Fagin et al., "Extendible Hashing", 1979)."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass(frozen=True, eq=False)
class HashDirectory:
    """Maps the leading `depth` bits of a key to its bucket.

    A bucket holds all keys with a given prefix, whose length is the bucket's local depth. The
    bucket id is a 1 bit followed by that prefix, so bucket 1 covers all keys and bucket `b` splits
    into `2b` and `2b + 1`.
    """

    slots: np.ndarray = field(default_factory=lambda: np.ones(1, np.int32))

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The distinct bucket ids, in key order."""
        return self.slots[np.diff(self.slots, prepend=0) != 0]

    def buckets_of(self, keys: np.ndarray, key_bits: int) -> np.ndarray:
        return self.slots[keys >> (key_bits - self.depth)]

    def owners(self, owner_count: int) -> np.ndarray:
        """Map each bucket id to an owner task, dividing buckets evenly into contiguous ranges."""
        buckets = self.buckets
        bucket_owners = np.zeros(2 * len(self.slots), np.int32)
        bucket_owners[buckets] = np.arange(len(buckets)) * owner_count // len(buckets)
        return bucket_owners

    def grown(self, loads: np.ndarray, capacity: int) -> HashDirectory:
        """Return a directory with buckets split until none exceeds `capacity`.

        `loads` holds the load for each key prefix of a fixed length, which also caps the bucket
        depth. The directory doubles whenever a bucket that needs splitting has only one slot.
        """
        slots = self.slots
        while True:
            slot_loads = loads.reshape(len(slots), -1).sum(axis=1)
            bucket_width = np.bincount(slots)[slots]
            exceeds_capacity = np.bincount(slots, slot_loads)[slots] > capacity
            if (should_split := exceeds_capacity & (bucket_width > 1)).any():
                in_upper_half = (
                    np.arange(len(slots)) % bucket_width >= bucket_width // 2
                )
                slots = np.where(should_split, 2 * slots + in_upper_half, slots)
            elif exceeds_capacity.any() and len(slots) < len(loads):
                slots = slots.repeat(2)
            else:
                return HashDirectory(slots)
