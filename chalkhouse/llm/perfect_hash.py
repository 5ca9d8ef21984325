"""A minimal perfect hash of byte strings, built with the hash-and-displace algorithm (Belazzougui et al., 2009)."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chalkhouse.llm.words import GOLDEN_GAMMA, hash_cells, mix64


class PerfectHash:
    """Maps n distinct keys to exactly n slots without collisions.

    Keys are hashed into n buckets. A multi-key bucket stores a seed that maps all of its keys to free
    slots; the largest buckets are placed first. A singleton bucket stores a remaining free slot directly,
    encoded as a negative number.
    """

    def __init__(self, keys: pa.Array) -> None:
        hashes = hash_cells(keys)
        if not 0 < len(np.unique(hashes)) == len(keys):
            raise ValueError("a perfect hash needs at least one key, and none twice")
        self._keys = keys
        self._seeds = np.zeros(len(keys), np.int32)
        self._key_in_slot = np.full(len(keys), -1, np.int32)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        by_bucket = np.argsort(buckets, kind="stable")
        for size in range(bucket_sizes.max(), 1, -1):
            self._place(
                by_bucket[bucket_sizes[by_bucket] == size].reshape(-1, size), hashes
            )
        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(self._key_in_slot < 0)
        self._seeds[buckets[singletons]], self._key_in_slot[free_slots] = (
            -1 - free_slots,
            singletons,
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._keys)).astype(np.int64)

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self._buckets(mix64(hashes + seeds.astype(np.uint64) * GOLDEN_GAMMA))

    def _place(self, pending: np.ndarray, hashes: np.ndarray) -> None:
        """Find a collision-free seed for each pending bucket, given as equal-length rows of key indices.

        When several keys map to the same slot, the first one takes priority.
        """
        for seed in count():
            if not len(pending):
                return
            slots = self._displaced(hashes[pending], np.array([seed]))
            is_first = np.zeros(slots.size, bool)
            is_first[np.unique(slots, return_index=True)[1]] = True
            can_place = (
                is_first.reshape(slots.shape) & (self._key_in_slot[slots] < 0)
            ).all(axis=1)
            self._key_in_slot[slots[can_place]] = pending[can_place]
            self._seeds[self._buckets(hashes[pending[can_place, 0]])] = seed
            pending = pending[~can_place]

    def slots(self, values: pa.Array) -> np.ndarray:
        hashes = hash_cells(values)
        seeds = self._seeds[self._buckets(hashes)]
        return np.where(seeds < 0, -1 - seeds, self._displaced(hashes, seeds))

    def find(self, values: pa.Array) -> np.ndarray:
        """Return each value's index in the keys, or -1 if absent. The candidate key is verified byte by byte."""
        indices = self._key_in_slot[self.slots(values)]
        return np.where(
            pc.equal(self._keys.take(indices), values).to_numpy(zero_copy_only=False),
            indices,
            -1,
        )
