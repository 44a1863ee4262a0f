"""A cuckoo filter over 64-bit hashes, filled and probed with NumPy."""

from __future__ import annotations

import numpy as np

SLOTS = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)


class CuckooFilter:
    """Approximate set with deletion: 16-bit tags in buckets of four.

    A hash belongs in either of two buckets, each of which follows from the other and
    the tag. ``has`` never misses a hash that was added; it may take a few in ten
    thousand others for one. Only delete what was added.
    """

    def __init__(self, buckets: int, table: bytes | None = None):
        if buckets & (buckets - 1):
            raise ValueError("the number of buckets must be a power of two")
        self.mask = np.uint64(buckets - 1)
        self.table = (np.zeros((buckets, SLOTS), np.uint16) if table is None
                      else np.frombuffer(table, np.uint16).reshape(buckets, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tags = (hashes >> np.uint64(48)).astype(np.uint16)
        return np.where(tags == 0, np.uint16(1), tags), hashes & self.mask

    def _other(self, bucket: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return bucket ^ ((tags.astype(np.uint64) * _MIX >> np.uint64(20)) & self.mask)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        tags, first = self._places(hashes)
        second = self._other(first, tags)
        return ((self.table[first] == tags[:, None]) | (self.table[second] == tags[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray, moves: int = 500) -> bool:
        """Add all hashes; False if some found no room, after which the filter can't be used."""
        tags, bucket = self._places(hashes)
        for turn in range(moves):
            order = np.argsort(bucket, kind="stable")
            tags, bucket = tags[order], bucket[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = self.table[bucket] == 0
            fits = rank < free.sum(axis=1)
            slot = np.argmax(np.cumsum(free[fits], axis=1) == rank[fits][:, None] + 1, axis=1)
            self.table[bucket[fits], slot] = tags[fits]
            tags, bucket = tags[~fits], bucket[~fits]
            if not len(tags):
                return True
            if turn:  # both buckets are full: the newcomer takes a slot, and the tag there moves on
                one = np.unique(bucket, return_index=True)[1]
                at = (bucket[one], np.full(len(one), turn % SLOTS))
                tags[one], self.table[at] = self.table[at], tags[one].copy()
            bucket = self._other(bucket, tags)
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Take out one tag for each hash, all of which were added before."""
        for tag, first in zip(*self._places(hashes)):
            for bucket in (first, self._other(np.array([first]), np.array([tag]))[0]):
                found = np.flatnonzero(self.table[bucket] == tag)
                if len(found):
                    self.table[bucket, found[0]] = 0
                    break
