"""A cuckoo filter over 64-bit hashes: a set that may also say yes to a few hashes it does not hold.

A hash leaves a 16-bit mark in one of two buckets; each bucket follows from
the other and the mark, so a mark can move without its hash, and be deleted.
All operations take whole arrays.  A filter has a fixed size of 1 MB.
"""

from __future__ import annotations

import numpy as np

from tagtally.llm.words import mix

BUCKETS, SLOTS = 1 << 17, 4
FULL = 400_000  # hashes a filter should hold at most, three quarters of its slots


class CuckooFilter:
    def __init__(self, data: bytes | None = None):
        self.marks = np.frombuffer(data, np.uint16).reshape(BUCKETS, SLOTS).copy() if data else np.zeros((BUCKETS, SLOTS), np.uint16)

    def to_bytes(self) -> bytes:
        return self.marks.tobytes()

    @staticmethod
    def _mark(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mark (never 0) and first bucket of each hash."""
        drawn = mix(hashes)
        return np.maximum(drawn >> np.uint64(48), np.uint64(1)).astype(np.uint16), (drawn % np.uint64(BUCKETS)).astype(np.int64)

    @staticmethod
    def _other(bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(mark.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, bucket = self._mark(hashes)
        return ((self.marks[bucket] == mark[:, None]) | (self.marks[self._other(bucket, mark)] == mark[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Insert distinct hashes that the set does not hold yet."""
        mark, bucket = self._mark(hashes)
        rng = np.random.default_rng(0)
        for _ in range(2000):
            if not len(mark):
                return
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = self.marks[bucket] == 0
            fits = rank < free.sum(axis=1)
            slot = (free & (free.cumsum(axis=1) == rank[:, None] + 1)).argmax(axis=1)
            self.marks[bucket[fits], slot[fits]] = mark[fits]
            # of those left, one a bucket drives out a mark; all that have no place go to their other bucket
            mark, bucket = mark[~fits], bucket[~fits]
            one = np.unique(bucket, return_index=True)[1]
            slot = rng.integers(0, SLOTS, len(one))
            mark[one], self.marks[bucket[one], slot] = self.marks[bucket[one], slot], mark[one]
            bucket = self._other(bucket, mark)
        raise OverflowError("more hashes than a cuckoo filter holds")

    def remove(self, hashes: np.ndarray) -> None:
        """Delete distinct hashes that were inserted before."""
        mark, bucket = self._mark(hashes)
        while len(mark):
            here = self.marks[bucket] == mark[:, None]
            bucket = np.where(here.any(axis=1), bucket, self._other(bucket, mark))
            here = self.marks[bucket] == mark[:, None]
            if not here.any(axis=1).all():
                raise KeyError("a hash that the cuckoo filter does not hold")
            place = bucket * SLOTS + here.argmax(axis=1)
            done = np.unique(place, return_index=True)[1]  # hashes with the same mark empty one slot each
            self.marks.reshape(-1)[place[done]] = 0
            mark, bucket = np.delete(mark, done), np.delete(bucket, done)
