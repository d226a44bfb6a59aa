"""A cuckoo filter: approximate membership that supports deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """16-bit fingerprints of 64-bit hashes in buckets of four.

    ``contains`` has no false negatives and about one false positive in 8,000.
    Only hashes that were inserted may be deleted, each as often as it was.
    """

    def __init__(self, buckets: int):
        """``buckets`` is a power of two."""
        self.table = np.zeros((buckets, SLOTS), dtype="uint16")

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter with these hashes, and room for some more."""
        buckets = 1 << max(4, int(len(hashes) / SLOTS / 0.85)).bit_length()
        while True:
            made = cls(buckets)
            if made.insert(hashes):
                return made
            buckets *= 2

    @staticmethod
    def _split(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.asarray(hashes).astype("int64").view("uint64")
        # Zero marks an empty slot, so fingerprints start at 1.
        return (hashes % np.uint64(0xFFFF) + np.uint64(1)).astype("int64"), (hashes >> np.uint64(24)).astype("int64")

    def _buckets(self, mark, place):
        """The two buckets in which a fingerprint may lie; each leads to the other."""
        first = place & (len(self.table) - 1)
        return first, self._other(first, mark)

    def _other(self, bucket, mark):
        return (bucket ^ (mark * 0x5BD1E995)) & (len(self.table) - 1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, places = self._split(hashes)
        first, second = self._buckets(marks, places)
        return (self.table[first] == marks[:, None]).any(axis=1) | (self.table[second] == marks[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add hashes. False means that the filter is full and has to be built anew from its keys."""
        return all(self._insert(mark, place) for mark, place in zip(*(x.tolist() for x in self._split(hashes))))

    def _insert(self, mark: int, place: int) -> bool:
        bucket = place & (len(self.table) - 1)
        for kick in range(MAX_KICKS):
            for b in (bucket, self._other(bucket, mark)):
                empty = np.flatnonzero(self.table[b] == 0)
                if len(empty):
                    self.table[b, empty[0]] = mark
                    return True
            slot = kick % SLOTS
            mark, self.table[b, slot] = int(self.table[b, slot]), mark
            bucket = b
        return False

    def delete(self, hashes: np.ndarray) -> None:
        for mark, place in zip(*(x.tolist() for x in self._split(hashes))):
            for b in self._buckets(mark, place):
                held = np.flatnonzero(self.table[b] == mark)
                if len(held):
                    self.table[b, held[0]] = 0
                    break

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    @classmethod
    def from_bytes(cls, table: bytes) -> CuckooFilter:
        out = cls(1)
        out.table = np.frombuffer(table, dtype="uint16").reshape(-1, SLOTS).copy()
        return out
