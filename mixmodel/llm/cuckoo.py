"""A cuckoo filter over 16-byte keys: approximate membership with deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
_KICKS = 200


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; 0 marks a free slot.

    Grows by inserting its keys anew, so ``insert`` needs the keys again only
    when it returns False. A key that was inserted is always found.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, keys: list[bytes]) -> CuckooFilter:
        """A filter that holds ``keys``, at most about 80 % full."""
        bits = max(2, int(len(keys) / (0.8 * SLOTS)).bit_length())
        while True:
            out = cls(np.zeros((1 << bits, SLOTS), dtype=np.uint16))
            if all(map(out.insert, keys)):
                return out
            bits += 1

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key."""
        words = np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2)
        mark = (words[:, 0] % np.uint64(65535)).astype(np.int64) + 1
        first = (words[:, 1] & np.uint64(len(self.table) - 1)).astype(np.int64)
        return mark, first, self._other(first, mark)

    def _other(self, bucket, mark):
        return bucket ^ (mark * 0x5BD1E995 & (len(self.table) - 1))

    def contains(self, keys: list[bytes]) -> np.ndarray:
        if not keys:
            return np.empty(0, dtype=bool)
        mark, first, second = self._places(keys)
        hit = (self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])
        return hit.any(axis=1)

    def insert(self, key: bytes) -> bool:
        """False if no room was found; the filter must then be built anew."""
        mark, first, second = (int(x[0]) for x in self._places([key]))
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = second
        for kick in range(_KICKS):
            slot = kick % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = self._other(bucket, mark)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def delete(self, key: bytes) -> None:
        """Remove one copy of a key that was inserted."""
        mark, first, second = (int(x[0]) for x in self._places([key]))
        for bucket in (first, second):
            held = np.flatnonzero(self.table[bucket] == mark)
            if len(held):
                self.table[bucket, held[0]] = 0
                return
