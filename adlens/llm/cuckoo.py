"""A cuckoo filter: membership of 64-bit keys in two bytes each, with deletion.

After Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014). A key that was
inserted is always found; another is found by mistake about once in 8,000 tries. All
operations take whole arrays of keys.
"""

from __future__ import annotations

import numpy as np

from adlens.llm.shingles import mixed

SLOTS = 4
#: Rounds in which displaced keys look for room before the filter counts as full.
MAX_ROUNDS = 200


class FilterFull(RuntimeError):
    """The keys need a filter with more room."""


class CuckooFilter:
    """A filter with room for about ``capacity`` keys."""

    def __init__(self, capacity: int, table: np.ndarray | None = None):
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, capacity) / (SLOTS * 0.85)))))
        self.table = np.zeros((buckets, SLOTS), np.uint16) if table is None else table.reshape(-1, SLOTS)

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter that holds distinct ``keys``, with room for half as many more."""
        room = len(keys) * 3 // 2
        while True:
            try:
                (made := cls(room)).insert(keys)
                return made
            except FilterFull:
                room = 2 * room + 1

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        spread = mixed(keys.astype(np.int64).view(np.uint64))
        marks = (spread >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1  # zero is an empty slot
        first = (spread & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, place: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return place ^ (mixed(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have been inserted."""
        marks, first, second = self._places(keys)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(1)

    def insert(self, keys: np.ndarray) -> None:
        """Add distinct keys; on ``FilterFull`` the filter must be rebuilt with more room."""
        marks, place, second = self._places(keys)
        full = (self.table[place] != 0).all(1)
        place = np.where(full, second, place)
        for round_no in range(MAX_ROUNDS):
            if not len(marks):
                return
            _, one = np.unique(place, return_index=True)  # one key a bucket and round
            bucket = place[one]
            empty = self.table[bucket] == 0
            slot = np.where(empty.any(1), empty.argmax(1), (round_no + one) % SLOTS)
            displaced = self.table[bucket, slot]
            self.table[bucket, slot] = marks[one]
            homeless = displaced != 0
            rest = np.ones(len(marks), bool)
            rest[one] = False
            marks = np.concatenate([marks[rest], displaced[homeless]])
            place = np.concatenate([place[rest], self._other(bucket[homeless], displaced[homeless])])
        raise FilterFull

    def delete(self, keys: np.ndarray) -> None:
        """Remove distinct keys, each of which must have been inserted."""
        marks, first, second = self._places(keys)
        for mark, *places in zip(marks.tolist(), first.tolist(), second.tolist()):
            for place in places:
                if len(slots := np.flatnonzero(self.table[place] == mark)):
                    self.table[place, slots[0]] = 0
                    break
