"""An R-tree over the group counts of hashed sets.

Hashing the members of a set into ``GROUPS`` groups turns it into a point: how many
members fall into each group. Two sets share at most the sum of the smaller counts, so
a tree of boxes around such points rules out most partners of a set without a look at
their members. Only the upper corner of a box and its smallest set matter here.
"""

from __future__ import annotations

import numpy as np

GROUPS = 128
FANOUT = 12


class CountTree:
    """Finds, for one of its sets, those that may be as similar as ``percent`` (of the union)."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        groups = (np.concatenate(sets) % np.uint64(GROUPS)).astype(np.int64)
        counts = np.bincount(owner * GROUPS + groups, minlength=len(sets) * GROUPS).reshape(-1, GROUPS)
        self.points = counts.astype(np.uint16 if counts.max(initial=0) < 1 << 16 else np.int64)
        self.order = self._packed(np.arange(len(sets)))
        # Each level lists the upper corners and smallest sets of runs of FANOUT boxes (or points) below.
        self.levels = [(self.points[self.order], self.sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            corners, least = self.levels[-1]
            cuts = np.arange(0, len(corners), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, cuts), np.minimum.reduceat(least, cuts)))

    def _packed(self, rows: np.ndarray) -> np.ndarray:
        """Order points so that neighbours lie close: halve along the widest side, again and again."""
        if len(rows) <= FANOUT:
            return rows
        points = self.points[rows]
        side = int(np.argmax(points.max(0).astype(np.int64) - points.min(0)))
        rows = rows[np.argsort(points[:, side], kind="stable")]
        half = -(-len(rows) // (2 * FANOUT)) * FANOUT
        return np.concatenate([self._packed(rows[:half]), self._packed(rows[half:])])

    def partners(self, row: int) -> np.ndarray:
        """Sets behind ``row`` that the bound doesn't rule out."""
        point, size = self.points[row], self.sizes[row]
        live = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[depth]
            shared = np.minimum(corners[live], point).sum(1, dtype=np.int64)
            live = live[(100 + self.percent) * shared >= self.percent * (size + least[live])]
            if depth:
                live = (live[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                live = live[live < len(self.levels[depth - 1][0])]
        found = self.order[live]
        return found[found > row]


def linking_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs with 100 * intersection >= ``percent`` * union that join all sets which such
    pairs connect; pairs within a part already joined are left out."""
    root = np.arange(len(sets))
    tree = CountTree(sets, percent)
    pairs = []
    for row in range(len(sets)):
        waiting = tree.partners(row)
        while len(waiting := waiting[root[waiting] != root[row]]):
            other, waiting = int(waiting[0]), waiting[1:]
            shared = len(np.intersect1d(sets[row], sets[other], assume_unique=True))
            if 100 * shared >= percent * (len(sets[row]) + len(sets[other]) - shared):
                pairs.append((row, other))
                root[root == root[other]] = root[row]
    return pairs
