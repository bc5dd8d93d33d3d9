"""R-tree over count vectors, for finding sets that overlap enough.

A set's elements are hashed into groups, and the numbers of elements per group
make a point. Two sets share no more elements than the sum, over the groups, of
the smaller count; and no more than that sum with a tree node's upper corner in
place of any set below the node.
"""

from __future__ import annotations

import numpy as np

GROUPS = 64
LEAF = 16


def count_vector(elements: np.ndarray) -> np.ndarray:
    """How many of the 64-bit elements fall into each group."""
    return np.bincount((elements >> np.uint64(58)).astype(np.int64), minlength=GROUPS).astype(np.int32)


class CountRTree:
    """Bulk-loaded: points are sorted by size and by the counts of a few groups, then cut into leaves."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points[:, 1], points[:, 0], sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.levels = []  # from leaves to root: upper corners and smallest sizes
        corners, least = self.points, self.sizes
        while len(corners) > LEAF:
            at = np.arange(0, len(corners), LEAF)
            corners, least = np.maximum.reduceat(corners, at), np.minimum.reduceat(least, at)
            self.levels.append((corners, least))

    def search(self, point: np.ndarray, size: int, similarity: float) -> np.ndarray:
        """Places of all sets whose Jaccard similarity to the given one may reach the threshold."""
        share = similarity / (1 + similarity) - 1e-9
        at = np.arange(len(self.levels[-1][0]) if self.levels else len(self.points))
        for corners, least in [*reversed(self.levels), (self.points, self.sizes)]:
            at = at[at < len(corners)]
            bound = np.minimum(corners[at], point).sum(1)
            at = at[bound >= share * (least[at] + size)]
            if corners is not self.points:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
        return self.order[at]
