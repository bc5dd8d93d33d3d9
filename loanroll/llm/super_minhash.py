"""SuperMinHash signatures of many sets at once.

In a plain MinHash, every element draws an independent rank for each position of the
signature. Here the ranks of one element are a permutation of all positions: in step j
it only competes for the position that its permutation puts there, with a value that
beats all of later steps. The share of equal positions of two signatures still is their
Jaccard similarity on average, with less variance. A set is done as soon as each
position has a value: after few steps if it is large.

Permutations are j -> a * j + b modulo a prime. Variance only depends on the ranks of
two positions at a time, and those are distributed as in a random permutation.
"""

from __future__ import annotations

import numpy as np

#: Positions that elements are ranked for, a prime, and those that a signature keeps.
RANKED = 131
POSITIONS = 128

U = np.uint64
_EMPTY = U(0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(33))) * U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U(33))) * U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U(33))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of POSITIONS 16-bit values per set of 64-bit element hashes; sets mustn't be empty."""
    element = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    step, start = _mix(element) % U(RANKED - 1) + U(1), _mix(element + U(1)) % U(RANKED)
    values = np.full((len(sets), RANKED), _EMPTY)
    flat = values.ravel()
    for j in range(RANKED):
        place = owner * RANKED + ((step * U(j) + start) % U(RANKED)).astype(np.int64)
        free = np.flatnonzero(flat[place] == _EMPTY)
        # Values of this step only compete with each other.
        np.minimum.at(flat, place[free], _mix(element[free] + U(j * 0x9E3779B97F4A7C15 % 2**64)) >> U(1))
        missing = (values == _EMPTY).any(1)
        if not missing.any():
            break
        if j % 4 == 0:  # finished sets leave
            on = missing[owner]
            element, owner, step, start = element[on], owner[on], step[on], start[on]
    return (values[:, :POSITIONS] & U(0xFFFF)).astype(np.uint16)


def equal_positions(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many positions signatures agree, by row."""
    agree = np.ascontiguousarray(one == others).view(np.uint64)  # eight positions in a word
    return np.bitwise_count(agree).sum(-1, dtype=np.int64)
