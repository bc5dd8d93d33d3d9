"""Metric trees of points, built middle-out from anchors, that assign whole balls of points at once.

The anchors hierarchy starts in the middle: about sqrt(n) anchors are placed one by
one, each at the point farthest from the anchor that owns it, and take over the
points that are closer to them. Pairs of balls are then merged upwards into a binary
tree. Every ball caches the sum and the number of its points.

To find which of several entries is nearest to each point, a ball inherits the
entries that can still be nearest to some point of its parent, and drops those that
can't for any of its own. A ball with a single entry left belongs to it as a whole,
so its cached sum is all that a new centre needs. Only the points of balls at the
bottom are ever compared one by one.

Points are whole numbers. Distances are exact while squares stay under 2 ** 53.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Balls of fewer points aren't divided.
LEAST_POINTS = 32
#: Distances that rule an entry out must differ by more than rounding can.
SLACK = 1e-6


@dataclass
class BallTree:
    """Points in tree order and, for every ball, its place among them, centre, radius, sum and children.

    Children come before their parents, the root last; balls at the bottom have -1.
    """

    order: np.ndarray
    points: np.ndarray
    start: np.ndarray
    count: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    total: np.ndarray
    children: np.ndarray


def _anchors(points: np.ndarray) -> np.ndarray:
    """The anchor that owns each point."""
    n = len(points)
    owner = np.zeros(n, np.int64)
    distance = np.sqrt(((points - points[0]) ** 2).sum(1))
    places = [0]
    for number in range(1, int(np.sqrt(n)) + 1):
        far = int(distance.argmax())
        if not distance[far]:
            break  # all points lie on anchors
        apart = np.sqrt(((points[places] - points[far]) ** 2).sum(1))
        # Points closer to their anchor than half its distance from the new one stay.
        open_ = np.flatnonzero(distance * 2 > apart[owner])
        new = np.sqrt(((points[open_] - points[far]) ** 2).sum(1))
        won = new < distance[open_]
        owner[open_[won]], distance[open_[won]] = number, new[won]
        places.append(far)
    return owner


def build_tree(points: np.ndarray) -> BallTree:
    """The tree over rows of whole numbers; there must be at least one."""
    owner = _anchors(points) if len(points) >= LEAST_POINTS else np.zeros(len(points), np.int64)
    by_owner = np.argsort(owner, kind="stable")
    members = [m for m in np.split(by_owner, np.flatnonzero(np.diff(owner[by_owner])) + 1)]
    size = 2 * len(members) - 1
    count, children = np.zeros(size, np.int64), np.full((size, 2), -1)
    total, center, radius = np.zeros((size, points.shape[1]), np.int64), np.zeros((size, points.shape[1])), np.zeros(size)
    for ball, rows in enumerate(members):
        count[ball], total[ball] = len(rows), points[rows].sum(0)
        center[ball] = total[ball] / len(rows)
        radius[ball] = np.sqrt(((points[rows] - center[ball]) ** 2).sum(1).max())

    # Merge the two balls that fit into the smallest one until one is left.
    live = np.arange(len(members))
    width = np.full((len(members), len(members)), np.inf)

    def fit(slot: int) -> None:
        ball = live[slot]
        apart = np.sqrt(((center[live] - center[ball]) ** 2).sum(1)) + radius[live] + radius[ball]
        apart[(live < 0) | (np.arange(len(live)) == slot)] = np.inf
        width[slot] = width[:, slot] = apart

    for slot in range(len(live)):
        fit(slot)
    for ball in range(len(members), size):
        one, two = np.unravel_index(width.argmin(), width.shape)
        pair = live[[one, two]]
        children[ball], count[ball], total[ball] = pair, count[pair].sum(), total[pair].sum(0)
        center[ball] = total[ball] / count[ball]
        radius[ball] = (np.sqrt(((center[pair] - center[ball]) ** 2).sum(1)) + radius[pair]).max()
        live[one], live[two] = ball, -1
        fit(one)
        width[two] = width[:, two] = np.inf

    # Points of a ball lie side by side: children share their parent's place.
    start = np.zeros(size, np.int64)
    for ball in range(size - 1, len(members) - 1, -1):
        start[children[ball]] = start[ball], start[ball] + count[children[ball][0]]
    order = np.concatenate([members[ball] for ball in np.argsort(start[: len(members)], kind="stable")])
    return BallTree(order, points[order], start, count, center, radius, total, children)


def _owners(tree: BallTree, entries: np.ndarray) -> tuple[list, np.ndarray]:
    """Balls owned by one entry, as (balls, entries), and the bottom balls that aren't, with their entries."""
    apart = np.sqrt(((entries[:, None] - entries[None]) ** 2).sum(2))
    balls = np.array([len(tree.count) - 1])
    left = np.ones((1, len(entries)), bool)
    owned, open_balls, open_left = [], [], []
    while len(balls):
        square = ((tree.center[balls][:, None] - entries[None]) ** 2).sum(2)
        best = np.where(left, square, np.inf).argmin(1)
        row = np.arange(len(balls))
        # An entry is out if the plane halfway to the best one lies beyond the ball.
        beyond = square - square[row, best][:, None] > 2 * apart[best] * (tree.radius[balls][:, None] + SLACK) + SLACK
        left = left & ~beyond
        single = left.sum(1) == 1
        owned.append((balls[single], best[single]))
        bottom = ~single & (tree.children[balls, 0] < 0)
        open_balls.append(balls[bottom])
        open_left.append(left[bottom])
        down = ~single & ~bottom
        balls, left = tree.children[balls[down]].ravel(), np.repeat(left[down], 2, axis=0)
    return owned, np.concatenate(open_balls), np.concatenate(open_left)


def _nearest(tree: BallTree, entries: np.ndarray, balls: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the balls' points and the nearest of the ball's entries; ties go to the first."""
    sizes = tree.count[balls]
    ball = np.repeat(np.arange(len(balls)), sizes)
    places = np.arange(len(ball)) + np.repeat(tree.start[balls] - np.cumsum(sizes) + sizes, sizes)
    square = ((tree.points[places][:, None] - entries[None]) ** 2).sum(2)
    return places, np.where(left[ball], square, np.iinfo(np.int64).max).argmin(1)


def entry_sums(tree: BallTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the points nearest to each entry, mostly from the balls' caches."""
    count, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    owned, balls, left = _owners(tree, entries)
    for whole, entry in owned:
        np.add.at(count, entry, tree.count[whole])
        np.add.at(total, entry, tree.total[whole])
    places, entry = _nearest(tree, entries, balls, left)
    np.add.at(count, entry, 1)
    np.add.at(total, entry, tree.points[places])
    return count, total


def assign(tree: BallTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every point and the squared distance to it, in the points' original order."""
    nearest = np.zeros(len(tree.points), np.int64)
    owned, balls, left = _owners(tree, entries)
    for whole, entry in owned:
        for ball, own in zip(whole, entry):
            nearest[tree.start[ball] : tree.start[ball] + tree.count[ball]] = own
    places, entry = _nearest(tree, entries, balls, left)
    nearest[places] = entry
    square = ((tree.points - entries[nearest]) ** 2).sum(1)
    out = np.zeros((2, len(nearest)), np.int64)
    out[:, tree.order] = nearest, square
    return out[0], out[1]
