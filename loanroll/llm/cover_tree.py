"""Cover tree over vectors, and the search of two trees at once.

A node covers its points within a radius around one of them. Its children's
centres are picked one after another as the point farthest from those picked
before, so they are at least as far apart as the radius that they leave
uncovered, and every point belongs to its nearest centre.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF = 256
CHILDREN = 8


@dataclass
class Node:
    points: np.ndarray  # places of all points below
    center: np.ndarray
    radius: float
    norm: float
    children: list["Node"] = field(default_factory=list)


def farthest_first(vectors: np.ndarray, most: int) -> np.ndarray:
    """Places of up to ``most`` vectors, each the farthest from those before; fewer if the rest are copies."""
    picked = [0]
    gap = ((vectors - vectors[0]) ** 2).sum(1)
    while len(picked) < most and gap.max() > 0:
        picked.append(int(gap.argmax()))
        gap = np.minimum(gap, ((vectors - vectors[picked[-1]]) ** 2).sum(1))
    return np.array(picked)


def nearest(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The place of each vector's nearest centre."""
    return (vectors @ (-2 * centers.T) + (centers**2).sum(1)).argmin(1)


def build(vectors: np.ndarray, points: np.ndarray, leaf: int = LEAF) -> Node:
    own = vectors[points]
    distance = np.sqrt(((own - own[0]) ** 2).sum(1))
    node = Node(points, own[0], float(distance.max()), float(np.sqrt((own[0] ** 2).sum())))
    if len(points) > leaf and node.radius > 0:
        of = nearest(own, own[farthest_first(own, CHILDREN)])
        node.children = [build(vectors, points[of == c], leaf) for c in np.unique(of)]
    return node


def most_product(q: Node, r: Node) -> float:
    """No vector below q has a larger inner product with one below r."""
    return float(q.center @ r.center) + q.radius * r.norm + r.radius * q.norm + q.radius * r.radius


def dual_search(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k largest inner products of each query, not counting the vector with its own id.

    ``least`` is a score that each query's k best are already known to reach.
    Returns scores and ids (n x k; a score of -inf where there are fewer), ties going
    to smaller ids, and the number of pairs compared for each query.
    """
    scores = np.full((len(queries), k), -np.inf)
    best = np.full((len(queries), k), -1, np.int64)
    compared = np.zeros(len(queries), np.int64)
    worst = least.astype(float).copy()

    def visit(q: Node, r: Node) -> None:
        # Equal scores may still win by a smaller id, so only worse ones are cut.
        if most_product(q, r) + 1e-3 < worst[q.points].min():
            return
        if q.children and (q.radius >= r.radius or not r.children):
            for child in q.children:
                visit(child, r)
        elif r.children:
            for child in sorted(r.children, key=lambda c: -float(q.center @ c.center)):
                visit(q, child)
        else:
            found = queries[q.points] @ vectors[r.points].T
            found[query_ids[q.points][:, None] == ids[r.points]] = -np.inf
            compared[q.points] += len(r.points)
            all_scores = np.hstack([scores[q.points], found])
            all_ids = np.hstack([best[q.points], np.broadcast_to(ids[r.points], found.shape)])
            order = np.lexsort((all_ids, -all_scores))[:, :k]
            scores[q.points] = np.take_along_axis(all_scores, order, 1)
            best[q.points] = np.take_along_axis(all_ids, order, 1)
            worst[q.points] = np.maximum(worst[q.points], scores[q.points][:, -1])

    if len(queries) and len(vectors):
        visit(build(queries, np.arange(len(queries)), 32), build(vectors, np.arange(len(vectors))))
    return scores, best, compared
