"""A metric tree over vectors for exact search by inner product.

Vectors lie in pages. Each node knows a routing vector, the radius that covers
all vectors below it, and its distance to its parent's routing vector. Search
visits the nearest node first; the triangle inequality on stored distances
rules out nodes before their own distance is computed. A block of queries goes
through the tree together: each page is read once, for the queries whose own
bounds still allow it.

Inner products aren't a metric, so each vector gets one more component that
brings all to equal length R. The distance to a query q (with 0 there) then is
sqrt(|q|^2 + R^2 - 2 q.x): the nearest vector has the largest inner product.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

PAGE = 256
FAN_OUT = 16
NONE = np.iinfo(np.int64).min
#: Distances come from squares; their error stays below this share of the lengths.
ROUNDING = 1e-6


@dataclass
class Node:
    """Children's routing vectors, radii and distances to this node's; or the
    rows of a page of vectors."""

    rows: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    routing: np.ndarray | None = None
    radius: np.ndarray | None = None
    to_parent: np.ndarray | None = None


class MTree:
    """Integer vectors with ids, searched by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        norms = (self.vectors**2).sum(axis=1)
        self.length2 = float(norms.max(initial=0.0))
        self.points = np.column_stack([self.vectors, np.sqrt(self.length2 - norms)])
        self.root = self._build(np.arange(len(ids)), np.zeros(self.points.shape[1]))

    def _build(self, rows: np.ndarray, parent: np.ndarray) -> Node:
        if len(rows) <= PAGE:
            return Node(rows=rows)
        points = self.points[rows]
        parts = min(FAN_OUT, -(-2 * len(rows) // PAGE))
        chosen = np.unique(points[:: len(rows) // parts], axis=0)
        nearest = (points @ chosen.T * -2 + (chosen**2).sum(axis=1)).argmin(axis=1)
        groups = [rows[nearest == i] for i in range(len(chosen))]
        if max(map(len, groups)) > 0.9 * len(rows):  # mostly equal vectors: any cut will do
            groups = np.array_split(rows, parts)
        groups = [g for g in groups if len(g)]
        routing = np.array([self.points[g].mean(axis=0) for g in groups])
        radius = [np.sqrt(((self.points[g] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, routing, strict=True)]
        return Node(
            children=[self._build(g, c) for g, c in zip(groups, routing, strict=True)],
            routing=routing,
            radius=np.array(radius),
            to_parent=np.sqrt(((routing - parent) ** 2).sum(axis=1)),
        )

    def search(self, queries: np.ndarray, k: int, without: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of the query, id and score of each query's ``k`` best vectors, in
        no order; ties go to the smaller id. A query doesn't find the id that
        ``without`` holds for it.

        Scores must be whole numbers below 2^63 / size of the tree.
        """
        size = len(self.ids)
        norms = (queries**2).sum(axis=1)
        reach = norms + self.length2
        slack = ROUNDING * np.sqrt(reach)
        # Score and row in one number: a smaller row, so a smaller id, is better.
        best = np.full((len(queries), k), NONE)
        limit = np.full(len(queries), np.inf)
        everyone = np.arange(len(queries))
        queue = [(0.0, 0, self.root, everyone, np.zeros(len(queries)), np.sqrt(norms))]
        pushed = 0
        while queue:
            _, _, node, asking, least, distance = heapq.heappop(queue)
            open_ = least <= limit[asking]
            asking, distance = asking[open_], distance[open_]
            if not len(asking):
                continue
            if node.rows is not None:
                scores = queries[asking] @ self.vectors[node.rows].T
                found = np.rint(scores).astype(np.int64) * size + (size - 1 - node.rows)
                found[self.ids[node.rows] == without[asking, None]] = NONE
                better = found.max(axis=1) > best[asking, 0]
                asking, found = asking[better], found[better]
                top = np.partition(np.hstack([best[asking], found]), -k, axis=1)[:, -k:]
                best[asking] = top
                worst = top[:, 0]
                # Half of one covers rounding, as scores are whole numbers.
                bound = np.sqrt(np.maximum(0.0, reach[asking] - 2 * (worst // size - 0.5)))
                limit[asking] = np.where(worst == NONE, np.inf, bound)
                continue
            for child, routing, radius, to_parent in zip(
                node.children, node.routing, node.radius, node.to_parent, strict=True
            ):
                near = np.abs(distance - to_parent) - radius - slack[asking] <= limit[asking]
                if not near.any():
                    continue
                some = asking[near]
                squared = norms[some] + routing @ routing - 2 * (queries[some] @ routing[:-1])
                to_child = np.sqrt(np.maximum(0.0, squared))
                bound = np.maximum(0.0, to_child - radius - slack[some])
                pushed += 1
                heapq.heappush(queue, (float(bound.min()), pushed, child, some, bound, to_child))
        query, place = np.nonzero(best != NONE)
        kept = best[query, place]
        return query, self.ids[size - 1 - kept % size], kept // size
