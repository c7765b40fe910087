"""Nearest centroids through a vantage-point tree, for many vectors at once.

Every node holds one centroid, the vantage point, and splits the others by their
distance to it into a near and a far half. By the triangle inequality, a
vector's distance to the vantage point bounds its distance to all of either half.
"""

from __future__ import annotations

import numpy as np

#: Widens the bounds by more than floating-point rounding can narrow them.
_SLACK = 1e-12


class VantageTree:
    """A tree over the rows of a matrix of whole numbers."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.vantage: list[int] = []
        #: For each node its halves: root node, least and greatest distance.
        self.halves: list[list[tuple[int, float, float]]] = []
        if len(centroids):
            self._add(np.arange(len(centroids)))

    def _add(self, members: np.ndarray) -> int:
        node, vantage, rest = len(self.vantage), members[0], members[1:]
        self.vantage.append(int(vantage))
        self.halves.append([])
        away = np.sqrt(_squared(self.centroids[rest], self.centroids[vantage]))
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            if len(half):
                least, most = away[half].min() * (1 - _SLACK), away[half].max() * (1 + _SLACK)
                self.halves[node].append((self._add(rest[half]), least, most))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the number of its nearest centroid, the smaller one
        if several are equally near, and the squared distance to it.

        Each vector visits its nodes in the order of their bounds until the next
        bound lies beyond its best distance. A bound equal to that distance is
        still followed, as it may lead to a tie with a smaller number.
        """
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.zeros(len(vectors), dtype=np.int64)
        bounds = np.full((len(vectors), len(self.vantage)), np.inf)
        bounds[:, 0] = 0
        active = np.arange(len(vectors))
        while len(active):
            node = bounds[active].argmin(axis=1)
            bound = bounds[active, node]
            open_ = bound <= np.sqrt(best[active]) * (1 + _SLACK)
            active, node, bound = active[open_], node[open_], bound[open_]
            bounds[active, node] = np.inf
            for at in np.unique(node).tolist():
                here = node == at
                rows, centroid = active[here], self.vantage[at]
                squared = _squared(vectors[rows], self.centroids[centroid])
                closer = (squared < best[rows]) | ((squared == best[rows]) & (centroid < number[rows]))
                best[rows[closer]], number[rows[closer]] = squared[closer], centroid
                away = np.sqrt(squared)
                for half, least, most in self.halves[at]:
                    beyond = np.maximum(away * (1 - _SLACK) - most, least - away * (1 + _SLACK))
                    bounds[rows, half] = np.maximum(bound[here], beyond)
        return number, best


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("ij,ij->i", difference, difference)
