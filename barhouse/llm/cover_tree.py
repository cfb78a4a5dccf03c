"""Cover trees and dual-tree maximum inner product search within one pair of blocks.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006), and Curtin and Ram,
"Dual-tree fast exact max-kernel search" (2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np

from barhouse.llm.arrays import concat_ranges, runs

# Ratio between successive scales. The usual 2 is too coarse in high dimensions, where distances concentrate.
BASE = 1.3
QUERY_LEAF, POINT_LEAF = 32, 128
SLAB_POINTS = 512

_NO_SCORE = np.iinfo(np.int64).min
_ROUNDING_TOLERANCE = 1e-6


class CoverTree:
    """A hierarchy of bounding balls centred on input vectors. Node 0 is the root.

    A node's children cover its points at the next smaller scale, their centres are more than that scale
    apart, and the first child shares its parent's centre. A node's points are a contiguous slice of ``order``.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int) -> None:
        self.vectors = vectors.astype(float)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.order = np.arange(len(vectors))
        spans = [(0, len(vectors))]
        radii = []
        max_norms = []
        children = []
        for start, size in spans:
            points = self.order[start : start + size]
            radii.append(self._distances(points).max())
            max_norms.append(np.sqrt(self.squares[points].max()))
            covers = (
                list(self._cover(points, radii[-1], leaf_size))
                if size > leaf_size
                else []
            )
            children.append((len(spans), len(covers)))
            for cover in covers:
                self.order[start : start + len(cover)] = cover
                spans.append((start, len(cover)))
                start += len(cover)
        self.radius = np.array(radii)
        self.longest = np.array(max_norms)
        self.start, self.size = np.array(spans).T
        self.first_child, self.child_count = np.array(children).T
        self.centre = self.order[self.start]

    def points(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the indices of the vectors under the given nodes."""
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the children of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def _distances(self, points: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from the first point to each point."""
        products = self.vectors[points] @ self.vectors[points[0]]
        distances = np.sqrt(
            np.maximum(self.squares[points] + self.squares[points[0]] - 2 * products, 0)
        )
        distances[0] = 0
        return distances

    def _cover(
        self, points: np.ndarray, radius: float, leaf_size: int
    ) -> Iterator[np.ndarray]:
        if radius == 0:
            yield from np.array_split(points.copy(), ceil(len(points) / leaf_size))
            return
        scale = BASE ** (ceil(log(radius, BASE) - _ROUNDING_TOLERANCE) - 1)
        while len(points):
            covered = self._distances(points) <= scale
            yield points[covered]
            points = points[~covered]


class DualTreeSearch:
    """Top-``k`` integer inner product search. Points with the same id as the query are excluded."""

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        points: np.ndarray,
        ids: np.ndarray,
        k: int,
    ):
        self.queries = queries
        self.query_ids = query_ids
        self.points = points
        self.ids = ids
        self.k = k
        self.query_tree = CoverTree(queries, QUERY_LEAF)
        self.point_tree = CoverTree(points, POINT_LEAF)
        # Lower bound on each query's kth best score, used as its pruning threshold.
        self.kth = np.full(len(queries), _NO_SCORE)
        self.scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, point ids and scores, breaking ties by the smaller id."""
        queries, points = self.query_tree, self.point_tree
        for leaf in np.flatnonzero(queries.child_count == 0):
            self._prime(leaf)
        results = [np.empty((3, 0), np.int64)]
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            nodes = nodes[
                self._bounds(query_node, nodes)
                >= self.kth[queries.points([query_node])].min()
            ]
            is_leaf = queries.child_count[query_node] == 0
            expand = (points.child_count[nodes] > 0) & (
                is_leaf | (points.radius[nodes] >= queries.radius[query_node])
            )
            if expand.any():
                stack.append(
                    (
                        query_node,
                        np.append(nodes[~expand], points.children(nodes[expand])),
                    )
                )
            elif is_leaf:
                results.append(self._score_leaves(query_node, nodes))
            elif len(nodes):
                stack.extend((child, nodes) for child in queries.children([query_node]))
        return tuple(np.hstack(results))

    def _bounds(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound, per node, on its points' inner products with queries under ``query_node``."""
        queries, points = self.query_tree, self.point_tree
        centre = queries.centre[query_node]
        centres = points.centre[nodes]
        radius = queries.radius[query_node]
        radii = points.radius[nodes]
        sq_norm = queries.squares[centre]
        sq_norms = points.squares[centres]
        products = points.vectors[centres] @ queries.vectors[centre]
        ball_bounds = (
            products
            + radius * np.sqrt(sq_norms)
            + radii * np.sqrt(sq_norm)
            + radius * radii
        )
        min_distances = np.maximum(
            np.sqrt(np.maximum(sq_norm + sq_norms - 2 * products, 0)) - radius - radii,
            0,
        )
        max_sq_sum = queries.longest[query_node] ** 2 + points.longest[nodes] ** 2
        return (
            np.minimum(ball_bounds, (max_sq_sum - min_distances**2) / 2)
            + _ROUNDING_TOLERANCE * max_sq_sum
        )

    def _prime(self, leaf: int) -> None:
        """Initialise a query leaf's thresholds with one greedy descent, so pruning can start at the root."""
        points = self.point_tree
        centre = self.query_tree.vectors[self.query_tree.centre[leaf]]
        node = 0
        while len(
            candidates := [
                child
                for child in points.children([node])
                if points.size[child] > self.k
            ]
        ):
            node = candidates[
                np.argmax(points.vectors[points.centre[candidates]] @ centre)
            ]
        self._best(self.query_tree.points([leaf]), points.points([node]))

    def _score_leaves(self, leaf: int, nodes: np.ndarray) -> np.ndarray:
        """Score leaves in descending order of upper bound, pruning the rest as the thresholds rise."""
        query_idx = self.query_tree.points([leaf])
        bounds = self._bounds(leaf, nodes)
        pending = np.argsort(-bounds)
        results = np.empty((3, 0), np.int64)
        while len(pending := pending[bounds[pending] >= self.kth[query_idx].min()]):
            batch_size = (
                np.searchsorted(
                    np.cumsum(self.point_tree.size[nodes[pending]]), SLAB_POINTS
                )
                + 1
            )
            batch = nodes[pending[:batch_size]]
            pending = pending[batch_size:]
            scored = self._best(
                self._hopeful(query_idx, batch), self.point_tree.points(batch)
            )
            query, point_id, score = results = np.hstack((results, scored))
            order = np.lexsort((point_id, ~score, query))
            first, count = runs(query[order])
            kth_idx = order[first[count >= self.k] + self.k - 1]
            self.kth[query[kth_idx]] = np.maximum(
                self.kth[query[kth_idx]], score[kth_idx]
            )
            results = results[:, order[concat_ranges(first, np.minimum(count, self.k))]]
        return results

    def _hopeful(self, query_idx: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the queries whose individual upper bound meets their threshold for at least one node."""
        queries, points = self.query_tree, self.point_tree
        norms = np.sqrt(queries.squares[query_idx, None])
        margin = norms * (
            points.radius[nodes] + _ROUNDING_TOLERANCE * points.longest[nodes]
        )
        bounds = (
            queries.vectors[query_idx] @ points.vectors[points.centre[nodes]].T + margin
        )
        return query_idx[bounds.max(axis=1) >= self.kth[query_idx]]

    def _best(self, query_idx: np.ndarray, point_idx: np.ndarray) -> np.ndarray:
        """Compute exact scores, update the queries' thresholds and return the matches that meet them."""
        if self.query_tree.longest[0] * self.point_tree.longest[0] < 2**52:
            scores = (
                self.query_tree.vectors[query_idx]
                @ self.point_tree.vectors[point_idx].T
            ).astype(np.int64)
        else:
            scores = self.queries[query_idx] @ self.points[point_idx].T
        scores[self.query_ids[query_idx, None] == self.ids[point_idx]] = _NO_SCORE
        self.scored += scores.size
        if len(point_idx) >= self.k:
            self.kth[query_idx] = np.maximum(
                self.kth[query_idx], np.partition(scores, -self.k)[:, -self.k]
            )
        row, column = np.nonzero(
            scores >= np.maximum(self.kth[query_idx, None], _NO_SCORE + 1)
        )
        return np.array(
            [query_idx[row], self.ids[point_idx[column]], scores[row, column]]
        )
