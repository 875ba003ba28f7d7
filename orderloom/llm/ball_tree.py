"""Exact maximum inner product search in a ball tree (Ram and Gray, 2012)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Sentinel below any inner product that can still be negated without overflow.
NO_SCORE = -np.iinfo(np.int64).max

_LEAF_SIZE = 256
_QUERY_BATCH_SIZE = 2048
# Bounds are widened by this fraction of the norms, which far exceeds any rounding error.
_MARGIN = 1e-9
# Dtypes, fastest first, each with the magnitude below which every partial sum is exact.
_EXACT_DTYPE_LIMITS = ((np.float32, 2.0**23), (np.float64, 2.0**52), (np.int64, np.inf))


@dataclass(frozen=True)
class BallTreeNode:
    """A ball bounding integer points with distinct ids. Only leaves store points, sorted by id."""

    centre: np.ndarray
    radius: float
    least_id: int
    children: tuple[BallTreeNode, ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None

    @classmethod
    def around(
        cls, ids: np.ndarray, points: np.ndarray, leaf_points: int = _LEAF_SIZE
    ) -> BallTreeNode:
        """Build a balanced tree by median splits along the axis between two distant pivots."""
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _MARGIN * (distances.max() + np.linalg.norm(centre))
        if len(ids) <= leaf_points:
            order = np.argsort(ids)
            return cls(centre, radius, ids.min(), ids=ids[order], points=points[order])
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(np.lexsort((ids, points @ (pivot_b - pivot_a))), 2)
        children = tuple(
            cls.around(ids[half], points[half], leaf_points) for half in halves
        )
        return cls(centre, radius, ids.min(), children)


class TopKSearch:
    """Branch-and-bound top-k search that traverses the tree with batches of queries.

    ``scores`` and ``ids`` hold each query's current top k. They are initialized to k copies of its
    floor (an already known kth result), so candidates that cannot beat the floor are discarded.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        floor_scores: np.ndarray,
        floor_ids: np.ndarray,
        k: int,
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._norms = np.linalg.norm(queries, axis=1)
        self.scores = np.repeat(floor_scores[:, None], k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], k, axis=1)
        self.products = 0

    def run(self, tree: BallTreeNode) -> None:
        """Descend greedily to each query's most promising leaf, then traverse the rest of the tree.

        The descent establishes a high kth score early. The traversal visits each node at most once
        per batch, so a leaf is scored with one large matrix product instead of many small ones.
        """
        num_queries = len(self._queries)
        first_leaf_ids = np.zeros(num_queries, np.int64)
        for start in range(0, num_queries, _QUERY_BATCH_SIZE):
            rows = np.arange(start, min(num_queries, start + _QUERY_BATCH_SIZE))
            self._dive(tree, rows, first_leaf_ids)
            self._sweep(tree, rows, self._upper_bounds([tree], rows)[0], first_leaf_ids)

    def _dive(
        self, node: BallTreeNode, rows: np.ndarray, first_leaf_ids: np.ndarray
    ) -> None:
        """Follow each query's higher bound to a leaf, score it and record its minimum id."""
        if not len(rows):
            return
        if not node.children:
            first_leaf_ids[rows] = node.least_id
            bounds = self._upper_bounds([node], rows)[0]
            self._score_leaf(node, rows[self._may_improve(node, rows, bounds)])
            return
        best_children = self._upper_bounds(node.children, rows).argmax(axis=0)
        for child_index, child in enumerate(node.children):
            self._dive(child, rows[best_children == child_index], first_leaf_ids)

    def _sweep(
        self,
        node: BallTreeNode,
        rows: np.ndarray,
        bounds: np.ndarray,
        first_leaf_ids: np.ndarray,
    ) -> None:
        rows = rows[self._may_improve(node, rows, bounds)]
        if not len(rows):
            return
        if not node.children:
            self._score_leaf(node, rows[first_leaf_ids[rows] != node.least_id])
            return
        bounds = self._upper_bounds(node.children, rows)
        for child_index in np.argsort(-bounds.sum(axis=1)):
            self._sweep(
                node.children[child_index], rows, bounds[child_index], first_leaf_ids
            )

    def _upper_bounds(
        self, nodes: Sequence[BallTreeNode], rows: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the integer score for each node and query."""
        centre_scores = (
            np.stack([node.centre for node in nodes]) @ self._queries[rows].T
        )
        return np.floor(
            centre_scores + np.outer([node.radius for node in nodes], self._norms[rows])
        )

    def _may_improve(
        self, node: BallTreeNode, rows: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the queries whose top k the node could improve.

        Ties qualify only with a smaller id, so large groups of duplicate vectors are also pruned.
        """
        kth_scores = self.scores[rows, -1]
        return (bounds > kth_scores) | (bounds == kth_scores) & (
            node.least_id < self.ids[rows, -1]
        )

    def _score_leaf(self, leaf: BallTreeNode, rows: np.ndarray) -> None:
        if not len(rows):
            return
        max_magnitude = self._norms[rows].max() * (
            np.linalg.norm(leaf.centre) + leaf.radius
        )
        dtype = next(
            dtype for dtype, limit in _EXACT_DTYPE_LIMITS if max_magnitude < limit
        )
        scores = self._queries[rows].astype(dtype) @ leaf.points.astype(dtype).T
        self.products += scores.size

        may_improve = self._may_improve(leaf, rows, scores.max(axis=1).astype(np.int64))
        rows = rows[may_improve]
        scores = scores[may_improve].astype(np.int64)
        scores[self._query_ids[rows, None] == leaf.ids] = NO_SCORE
        leaf_top_k = np.argsort(-scores, axis=1, kind="stable")[:, : self._k]
        scores = np.hstack(
            [self.scores[rows], np.take_along_axis(scores, leaf_top_k, axis=1)]
        )
        ids = np.hstack([self.ids[rows], leaf.ids[leaf_top_k]])
        merged_top_k = np.lexsort((ids, -scores), axis=1)[:, : self._k]
        self.scores[rows] = np.take_along_axis(scores, merged_top_k, axis=1)
        self.ids[rows] = np.take_along_axis(ids, merged_top_k, axis=1)
