"""Exact maximum inner-product search within a shard, using branch and bound over a ball tree.

The score of any vector in a ball is bounded above by `query . centre + |query| * radius` (Ram and
Gray, "Maximum Inner-Product Search Using Cone Trees", 2012).
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

MAX_SCORE = np.iinfo(np.int64).max
NO_SCORE = np.iinfo(np.int64).min

# Bounds use floating point. This tolerance prevents rounding errors from pruning a top-k result.
_BOUND_TOLERANCE = 1e-9


@dataclass
class Ball:
    """A ball tree node whose shard `rows` all lie within `radius` of `centre`."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...]


def build_tree(points: np.ndarray, rows: np.ndarray, leaf_size: int) -> Ball:
    """Build a ball tree by recursively splitting rows along the axis between two distant points.

    Each split halves the rows, so the recursion terminates even if all points are identical.
    """

    def distances_from(origin: np.ndarray) -> np.ndarray:
        return np.linalg.norm(node_points - origin, axis=1)

    node_points = points[rows]
    centre = node_points.mean(axis=0)
    centre_distances = distances_from(centre)
    children = ()
    if len(rows) > leaf_size:
        pivot = node_points[centre_distances.argmax()]
        projections = node_points @ (
            node_points[distances_from(pivot).argmax()] - pivot
        )
        halves = np.array_split(rows[np.argsort(projections, kind="stable")], 2)
        children = tuple(build_tree(points, half, leaf_size) for half in halves)
    radius = centre_distances.max()
    return Ball(
        rows,
        centre,
        radius + _BOUND_TOLERANCE * (radius + np.linalg.norm(centre)),
        children,
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer vectors, saturating at 64 bits."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    exact_products = queries.astype(object) @ vectors.astype(object).T
    return exact_products.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)


class TopK:
    """The top-k `scores` and `ids` for each query in a block, by descending score, ascending ID.

    Each query is initialised with `k` copies of its lower bound, the kth best result from other
    shards. Only candidates that outrank this bound are inserted, and they are flagged in `found`.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        lower_bound_scores: np.ndarray,
        lower_bound_ids: np.ndarray,
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.scores = np.repeat(lower_bound_scores[:, None], k, axis=1)
        self.ids = np.repeat(lower_bound_ids[:, None], k, axis=1)
        self.found = np.zeros(self.ids.shape, bool)
        self.scored_pairs = 0

    def _score_leaf(
        self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        scores = _inner_products(self.queries[active], vectors)
        self.scored_pairs += scores.size
        kth_score = self.scores[active, -1:]
        kth_id = self.ids[active, -1:]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        is_better &= ids != self.query_ids[active, None]
        has_better = is_better.any(axis=1)
        active = active[has_better]
        is_better = is_better[has_better]
        scores = np.hstack(
            [self.scores[active], np.where(is_better, scores[has_better], NO_SCORE)]
        )
        ids = np.hstack([self.ids[active], np.broadcast_to(ids, is_better.shape)])
        found = np.hstack([self.found[active], is_better])
        top_k_indices = np.lexsort((ids, ~scores))[:, : self.k]
        for target, merged in (
            (self.scores, scores),
            (self.ids, ids),
            (self.found, found),
        ):
            target[active] = np.take_along_axis(merged, top_k_indices, axis=1)

    def search(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> None:
        """Search the shard's ball tree best-first, prioritising nodes by upper bound.

        Each node is evaluated only for the queries whose top-k results it could improve.
        """
        points = self.queries.astype(float)
        query_norms = np.linalg.norm(points, axis=1)
        counter = count()
        root = build_tree(vectors.astype(float), np.arange(len(ids)), leaf_size)
        heap = [
            (
                0.0,
                next(counter),
                root,
                np.arange(len(points)),
                np.full(len(points), np.inf),
            )
        ]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= self.scores[active, -1]]
            if not len(active):
                continue
            if not node.children:
                self._score_leaf(active, ids[node.rows], vectors[node.rows])
            for child in node.children:
                bounds = (
                    points[active] @ child.centre + query_norms[active] * child.radius
                )
                heapq.heappush(
                    heap, (-bounds.max(), next(counter), child, active, bounds)
                )
