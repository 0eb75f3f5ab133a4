"""Exact maximum inner product search by branch and bound on a ball tree (Ram and Gray, 2012).

Scores within a ball are bounded above by `query . centre + |query| * radius`. Each query visits the
child with the higher bound first and prunes nodes that cannot beat its current k-th score. Queries
that follow the same path are batched, so scoring uses matrix multiplication.

Vectors contain integers stored as doubles. Scores are exact and clamped to the int64 range.
"""

from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 256
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Padding added to upper bounds, relative to their terms; well above floating-point rounding error.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ball:
    """A ball tree node: an internal node with two children, or a leaf with ids and vectors."""

    centre: np.ndarray
    radius: float
    least_id: int
    children: tuple["Ball", ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Ball:
    """Build a ball tree by median splits along the axis of two distant pivots, down to `LEAF_SIZE`."""
    centre = vectors.mean(axis=0)
    distances = np.linalg.norm(vectors - centre, axis=1)
    radius = distances.max() + _BOUND_TOLERANCE * (
        distances.max() + np.linalg.norm(centre)
    )
    if len(ids) <= LEAF_SIZE:
        return Ball(centre, radius, ids.min(), ids=ids, vectors=vectors)
    left_pivot = vectors[distances.argmax()]
    right_pivot = vectors[np.linalg.norm(vectors - left_pivot, axis=1).argmax()]
    halves = np.array_split(np.lexsort((ids, vectors @ (right_pivot - left_pivot))), 2)
    children = tuple(build_tree(ids[half], vectors[half]) for half in halves)
    return Ball(centre, radius, ids.min(), children)


class TopKSearch:
    """Top-k search for a batch of queries, keeping only matches that beat a per-query threshold.

    Matches rank by score descending, then id ascending. All `k` slots are initialised to the
    threshold, the score and id of a match found elsewhere; `found` marks slots with a better match.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        threshold_scores: np.ndarray,
        threshold_ids: np.ndarray,
        k: int,
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.lengths = np.linalg.norm(queries, axis=1)
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.found = np.zeros_like(self.ids, bool)
        self.scored_pairs = 0

    def explore(self, tree: Ball) -> None:
        """Search a tree and update each query's top-k results, excluding self-matches by id."""
        query_indices = np.arange(len(self.queries))
        self._visit(tree, query_indices, self._bounds(tree, query_indices))

    def _visit(self, node: Ball, active: np.ndarray, bounds: np.ndarray) -> None:
        active = active[self._beats_last(active, bounds[:, None], node.least_id)[:, 0]]
        if not len(active):
            return
        if not node.children:
            self._scan(node, active)
            return
        left, right = node.children
        left_bounds = self._bounds(left, active)
        right_bounds = self._bounds(right, active)
        left_first = left_bounds >= right_bounds
        self._visit(left, active[left_first], left_bounds[left_first])
        self._visit(right, active, right_bounds)
        self._visit(left, active[~left_first], left_bounds[~left_first])

    def _bounds(self, node: Ball, active: np.ndarray) -> np.ndarray:
        """Return an integer upper bound on each active query's score within a node."""
        bounds = np.floor(
            self.queries[active] @ node.centre + self.lengths[active] * node.radius
        )
        in_range = np.abs(bounds) < 2.0**62
        return np.where(
            in_range, np.where(in_range, bounds, 0).astype(np.int64), HIGHEST
        )

    def _beats_last(
        self, active: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_scores = self.scores[active, -1:]
        kth_ids = self.ids[active, -1:]
        return (scores > kth_scores) | (scores == kth_scores) & (ids < kth_ids)

    def _scan(self, leaf: Ball, active: np.ndarray) -> None:
        scores = _inner_products(self.queries[active], leaf.vectors)
        self.scored_pairs += scores.size
        is_better = self._beats_last(active, scores, leaf.ids)
        rows, columns = np.nonzero(
            is_better & (leaf.ids != self.query_ids[active, None])
        )
        changed = np.unique(active[rows])
        query_indices = np.concatenate([np.repeat(changed, self.k), active[rows]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[rows, columns]])
        ids = np.concatenate([self.ids[changed].ravel(), leaf.ids[columns]])
        found = np.concatenate([self.found[changed].ravel(), np.ones(len(rows), bool)])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], changed)[:, None] + np.arange(self.k)
        ]
        self.scores[changed], self.ids[changed] = scores[top_k], ids[top_k]
        self.found[changed] = found[top_k]


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in doubles, falling back to Python ints if precision could be lost."""
    max_product = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0)
    if max_product * queries.shape[1] < 2.0**53:
        return (queries @ vectors.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return np.clip(to_int(queries) @ to_int(vectors).T, LOWEST, HIGHEST).astype(
        np.int64
    )
