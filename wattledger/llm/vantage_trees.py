"""Vantage-point trees over 64-bit fingerprints under the Hamming distance (Yianilos, 1993).

Each node partitions fingerprints by their distance to a vantage point. By the triangle inequality,
two fingerprints within `max_distance` of each other differ by at most `max_distance` in that
distance. The inner branch therefore extends `max_distance` beyond its radius, so every close pair
shares a branch and all other cross-branch pairs can be pruned.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 256

_CANDIDATES, _WITNESSES = 4, 256
# A split that leaves more than this fraction in one branch only duplicates work.
_MAX_BRANCH_FRACTION = 0.85
_CELLS_PER_STEP = 2**20


class Split(NamedTuple):
    """An internal node. Each child is another `Split` or a leaf id."""

    vantage: np.uint64
    radius: int
    inner: "Split | int"
    outer: "Split | int"


def build_tree(
    fingerprints: np.ndarray, max_distance: int, leaf_size: int
) -> Split | int:
    """Build a tree with at most `leaf_size` fingerprints per leaf, unless no good split exists."""
    leaf_ids = count()

    def build_subtree(subset: np.ndarray) -> Split | int:
        best_split = (
            _find_best_split(subset, max_distance) if len(subset) > leaf_size else None
        )
        if best_split is None:
            return next(leaf_ids)
        inner_mask, outer_mask = _get_branch_masks(subset, *best_split, max_distance)
        return Split(
            *best_split,
            build_subtree(subset[inner_mask]),
            build_subtree(subset[outer_mask]),
        )

    return build_subtree(np.random.default_rng(0).permutation(np.sort(fingerprints)))


def assign_to_leaves(
    tree: Split | int, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id of each non-empty leaf and the indices of the fingerprints assigned to it."""
    stack = [(tree, np.arange(len(fingerprints)))]
    while stack:
        node, indices = stack.pop()
        if len(indices) and isinstance(node, Split):
            inner_mask, outer_mask = _get_branch_masks(
                fingerprints[indices], node.vantage, node.radius, max_distance
            )
            stack += [
                (node.inner, indices[inner_mask]),
                (node.outer, indices[outer_mask]),
            ]
        elif len(indices):
            yield node, indices


def find_close_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the indices of all pairs within `max_distance` as (2, n) arrays. Pairs may repeat."""
    for _, indices in assign_to_leaves(
        build_tree(fingerprints, max_distance, LEAF_SIZE), fingerprints, max_distance
    ):
        subset = fingerprints[indices]
        chunk_size = max(_CELLS_PER_STEP // len(indices), 1)
        for start in range(0, len(subset), chunk_size):
            distances = np.bitwise_count(
                subset[start : start + chunk_size, None] ^ subset[start:]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= max_distance), len(subset) - start
            )
            if (upper_triangle := left < right).any():
                yield indices[
                    start + np.stack([left[upper_triangle], right[upper_triangle]])
                ]


def _get_branch_masks(
    fingerprints: np.ndarray, vantage_point: np.uint64, radius: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(fingerprints ^ vantage_point)
    return distances <= radius + max_distance, distances > radius


def _find_best_split(
    shuffled_fingerprints: np.ndarray, max_distance: int
) -> tuple[np.uint64, int] | None:
    """Return the candidate vantage point and radius that minimise the size of the larger branch."""
    sample = shuffled_fingerprints[-_WITNESSES:]
    num_bins = 65 + max_distance
    vantage_points = shuffled_fingerprints[:_CANDIDATES]
    distances = np.bitwise_count(vantage_points[:, None] ^ sample)
    cumulative_counts = np.cumsum(
        [np.bincount(row, minlength=num_bins) for row in distances], axis=1
    )
    max_branch_sizes = np.maximum(
        cumulative_counts[:, max_distance:], len(sample) - cumulative_counts[:, :65]
    )
    best_index, radius = np.unravel_index(
        max_branch_sizes.argmin(), max_branch_sizes.shape
    )
    if max_branch_sizes[best_index, radius] > _MAX_BRANCH_FRACTION * len(sample):
        return None
    return vantage_points[best_index], int(radius)
