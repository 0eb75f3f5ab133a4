"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds the cap height.
Similar vectors tend to pass the same filters. A product code builds each direction from one short
codeword per block of coordinates. A few hundred codewords thus represent millions of directions,
and list decoding finds all the filters a vector passes without an exhaustive search.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

SKETCH_BITS = 256
# Average number of filters a vector passes per code, and of vectors that pass each filter.
FILTERS_PER_CODE, VECTORS_PER_FILTER = 3, 8

_MAX_WORDS, _MIN_WORDS = 128, 8
# Shorter vectors are embedded in this many dimensions so blocks are wide enough for the codewords.
_MIN_WIDTH = 48
_CALIBRATION_PAIRS = 2_000


class ProductCode:
    """A code of `n_words ** n_blocks` randomly rotated unit directions with a shared cap height."""

    def __init__(
        self, dimension: int, n_blocks: int, n_words: int, rng: np.random.Generator
    ):
        width = math.ceil(max(dimension, _MIN_WIDTH) / n_blocks)
        rotation, _ = np.linalg.qr(rng.standard_normal((n_blocks * width, dimension)))
        subcodes = l2_normalise(
            rng.standard_normal((n_blocks, n_words, width))
        ) / math.sqrt(n_blocks)
        self.words = subcodes @ rotation.reshape(n_blocks, width, dimension)
        self.height = _cap_height(
            FILTERS_PER_CODE / n_words**n_blocks, n_blocks * width
        )
        self.first_filter = int(rng.integers(2**62))

    def nearest(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest filter for each unit vector."""
        n_blocks, n_words, _ = self.words.shape
        word_ids = (unit_vectors @ self.words.mT).argmax(axis=2)
        return self.first_filter + np.ravel_multi_index(word_ids, (n_words,) * n_blocks)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and the ids of the filters each vector passes, or its nearest if none.

        A branch is pruned once the best codewords of the remaining blocks can no longer bring its
        score up to the cap height, so every surviving branch yields a filter.
        """
        scores = unit_vectors @ self.words.mT
        max_scores = scores.max(axis=2)
        rows = np.arange(len(unit_vectors))
        filters = np.zeros(len(unit_vectors), np.int64)
        residuals = np.minimum(self.height, max_scores.sum(axis=0) - 1e-9)
        for block, block_scores in enumerate(scores):
            required_scores = residuals - max_scores[block + 1 :].sum(axis=0)[rows]
            branches, word_ids = np.nonzero(
                block_scores[rows] >= required_scores[:, None]
            )
            rows = rows[branches]
            filters = filters[branches] * block_scores.shape[1] + word_ids
            residuals = residuals[branches] - block_scores[rows, word_ids]
        return rows, self.first_filter + filters


@dataclass(frozen=True)
class FilterPlan:
    """Filter configuration from which every task deterministically derives the same filters."""

    population: int
    threshold: float
    recall: float
    seed: int = 0


@lru_cache(maxsize=8)
def product_codes(plan: FilterPlan, dimension: int) -> list[ProductCode]:
    """Build enough independent codes to reach the target `recall` for pairs at the threshold.

    Code size scales with the population to keep the number of vectors per filter constant. The
    recall of one code is estimated on random pairs, which the random rotation makes representative.
    """
    rng = np.random.default_rng([plan.seed, dimension])
    n_filters = max(plan.population * FILTERS_PER_CODE / VECTORS_PER_FILTER, 2)
    n_blocks = max(math.ceil(math.log(n_filters, _MAX_WORDS)), 2)
    n_words = max(math.ceil(n_filters ** (1 / n_blocks)), _MIN_WORDS)

    width = max(dimension, _MIN_WIDTH)
    left, noise = l2_normalise(rng.standard_normal((2, _CALIBRATION_PAIRS, width)))
    orthogonal = l2_normalise(noise - left * np.vecdot(left, noise)[:, None])
    right = plan.threshold * left + math.sqrt(1 - plan.threshold**2) * orthogonal
    trial_code = ProductCode(width, n_blocks, n_words, rng)
    collisions = set(zip(*trial_code.decode(left))) & set(
        zip(*trial_code.decode(right))
    )
    recall_per_code = (len({row for row, _ in collisions}) + 1) / (
        _CALIBRATION_PAIRS + 2
    )

    n_codes = math.ceil(math.log(1 - plan.recall) / math.log(1 - recall_per_code))
    return [ProductCode(dimension, n_blocks, n_words, rng) for _ in range(n_codes)]


def sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Compute a SimHash sketch of `SKETCH_BITS` bits per vector, as a row of 64-bit words.

    The normalised Hamming distance between two sketches estimates the vectors' angle divided by pi.
    """
    hyperplanes = np.random.default_rng(0).standard_normal(
        (unit_vectors.shape[1], SKETCH_BITS)
    )
    return np.packbits(unit_vectors @ hyperplanes > 0, axis=1).view(np.int64)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length along the last axis."""
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _cap_height(area_fraction: float, dimension: int) -> float:
    """Return the height of the cap that covers the given fraction of the sphere."""
    heights = np.linspace(1, -1, 20_001)
    area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(np.interp(area_fraction, area / area[-1], heights))
