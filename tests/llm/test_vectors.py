"""Tests for embedding near-duplicate detection and top-k search against brute force."""

import math
from functools import reduce

import numpy as np
import pytest

from tests.llm.corpus import embeddings, reference_components
from tests.rows import values
from tests.settings import settings
from wattledger.llm import embedding_dedup
from wattledger.llm.ball_trees import HIGHEST, LOWEST, TopKSearch, build_tree
from wattledger.llm.cap_filters import (
    FilterPlan,
    ProductCode,
    l2_normalise,
    product_codes,
)
from wattledger.llm.components import connected_components
from wattledger.llm.embedding_dedup import embedding_groups
from wattledger.llm.top_k import top_matches

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def test_list_decoding_finds_all_filters_above_threshold():
    rng = np.random.default_rng(1)
    code = ProductCode(64, 3, 12, rng)
    unit_vectors = l2_normalise(rng.standard_normal((200, 64)))
    directions = reduce(lambda acc, x: (acc[:, None] + x).reshape(-1, 64), code.words)
    scores = unit_vectors @ directions.T
    expected_mask = (scores >= code.height) | (
        scores == scores.max(axis=1, keepdims=True)
    )
    row_indices, filter_ids = code.decode(unit_vectors)
    assert sorted(zip(row_indices, filter_ids - code.first_filter)) == list(
        zip(*np.nonzero(expected_mask))
    )
    assert (
        code.nearest(unit_vectors) - code.first_filter == scores.argmax(axis=1)
    ).all()


@pytest.mark.parametrize("population", [100, 10**5, 10**9])
def test_pairs_at_similarity_threshold_share_filter_at_any_scale(population):
    left, random_directions = l2_normalise(
        np.random.default_rng(2).standard_normal((2, 500, 64))
    )
    orthogonal = l2_normalise(
        random_directions - left * np.vecdot(left, random_directions)[:, None]
    )
    right = 0.9 * left + math.sqrt(1 - 0.81) * orthogonal
    matched_rows = set()
    for code in product_codes(FilterPlan(population, 0.9, 0.999), 64):
        collisions = set(zip(*code.decode(left))) & set(zip(*code.decode(right)))
        matched_rows |= {row for row, _ in collisions}
    assert len(matched_rows) >= 495


def test_link_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(3)

    def generate_cluster(size: int, noise: float) -> np.ndarray:
        return rng.standard_normal(32) + noise * rng.standard_normal((size, 32))

    random_walk = np.cumsum(rng.standard_normal((60, 32)), axis=0)
    clusters = [
        generate_cluster(1500, 0.01),
        generate_cluster(200, 0),
        generate_cluster(150, 0.15),
        generate_cluster(150, 0.36),
    ]
    vectors = np.concatenate(
        [*clusters, random_walk, random_walk[:9], rng.standard_normal((600, 32))]
    )
    vectors = rng.permutation(vectors)
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9
    min_neighbours = adjacency.argmax(axis=1)
    cross_edges = np.argwhere(adjacency & (min_neighbours[:, None] != min_neighbours))
    components = reference_components(
        range(len(vectors)), [*enumerate(min_neighbours), *cross_edges]
    )

    actual_df = embedding_groups(embeddings(spark, enumerate(vectors)), recall=1 - 1e-9)
    assert values(actual_df) == [
        (vec_id, adjacency[vec_id].sum() - 1, component_id)
        for vec_id, component_id in components.items()
    ]


def test_large_near_duplicate_cluster_avoids_pairwise_expansion(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centre = rng.standard_normal(64)
    noise = np.repeat([0.05, 0.48], [6000, 4])[:, None] * rng.standard_normal(
        (6004, 64)
    )
    unit_vectors = l2_normalise(centre + noise)
    edge_counts = []

    def connected_components_spy(edges_df):
        edge_counts.append(edges_df.distinct().count())
        return connected_components(edges_df)

    monkeypatch.setattr(
        embedding_dedup, "connected_components", connected_components_spy
    )
    # Small Arrow batches split the cluster into over 300 subclusters, or 45,000 pairs if expanded.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        actual = values(
            embedding_groups(
                embeddings(spark, enumerate(unit_vectors)), recall=1 - 1e-9
            )
        )
    degrees = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    assert actual == [
        (vec_id, degree, 0 if degree else vec_id)
        for vec_id, degree in enumerate(degrees)
    ]
    assert 300 <= edge_counts[0] < 5000


def test_embedding_groups_handles_edge_case_vectors(spark):
    singletons = [
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        [0.0, 0.0],
        [0.0, 0.0],
        [],
        [],
        [-1.0],
        [3.0, 1.0, 0.0, 0.0],
    ]
    rows = [
        (20, [3.0, 1.0, 0.0]),
        (21, [3.0, 0.0, 1.0]),
        (22, [1e300, 0.0]),
        (23, [1e-300, 0.0]),
    ]
    rows += [(24, [5.0]), (24, [5.0]), (None, [5.0]), *enumerate(singletons)]
    assert values(embedding_groups(embeddings(spark, rows))) == [
        (None, 0, None),
        *((vec_id, 0, vec_id) for vec_id in range(len(singletons))),
        *[(20, 1, 20), (21, 1, 20), (22, 1, 22), (23, 1, 22), (24, 1, 24), (24, 1, 24)],
    ]


def test_top_matches_equal_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(4)
    coarse_vectors = rng.integers(-1, 2, (500, 8)) / 256
    vectors = np.concatenate(
        [rng.standard_normal((600, 8)), coarse_vectors, np.ones((400, 8))]
    )
    vectors = rng.permutation(vectors)
    quantised = np.floor(256 * vectors).astype(int)
    expected = []
    for query_id in range(0, len(quantised), 7):
        scores = quantised @ quantised[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    df = embeddings(spark, enumerate(vectors))
    assert (
        values(top_matches(df.filter("vec_id % 7 = 0"), df, rows_per_task=80))
        == expected
    )


def test_top_matches_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [1.0]),
        (3, []),
        (4, [1e30, 0.0]),
    ]
    rows += [
        (5, [2.0**45, 1 / 256]),
        (None, [9.0, 9.0]),
        *enumerate(INVALID_VECTORS, start=6),
    ]
    candidates_df = embeddings(spark, rows)
    actual_df = top_matches(
        candidates_df.filter("vec_id IN (1, 6, 7) OR vec_id IS NULL"), candidates_df
    )
    expected = [
        (1, 1, 4, HIGHEST),
        (1, 2, 5, 2**61 - 1),
        (1, 3, 2, 65536),
        (1, 4, 3, 0),
    ]
    assert values(actual_df) == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert (
        values(embedding_groups(empty_df))
        == values(top_matches(empty_df, empty_df))
        == []
    )


def test_bounds_prune_clustered_and_tied_vectors_and_shared_lower_bound_prunes_more():
    rng = np.random.default_rng(5)
    centres = 256 * l2_normalise(rng.standard_normal((40, 16)))
    vectors = np.floor(rng.choice(centres, 30_000) + rng.normal(0, 3, (30_000, 16)))
    vectors[::3] = vectors[0]
    ids = np.arange(30_000)
    tree = build_tree(ids, vectors)

    def run_search(
        lower_bound_scores: np.ndarray, lower_bound_ids: np.ndarray
    ) -> TopKSearch:
        top_k_search = TopKSearch(
            ids[:60], vectors[:60], lower_bound_scores, lower_bound_ids, 5
        )
        top_k_search.explore(tree)
        return top_k_search

    baseline = run_search(np.full(60, LOWEST), np.full(60, HIGHEST))
    scores = vectors[:60] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert (baseline.ids == np.argsort(-scores, kind="stable")[:, :5]).all()
    assert baseline.scored_pairs < 0.3 * scores.size
    bounded = run_search(baseline.scores[:, 0] + 9000, np.full(60, HIGHEST))
    assert bounded.scored_pairs < baseline.scored_pairs and not bounded.found.any()
