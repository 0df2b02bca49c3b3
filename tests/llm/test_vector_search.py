"""Tests for vector search, compared with exact inner-product search."""

import numpy as np
import pytest

from tests.llm.support import with_clashing_columns
from tests.support import collect_tuples
from trackflow.llm.centroids import (
    CentroidGraph,
    balanced_centroids,
    assign_to_lists,
    squared_distances,
    l2_normalize,
)
from trackflow.llm.vector_search import build_index, nearest_neighbours
from trackflow.session import create_local_dataframe


def table(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")
    )


def clustered(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 16))
    return centres[rng.integers(0, 20, count)] + rng.normal(0, 0.3, (count, 16))


def search(spark, vectors: np.ndarray, k: int, **index_options) -> list[tuple]:
    vectors_df = table(spark, enumerate(vectors.tolist()))
    return sorted(
        collect_tuples(
            nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 20 = 0"), k, **index_options
            )
        )
    )


def exact_neighbours(vectors: np.ndarray, k: int) -> list[tuple]:
    neighbours = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        top_k = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:k]
        neighbours += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, start=1)
        ]
    return neighbours


@pytest.mark.parametrize("shape", ["clustered, of any length", "without structure"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    scaled_vectors = clustered(3_000) * rng.lognormal(0, 0.5, (3_000, 1))
    vectors = (
        scaled_vectors
        if "clustered" in shape
        else l2_normalize(rng.normal(size=(3_000, 32)))
    ).astype("f4")
    actual = search(spark, vectors, 10, list_rows=16, block_rows=1_000)
    expected = exact_neighbours(vectors, 10)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(q, n, score) for q, _, n, score in actual} & {
        (q, n, score) for q, _, n, score in expected
    }
    assert len(hits) / len(expected) >= 0.9


def test_ties_between_duplicate_vectors_are_broken_by_id(spark):
    vectors = l2_normalize(clustered(900)).astype("f4")
    vectors[::3] = vectors[0]
    actual = search(spark, vectors, 5, block_rows=100)
    assert [r for r in actual if r[0] % 3 == 0] == [
        r for r in exact_neighbours(vectors, 5) if r[0] % 3 == 0
    ]


def test_duplicates_are_indexed_but_pruned_for_top_k_search(spark):
    rows = [(n, [1, 0]) for n in [0, 0, *range(200)]] + [
        (n, [n, 1]) for n in range(200, 210)
    ]
    index = build_index(table(spark, rows))
    assert index.members.count() == len(rows)
    candidate_ids = sorted(collect_tuples(index.for_top(3).members, "vec_id"))
    assert candidate_ids == list(zip([0, 1, 2, 3, *range(200, 210)]))


def test_inverted_list_larger_than_a_block_is_fully_searched(spark):
    vectors = clustered(600).astype("f4")
    assert search(spark, vectors, 5, list_rows=300, block_rows=100) == exact_neighbours(
        vectors, 5
    )


def test_invalid_and_duplicate_rows_are_ignored(spark):
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 1],
        [1, 1, 1],
    ]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [2, 1]),
        (1, [3, 1]),
        (2, [-1, 5]),
        (None, [9, 9]),
    ]
    vectors_df = table(
        spark,
        rows
        + [
            (20 * n, embedding)
            for n, embedding in enumerate(invalid_embeddings, start=1)
        ],
    )
    neighbours_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"))
    assert sorted(collect_tuples(neighbours_df)) == [(0, 1, 1, 3), (0, 2, 2, -1)]


def test_empty_input_returns_no_rows(spark):
    non_empty_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    assert nearest_neighbours(empty_df, non_empty_df).collect() == []
    assert nearest_neighbours(non_empty_df, empty_df).collect() == []


def test_inverted_lists_are_balanced_and_only_boundary_vectors_are_replicated():
    points = l2_normalize(clustered(4_000))
    list_sizes = np.bincount(
        (points @ balanced_centroids(points, 100).T).argmax(axis=1)
    )
    assert list_sizes.max() < 3 * 40
    boundary_and_interior = l2_normalize(np.array([[1.0, 0.95, 0], [1, 0.1, 0]]))
    assignments = assign_to_lists(
        boundary_and_interior, np.eye(3), replicas=4, slack=0.1
    )
    assert [list_ids.tolist() for list_ids in assignments] == [[0, 1], [0]]


def test_graph_search_finds_centroids_within_distance_ratio():
    points = l2_normalize(np.random.default_rng(2).normal(size=(1_100, 8)))
    centroids = points[:1_000]
    queries = points[1_000:]
    distances = np.sqrt(squared_distances(queries, centroids))
    expected = distances <= 1.5 * distances.min(axis=1, keepdims=True)
    selected = CentroidGraph.build(centroids).search(queries, ratio=1.5, beam=5)
    assert (
        selected & expected
    ).sum() > 0.98 * expected.sum() and selected.mean() < 0.05
