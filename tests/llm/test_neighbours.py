"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np

from tallyhouse.llm.dimension_scan import Vectors, prune_candidate_pairs
from tallyhouse.llm.neighbours import (
    SearchConfig,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from tallyhouse.llm.vector_index import build_index
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        candidate_ids = np.array([vec_id for vec_id in vectors if vec_id != query_id])
        scores = (
            np.array([vectors[vec_id] for vec_id in candidate_ids]) * vectors[query_id]
        ).cumsum(axis=1)[:, -1]
        top_k = np.lexsort((candidate_ids, -scores))[:k]
        rows += [
            (query_id, rank, candidate_ids[i], scores[i])
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def test_recall_with_varying_norms_clusters_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((1500, 40)) + rng.standard_normal((15, 40)).repeat(
        100, axis=0
    )
    matrix *= rng.uniform(0.5, 2, (1500, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    rows = table(spark, VECTORS_SCHEMA, vectors.items())
    index = build_index(rows, max_training_rows=500)
    queries_df = rows.filter("vec_id % 10 = 0")
    approx_df = nearest_neighbours(
        index,
        queries_df,
        10,
        SearchConfig(sample_queries=60, shard_rows=200, block_queries=40),
    )
    rows, expected = to_sorted_tuples(approx_df, *RESULT_COLUMNS), brute_force_knn(
        vectors, range(0, 1500, 10), 10
    )

    assert index.list_sizes.sum() == 1500
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    recall_at_k = len(
        {(q, v, score) for q, _, v, score in rows}
        & {(q, v, score) for q, _, v, score in expected}
    ) / len(expected)
    assert recall_at_k >= 0.9
    exact_df = exact_neighbours(index, queries_df, 10)
    assert to_sorted_tuples(exact_df, *RESULT_COLUMNS) == expected
    assert math.isclose(recall(approx_df, exact_df), recall_at_k)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        -20: [1.0, 0.0],
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [-2.0, 0.5],
        4: [0.0, 2.0**100],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        (2, [1.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 5),
    ]
    rows = table(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "'old' AS list", "'old' AS score"
    )
    assert to_sorted_tuples(
        nearest_neighbours(build_index(rows), rows, 20), *RESULT_COLUMNS
    ) == brute_force_knn(valid_vectors, valid_vectors, 20)


def test_excess_duplicates_are_pruned_from_scan_but_still_get_neighbours(spark):
    vectors = {vec_id: [3.0, -0.0 if vec_id % 2 else 0.0] for vec_id in range(60)} | {
        60: [1.0, 1.0],
        61: [4.0, -9.0],
    }
    vectors_df = table(spark, VECTORS_SCHEMA, vectors.items())
    index = build_index(vectors_df)
    assert to_sorted_tuples(index.first_copies(4).entries, "vec_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (60,),
        (61,),
    ]
    assert index.first_copies(60) is index
    neighbours_df = nearest_neighbours(
        index, vectors_df, 3, SearchConfig(probes=len(index.list_sizes))
    )
    assert to_sorted_tuples(neighbours_df, *RESULT_COLUMNS) == brute_force_knn(
        vectors, vectors, 3
    )


def test_query_probes_more_lists_until_k_neighbours_are_found(spark):
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        enumerate(np.random.default_rng(1).standard_normal((400, 3)).tolist()),
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter("vec_id < 5"),
        100,
        SearchConfig(probes=1),
    )
    assert neighbours_df.count() == 500


def test_partial_distance_pruning_rarely_drops_true_neighbours():
    points = np.random.default_rng(2).standard_normal((2100, 128))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = Vectors(np.arange(2100), points, np.ones(2100), points.astype(np.float32))
    true_pairs = set(zip(*np.nonzero(points[:100] @ points[100:].T >= 0.2)))
    conservative_pairs, aggressive_pairs = (
        set(
            zip(
                *prune_candidate_pairs(
                    vectors[:100], np.full(100, 0.2), vectors[100:], 16, margin
                )
            )
        )
        for margin in (2.1, 0)
    )
    assert len(conservative_pairs ^ true_pairs) < 0.01 * len(true_pairs)
    assert len(aggressive_pairs & true_pairs) < 0.7 * len(true_pairs)
