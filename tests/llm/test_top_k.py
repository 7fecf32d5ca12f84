import math

import numpy as np
import pytest

from bronzeyard.llm.m_tree import MTree
from bronzeyard.llm.top_k import quantize, top_k
from tests.llm.corpus import table
from tests.support import collect_tuples

INTEGER_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


def brute_force(queries, candidates, k) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, i + 1, vec_id, -score)
            for i, (score, vec_id) in enumerate(sorted(scores)[:k])
        ]
    return sorted(results)


@pytest.mark.parametrize("spread", [2, 60, 3 * 10**8])
def test_partitioned_top_k_matches_brute_force(spark, spread):
    vectors = np.random.default_rng(0).integers(-spread, spread, (600, 6)).tolist()
    rows = [(n - 5, vectors[0 if n % 3 == 0 else n]) for n in range(600)]
    rows += [(700, [0] * 6), (701, [1, 2]), (702, []), *[(703, [spread] * 6)] * 9]
    queries = [*rows[:600:7], *rows[600:604]]
    queries_df = table(spark, queries + queries[:3], INTEGER_EMBEDDING_SCHEMA)
    candidates_df = table(
        spark,
        [*rows, (None, [9] * 6), (800, None), (801, [None] * 6)],
        INTEGER_EMBEDDING_SCHEMA,
    )
    result_df = top_k(
        queries_df, candidates_df, 7, page_size=4, shard_size=150, lane_size=40
    )
    assert collect_tuples(result_df) == brute_force(queries, rows, 7)


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [1]), (2, [-3]), (3, [2**62])]
    input_df = table(spark, rows, INTEGER_EMBEDDING_SCHEMA)
    empty_df = table(spark, [], INTEGER_EMBEDDING_SCHEMA)
    expected = [(*row[:3], max(row[3], -(2**63))) for row in brute_force(rows, rows, 5)]
    assert collect_tuples(top_k(input_df, input_df, 5)) == expected
    assert (
        collect_tuples(top_k(input_df, empty_df, 5))
        == collect_tuples(top_k(empty_df, input_df, 5))
        == []
    )


def test_quantize_floors_values_and_drops_invalid_vectors(spark):
    rows = [
        (1, [0.51, -0.01]),
        (2, None),
        (3, [None]),
        (4, [math.nan]),
        (5, [-math.inf]),
    ]
    input_df = table(spark, rows, "vec_id long, embedding array<float>")
    assert collect_tuples(quantize(input_df, 64)) == [(1, [32, -1])]


def test_m_tree_prunes_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(50, 16))
    centroids = (
        1000 * centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    ).astype(int)
    vectors = centroids[np.arange(10_000) % 50] + rng.integers(-5, 6, (10_000, 16))
    tree = MTree(np.arange(10_000), vectors, page_size=64)
    query_indices, _, scores = tree.search(-np.ones(200, int), vectors[:200], 5)
    expected_scores = np.sort(vectors[:200] @ vectors.T)[:, -5:]
    assert (
        scores[np.lexsort([scores, query_indices])] == expected_scores.ravel()
    ).all()
    assert tree.comparisons < 0.2 * 200 * 10_000
