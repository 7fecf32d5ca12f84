import math
from collections import Counter

import numpy as np
import pytest

from bronzeyard.llm import embedding_dedup
from bronzeyard.llm.crowds import NO_CLUSTER, Crowds
from bronzeyard.llm.embedding_dedup import near_duplicate_vectors
from bronzeyard.llm.multi_index import MultiIndex, l2_normalize
from tests.llm.corpus import connected_component_ids, table
from tests.support import collect_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, min_cosine=0.98) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_match = np.triu(
        (unit_vectors @ unit_vectors.T >= min_cosine) & (labels[:, None] == labels), 1
    )
    pairs = ids[np.argwhere(is_match)].tolist()
    degrees = Counter(np.ravel(pairs).tolist())
    component_ids = connected_component_ids(ids.tolist(), pairs)
    return sorted((n, degrees[n], component_ids[n]) for n in ids.tolist())


@pytest.mark.parametrize("block_size", [1024, 16])
def test_dense_clusters_and_chains_match_brute_force(spark, block_size):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 16))
    vectors[:200] = vectors[0] + 0.05 * vectors[:200]
    vectors[200:260] = vectors[200]
    vectors[300:320] = np.outer(np.cos(0.11 * np.arange(20)), np.eye(16)[0])
    vectors[300:320, 9] = np.sin(0.11 * np.arange(20))
    labels = [n % 2 * (n < 300) for n in range(600)]
    rows = [*zip(rng.permutation(600).tolist(), vectors.tolist(), labels)]
    input_df = table(spark, rows, SCHEMA)
    result_df = near_duplicate_vectors(input_df, within="label", block_size=block_size)
    assert collect_tuples(result_df) == brute_force(rows)


@pytest.mark.parametrize("block_size", [1024, 32])
def test_adjacent_clusters_and_border_points_match_brute_force(
    spark, block_size, as_if_large
):
    rng = np.random.default_rng(3)
    centroids = np.eye(16)[0] + np.outer([0, 0.22], np.eye(16)[9])
    noise_scales = rng.choice([0.005, 0.02, 0.04], size=(500, 1))
    vectors = centroids[np.arange(500) % 2] + noise_scales * rng.normal(size=(500, 16))
    vectors[:20] = vectors[20:40]
    rows = [(n, vector, int(n % 5 == 0)) for n, vector in enumerate(vectors.tolist())]
    result_df = near_duplicate_vectors(
        table(spark, rows, SCHEMA),
        within="label",
        target_recall=1.0,
        block_size=block_size,
    )
    assert collect_tuples(result_df) == brute_force(rows)


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    original_tiles = embedding_dedup._tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    vectors = 1 + 0.02 * np.random.default_rng(4).normal(size=(5000, 16))
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    higher_dim_rows = [(5000, [*rows[0][1], 9.0], 0), (5001, [*rows[0][1], -9.0], 0)]
    actual = collect_tuples(
        near_duplicate_vectors(table(spark, rows + higher_dim_rows, SCHEMA))
    )
    assert actual == [(n, 4999, 0) for n in range(5000)] + [
        (5000, 0, 5000),
        (5001, 0, 5001),
    ]
    assert sum(tile_row_counts) < 200


def test_farthest_cluster_members_just_meet_threshold():
    angles = np.linspace(-0.5, 0.5, 2000)
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    cluster_ids = Crowds.fit(unit_vectors[np.abs(angles) < 0.05], 0.98).of(unit_vectors)
    same_cluster = (cluster_ids[:, None] == cluster_ids) & (cluster_ids != NO_CLUSTER)
    assert 0.98 <= (unit_vectors @ unit_vectors.T)[same_cluster].min() < 0.9802


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    anchors = l2_normalize(rng.normal(size=(1500, 64)))
    noise = rng.normal(size=(1500, 64))
    orthogonal = l2_normalize(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(1500) < 1000, 0.9801, 0.9799)[:, None]
    vectors = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    result_df = near_duplicate_vectors(table(spark, rows, SCHEMA), sample_size=500)
    matched = {row for row in collect_tuples(result_df) if row[1]}
    expected = {row for row in brute_force(rows) if row[1]}
    assert matched <= expected and len(matched) >= 0.99 * len(expected) == 0.99 * 2000


def test_index_probes_few_cells_in_distance_order():
    sample = l2_normalize(np.random.default_rng(2).normal(size=(2000, 32)))
    index = MultiIndex.fit(sample, codewords=20, min_cosine=0.98, target_recall=0.99)
    cells, counts = index.visit(sample[:100])
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    for vector, probed_cells in zip(sample, np.split(cells, np.cumsum(counts)[:-1])):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        num_probes = np.count_nonzero(distances <= distances.min() + index.slack)
        assert probed_cells.tolist() == np.argsort(distances)[:num_probes].tolist()
    assert counts.mean() < 0.05 * len(centroids)


def test_edge_case_vectors_have_no_matches(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    matching_rows = [(30, [1.0, 2.0], 0)] * 2 + [
        (31, [1e200, 2e200], 0),
        (None, [2.0, 4.0], 0),
    ]
    result_df = near_duplicate_vectors(
        table(spark, rows + matching_rows, SCHEMA), within="label"
    )
    expected = [(n, 0, n) for n, _, _ in rows] + [
        (n, 3, 30) for n, _, _ in matching_rows
    ]
    assert Counter(collect_tuples(result_df)) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, [3.0], 0)]])
def test_handles_empty_and_single_vector_input(spark, rows):
    assert collect_tuples(near_duplicate_vectors(table(spark, rows, SCHEMA))) == [
        (1, 0, 1)
    ] * len(rows)
