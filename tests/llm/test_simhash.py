import random
import re
from itertools import combinations

import pytest
import xxhash

from bronzeyard.llm.simhash import (
    grid_masks,
    keep_representatives,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    connected_component_ids,
    random_text,
    split_words,
)
from tests.support import collect_tuples


def fingerprint(text) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force(rows, max_distance=3) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    cluster_ids = connected_component_ids(fingerprints, edges)
    return sorted(
        (doc_id, fingerprints[doc_id], cluster_ids[doc_id]) for doc_id, _ in rows
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    mutated_words = random_text(1, 300).split()
    texts = []
    for step in range(120):
        mutated_words[rng.randrange(300)] = f"edit{step}"
        texts += [
            " ".join(mutated_words),
            f"{random_text(2, 400)} tail{step}",
            random_text(3, 20).upper(),
        ]
    texts += [*EDGE_CASE_TEXTS, random_text(3, 20), "a b c d", random_text(4, 20_000)]
    return [
        *zip(rng.sample(range(-50, 1000), len(texts)), texts),
        (2000, "x"),
        (2000, "x"),
    ]


@pytest.mark.parametrize(
    "settings", [{}, {"segment_bits": 8, "block_size": 8, "max_distance": 2}]
)
def test_clusters_match_brute_force(spark, rows, settings):
    actual = collect_tuples(find_near_duplicates(documents(spark, rows), **settings))
    expected = brute_force(rows, settings.get("max_distance", 3))
    assert [
        (doc_id, simhash % 2**64, cluster_id) for doc_id, simhash, cluster_id in actual
    ] == expected


@pytest.mark.parametrize("points", [1, 10**7, 10**11])
def test_changing_any_three_axes_leaves_at_least_one_grid_unaffected(points):
    masks = grid_masks(points, max_distance=3, segment_bits=2)
    for axes in combinations(range(32), 3):
        changed_bits = sum(3 << 2 * axis for axis in axes)
        assert not all(mask & changed_bits for mask in masks)


def test_keeps_one_row_per_cluster(spark, as_if_large):
    rows = [(n, random_text(0, 50)) for n in range(5, 30)] + [
        (5, random_text(0, 50)),
        (None, random_text(0, 50)),
    ]
    input_df = documents(spark, [*rows, (40, random_text(1, 50)), (41, None), (42, "")])
    deduped_df = keep_representatives(input_df, find_near_duplicates(input_df))
    assert deduped_df.dtypes == input_df.dtypes and collect_tuples(
        deduped_df, "doc_id"
    ) == [(5,), (40,), (41,)]


def test_empty_input_returns_no_clusters(spark):
    assert not collect_tuples(find_near_duplicates(documents(spark, [])))
