"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import math
import random
import re
from itertools import combinations

import pytest

from bronzeyard import schemas
from bronzeyard.operators import similarity
from bronzeyard.plans.matching import near_duplicate_opportunities
from tests.support import make_delivery, make_df, stored, collect_tuples


def all_similar_pairs(listings, threshold=0.7) -> dict:
    shingles = {}
    for row in listings:
        text = f"{row.get('title') or ''} {row.get('description') or ''}"
        words = re.findall(r"[^\W_]+", text.lower())
        shingles[row["delivery_id"], row["source_system"]] = set(
            zip(words, words[1:], words[2:])
        )
    pairs = {}
    for left, right in combinations(
        sorted(key for key in shingles if shingles[key]), 2
    ):
        jaccard = len(shingles[left] & shingles[right]) / len(
            shingles[left] | shingles[right]
        )
        if left[1] != right[1] and jaccard >= threshold:
            pairs[left[0], right[0]] = jaccard
    return pairs


def assert_pairs_found(pairs_df, expected):
    actual = {(left, right): score for left, right, score in collect_tuples(pairs_df)}
    assert len(actual) == pairs_df.count()
    assert actual == pytest.approx({pair: expected.get(pair) for pair in actual})
    missed_scores = [score for pair, score in expected.items() if pair not in actual]
    assert len(missed_scores) <= math.ceil(0.05 * len(expected)) < len(actual)
    assert 1.0 not in missed_scores


def test_finds_near_duplicates_among_latest_listings(spark, odd_dir):
    feed = stored(odd_dir, "opportunity_feed")
    feed.sort(key=lambda row: (row["extracted_at_utc"], row["delivery_id"]))
    latest_by_key = {
        (row["source_system"], row["source_record_id"]): row for row in feed
    }
    listings = [
        row for (_, record_id), row in latest_by_key.items() if record_id is not None
    ]
    assert_pairs_found(
        near_duplicate_opportunities(spark, odd_dir), all_similar_pairs(listings)
    )


def test_finds_pairs_with_boilerplate_duplicates_and_long_texts(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(similarity, "CROWDED_BUCKET", 6)
    monkeypatch.setattr(similarity, "TILE_SIDE", 3)
    rng = random.Random(5)

    def generate_text(num_words):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))

    boilerplate = generate_text(40)
    prefix = generate_text(3000)
    texts = [f"{boilerplate} {generate_text(rng.randrange(2, 16))}" for _ in range(60)]
    texts += [generate_text(12)] * 30 + [None, "", "two words", "two words"]
    texts += [f"{prefix} {generate_text(3000)}", f"{prefix} {generate_text(3000)}"] * 2
    listings = [
        make_delivery(i, str(i), f"source-{i % 3}", description=text)
        for i, text in enumerate(texts)
    ]
    pairs_df = similarity.find_similar_listings(
        make_df(spark, schemas.OPPORTUNITY_FEED, listings)
    )
    assert_pairs_found(pairs_df, all_similar_pairs(listings))


def test_large_bucket_dominated_by_one_source_is_matched_without_splitting(
    spark, monkeypatch
):
    monkeypatch.delattr(similarity, "_rarest_shingles")
    text = " ".join(f"w{i}" for i in range(60))
    listings = [
        make_delivery(
            n, str(n), "north" if n > 2 else f"other-{n}", description=f"{text} lot{n}"
        )
        for n in range(400)
    ]
    pairs_df = similarity.find_similar_listings(
        make_df(spark, schemas.OPPORTUNITY_FEED, listings)
    )
    assert_pairs_found(pairs_df, all_similar_pairs(listings))


def make_overlapping_listings(count: int) -> list[dict]:
    """Generate listings that each sample 4 of 40 sentences, so that most overlap slightly."""
    rng = random.Random(3)
    sentences = [" ".join(f"s{i}w{pos}" for pos in range(5 + i % 5)) for i in range(40)]
    return [
        make_delivery(
            n, str(n), f"source-{n % 3}", description=" ".join(rng.sample(sentences, 4))
        )
        for n in range(count)
    ]


@pytest.mark.parametrize("in_tiles", [False, True])
def test_shared_sentences_yield_full_recall_with_few_false_positive_candidates(
    spark, monkeypatch, in_tiles
):
    if in_tiles:
        monkeypatch.setattr(similarity, "PROBE_FRACTION", 0.5)
        monkeypatch.setattr(similarity, "UNTILED_BUCKET", 30)
        monkeypatch.setattr(similarity, "TILE_SIDE", 8)
        monkeypatch.setattr(similarity, "SAMPLED_SHINGLES", 1000)
    candidate_counts = []
    original_verified = similarity._verified

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(similarity, "_verified", count_and_verify)
    listings = make_overlapping_listings(600)
    listings_df = make_df(spark, schemas.OPPORTUNITY_FEED, listings)
    actual = collect_tuples(
        similarity.find_similar_listings(listings_df, 0.5, band_rows=4)
    )
    expected = all_similar_pairs(listings, 0.5)
    assert sum(candidate_counts) <= 2 * len(expected)
    assert actual == [(*pair, score) for pair, score in sorted(expected.items())]


def test_finds_pairs_with_long_boilerplate_and_different_text_lengths(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "CROWDED_BUCKET", 6)
    monkeypatch.setattr(similarity, "TILE_SIDE", 3)
    boilerplate = " ".join(f"w{i}" for i in range(120))
    texts = [
        boilerplate + "".join(f" n{n}w{pos}" for pos in range(n)) for n in range(60)
    ]
    listings = [
        make_delivery(i, str(i), f"source-{i % 3}", description=text)
        for i, text in enumerate(texts)
    ]
    pairs_df = similarity.find_similar_listings(
        make_df(spark, schemas.OPPORTUNITY_FEED, listings)
    )
    assert_pairs_found(pairs_df, all_similar_pairs(listings))
