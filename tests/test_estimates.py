"""Test that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from bronzeyard.operators import sketches
from bronzeyard.plans import estimates
from bronzeyard.schemas import RECORD_KEY
from tests.support import parse_json_object, stored, collect_tuples


@pytest.fixture(params=["odd rows", "many rows"])
def data_dir(request, odd_dir, data_root) -> str:
    return odd_dir if request.param == "odd rows" else str(data_root / "sf0.1")


def key_of(row) -> tuple:
    return tuple(row[name] for name in RECORD_KEY)


def test_approx_distinct_counts_at_each_rollup_level(spark, data_dir):
    groups = defaultdict(list)
    for row in stored(data_dir, "bronze_raw_records"):
        source = row["source_system"]
        month = f"{row['_ingested_at_utc']:%Y-%m}"
        for group in [
            ("month", source, month),
            ("source", source, ""),
            ("total", "", ""),
        ]:
            groups[group].append(key_of(row))
    actual = collect_tuples(estimates.approx_distinct_records(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(
        (*g, len(keys)) for g, keys in groups.items()
    )
    for *group, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(groups[tuple(group)])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in {
        row["delivery_id"]: row for row in stored(data_dir, "opportunity_feed")
    }.values():
        value = row["estimated_value"]
        if (
            row["currency_code"] is not None
            and value is not None
            and math.isfinite(value)
        ):
            groups[row["source_system"], row["currency_code"]].append(value)
    actual = collect_tuples(estimates.approx_value_quantiles(spark, data_dir))
    assert [row[:5] for row in actual] == sorted(
        (*group, len(values), min(values), max(values))
        for group, values in groups.items()
    )
    for row in actual:
        values = sorted(groups[row[:2]])
        for quantile, estimate in zip([0.5, 0.9, 0.99], row[5:]):
            min_rank = max(math.floor((quantile - 0.01) * len(values)), 1)
            assert (
                estimate
                in values[min_rank - 1 : math.ceil((quantile + 0.01) * len(values))]
            )


def test_heavy_hitters_include_frequent_buyers_and_exclude_rare_ones(spark, data_dir):
    counts = Counter()
    for row in stored(data_dir, "bronze_raw_records"):
        buyer_id = (parse_json_object(row["raw_payload_json"]) or {}).get("buyer_id")
        if row["entity_type"] == "opportunities" and isinstance(buyer_id, str):
            counts[row["source_system"], buyer_id] += 1
    total = counts.total()
    actual = collect_tuples(estimates.approx_heavy_buyers(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        key for key, n in counts.items() if n >= 0.002 * total
    }
    for source, buyer_id, estimate, reported_total in actual:
        assert counts[source, buyer_id] >= 0.001 * total and reported_total == total
        assert estimate == pytest.approx(counts[source, buyer_id], abs=0.001 * total)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 300 == 1, -2)
        .when(row_id % 1200 == 2, -3)
    )
    df = spark.range(600_000, numPartitions=6).select(
        key.otherwise(row_id).alias("key")
    )
    actual = {
        key: count
        for key, count, _ in sketches.find_heavy_hitters(df, ["key"], 0.002).collect()
    }
    assert actual == pytest.approx({-1: 200_000, -2: 2_000}, abs=600)
    assert sketches.find_heavy_hitters(df.where("key = -4"), ["key"], 0.002).isEmpty()


def test_approx_seen_before_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    existing_keys = set(map(key_of, stored(data_dir, "bronze_raw_records")))
    incoming_counts = Counter(
        key_of(row | {"entity_type": entity})
        for entity, feed in [
            ("buyers", "buyer_feed"),
            ("opportunities", "opportunity_feed"),
        ]
        for row in stored(data_dir, feed)
        if row["source_record_id"] is not None
    )
    actual = collect_tuples(estimates.approx_seen_before(spark, data_dir))
    assert {row[:3]: row[3] for row in actual} == incoming_counts
    flagged_keys = {row[:3] for row in actual if row[4]}
    assert flagged_keys >= existing_keys & set(incoming_counts)
    assert (
        len(flagged_keys - existing_keys)
        <= 0.02 * len(set(incoming_counts) - existing_keys) + 5
    )
