"""Tests for the completeness, reproducibility and distributions of synthetic and masked data."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from bronzeyard import BUYERS, OPPORTUNITIES, load_synthetic, schemas
from bronzeyard.operators.manifest import build_manifest
from bronzeyard.plans import synthetic
from tests.support import dicts, registry, stored, collect_tuples, within_sampling_error

JSON_TYPES = {"string": str, "number": float, "boolean": bool}


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def assert_distribution(values, probabilities: dict):
    counts = Counter(values)
    assert set(counts) <= set(probabilities)
    assert all(
        within_sampling_error(counts[value], counts.total(), p)
        for value, p in probabilities.items()
    )


def uniform_probabilities(options) -> dict:
    return dict.fromkeys(options, 1 / len(options))


def read_feed_keys(data_dir, feed_name) -> set:
    rows = stored(data_dir, feed_name)
    keys = {(row["source_system"], row["source_record_id"]) for row in rows}
    return {key for key in keys if key[1] is not None}


def test_default_synthetic_load_writes_198_records_and_skips_rerun(area):
    runs = [load_synthetic(area, batch_id="b1") for _ in range(2)]
    assert [
        (run.status, run.manifest_row_count, run.raw_record_count) for run in runs
    ] == [
        (schemas.SUCCEEDED, 6, 198),
        (schemas.SKIPPED, 6, 198),
    ]
    entity_counts_df = area.records.read().groupBy("entity_type").count()
    assert collect_tuples(entity_counts_df) == [("buyers", 18), ("opportunities", 180)]


def test_keep_manifest_uses_record_counts_from_existing_manifest(spark, area):
    registry_df = registry(spark, "north", "south")
    manifest_df = build_manifest(
        registry_df, [replace(BUYERS, records_per_run=2), OPPORTUNITIES]
    )
    is_disabled = (col("source_system") == "south") & (
        col("entity_type") == "opportunities"
    )
    area.manifest.overwrite(
        manifest_df.withColumn("enabled_flag", (~is_disabled).cast("int"))
    )
    load_synthetic(area, registry_df, seed=" 7", keep_manifest=True)
    assert collect_tuples(area.records.read().groupBy(*schemas.FEED_KEY).count()) == [
        ("north", "buyers", 2),
        ("north", "opportunities", 60),
        ("south", "buyers", 2),
    ]


def test_same_seed_produces_identical_complete_payloads(spark, odd_dir):
    rows = dicts(synthetic.synthetic_bronze_load(spark, odd_dir))
    sources = [source["source_system"] for source in stored(odd_dir, "source_registry")]
    buyer_ids = {f"{source}-buyer-{n:03d}" for source in sources for n in range(1, 7)}
    opportunity_ids = {
        f"{source}-opp-{n:04d}" for source in sources for n in range(1, 61)
    }
    payload_counts = Counter(
        (row["source_record_id"], row["raw_payload_json"]) for row in rows
    )
    assert sorted(record_id for record_id, _ in payload_counts) == sorted(
        buyer_ids | opportunity_ids
    )
    assert set(payload_counts.values()) == {2}

    specs = [
        s
        for s in stored(odd_dir, "payload_field_specs")
        if s["schema_version"] == "1.0"
    ]
    for row in rows:
        payload = json.loads(row["raw_payload_json"])
        entity_specs = [
            spec for spec in specs if spec["entity_type"] == row["entity_type"]
        ]
        assert list(payload) == sorted(spec["field_name"] for spec in entity_specs)
        for spec in entity_specs:
            value = payload[spec["field_name"]]
            is_allowed_null = value is None and not spec["is_required"]
            assert is_allowed_null or isinstance(value, JSON_TYPES[spec["json_type"]])
        assert row["buyer_id"] in buyer_ids and row["buyer_id"].startswith(
            row["source_system"]
        )
        id_suffix = row["source_record_id"][-4:]
        expected_hint = (
            f"cross-source-{id_suffix}" if id_suffix in ("0025", "0050") else None
        )
        assert row["duplicate_group_hint"] == expected_hint


def test_dates_and_values_are_uniformly_distributed(spark, data_dir):
    rows = collect_tuples(synthetic.draw_dates_and_values(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        read_feed_keys(data_dir, "opportunity_feed")
    )
    dates = [[date.fromisoformat(text) for text in row[2:4]] for row in rows]
    offsets = [(open_date - date(2026, 8, 1)).days for open_date, _ in dates]
    durations = [(close_date - open_date).days for open_date, close_date in dates]
    assert (min(offsets), max(offsets), min(durations), max(durations)) == (
        0,
        120,
        7,
        45,
    )
    assert_distribution(offsets, uniform_probabilities(range(121)))
    assert_distribution(durations, uniform_probabilities(range(7, 46)))
    assert_distribution(
        ((row[4] - 25_000) // 247_500 for row in rows), uniform_probabilities(range(10))
    )


def test_inject_nulls_preserves_other_values(spark, data_dir):
    original_by_id = {
        row["delivery_id"]: row for row in stored(data_dir, "opportunity_feed")
    }
    rows = collect_tuples(synthetic.inject_nulls(spark, data_dir))
    assert [row[0] for row in rows] == sorted(original_by_id)
    for delivery_id, category_nulled, value_nulled, category, value in rows:
        assert category == (
            None if category_nulled else original_by_id[delivery_id]["category_raw"]
        )
        assert value == (
            None if value_nulled else original_by_id[delivery_id]["estimated_value"]
        )
    probabilities = {
        (category_nulled, value_nulled): (0.07 if category_nulled else 0.93)
        * (0.18 if value_nulled else 0.82)
        for category_nulled in (True, False)
        for value_nulled in (True, False)
    }
    assert_distribution((row[1:3] for row in rows), probabilities)
