"""Tests for batch ingestion: stored output and the state after retries and restarts."""

import json
import math
import uuid
from collections import Counter
from datetime import datetime
from functools import partial

import pytest

from bronzeyard import (
    BUYERS,
    OPPORTUNITIES,
    SchemaMismatch,
    Step,
    ingest,
    ingest_backlog,
    schemas,
)
from bronzeyard.entities import Feed
from bronzeyard.functions.times import time_literal, utc_now
from bronzeyard.operators.lifecycle import compact_small_files
from bronzeyard.operators.manifest import build_manifest, sync_manifest
from bronzeyard.operators.parameters import RunContext, resolve_seed
from bronzeyard.operators.readmission import readmit_rejects
from bronzeyard.plans import ingestion
from bronzeyard.plans.recovery import run_until
from tests.odd_tables import SPECIAL_CHARS_TEXT, EDGE_CASE_BATCH_IDS
from tests.support import (
    START,
    make_delivery,
    dicts,
    feeds,
    make_df,
    registry,
    stored,
    collect_tuples,
)


@pytest.fixture
def small_feeds(spark):
    return feeds(
        spark,
        buyers=[
            make_delivery(1, "b", buyer_name=SPECIAL_CHARS_TEXT),
            make_delivery(2, None),
        ],
        opportunities=[
            make_delivery(1, "o", estimated_value=1e7),
            make_delivery(2, "o", "unlisted"),
        ],
    )


def area_row_counts(area) -> tuple[int, int, int, int]:
    dfs = [
        area.raw_files.lines(),
        area.rejects.read(),
        area.records.read(),
        area.audit.read(),
    ]
    return tuple(df.count() for df in dfs)


def test_ingest_writes_raw_files_records_rejects_and_one_audit_row(
    spark, area, small_feeds, tmp_path
):
    before, steps = utc_now(), []
    run = ingest(
        area,
        small_feeds,
        registry(spark, "north", "south"),
        batch_id="\t007 ",
        environment=" live ",
        on_step=steps.append,
    )
    assert steps == list(Step)
    assert before <= run.started_at_utc <= run.completed_at_utc <= utc_now()
    timestamps = run.started_at_utc, run.completed_at_utc
    assert collect_tuples(area.audit.read()) == [
        ("007", "live", *timestamps, 4, 2, "Succeeded", False)
    ]

    lineage_cols = schemas.RECORDS.names[5:]
    assert collect_tuples(
        area.records.read(), "source_record_id", "schema_version", *lineage_cols
    ) == [
        (record_id, "1.0", "007", run.started_at_utc, "live", False)
        for record_id in "bo"
    ]
    assert collect_tuples(area.rejects.read(), "source_system", "reject_reason") == [
        ("north", "no_id"),
        ("unlisted", "feed_not_enabled"),
    ]

    manifest_df = area.manifest.read().where(
        "source_system = 'north' AND entity_type = 'buyers'"
    )
    batch_dir = (
        tmp_path / "area" / manifest_df.head().raw_path_pattern.format(batch_id="007")
    )
    (raw_file,) = batch_dir.glob("part-*")
    expected = {
        "buyer_name": SPECIAL_CHARS_TEXT,
        "source_record_id": "b",
        "source_system": "north",
    }
    assert list(json.loads(raw_file.read_text("utf-8")).items()) == list(
        expected.items()
    )


@pytest.mark.parametrize(
    "last_step", [Step.MANIFEST, Step.RAW_FILES, Step.RECORDS, Step.AUDIT]
)
def test_retry_after_any_step_is_idempotent(spark, area, small_feeds, last_step):
    run_ingest = partial(
        ingest, area, small_feeds, registry(spark, "north"), batch_id="b1"
    )
    run_until(last_step, run_ingest)
    files_before_retry = area.records.read().inputFiles()
    retry = run_ingest()

    was_loaded = last_step in (Step.RECORDS, Step.AUDIT)
    assert retry.status == (schemas.SKIPPED if was_loaded else schemas.SUCCEEDED)
    assert retry.raw_record_count == 2
    assert area_row_counts(area) == (2, 2, 2, 1)
    assert not was_loaded or area.records.read().inputFiles() == files_before_retry
    expected_status = (
        schemas.SKIPPED if last_step is Step.RECORDS else schemas.SUCCEEDED
    )
    assert collect_tuples(area.audit.read(), "status") == [(expected_status,)]
    assert collect_tuples(area.manifest.read().select("updated_at_utc").distinct()) == [
        (retry.started_at_utc,)
    ]


def test_audited_batch_without_records_is_reingested(spark, area, small_feeds):
    run_ingest = partial(
        ingest, area, small_feeds, registry(spark, "north"), batch_id="b1"
    )
    run_ingest()
    area.records.delete(spark.sql("SELECT 'b1' AS _ingestion_batch_id"))
    assert run_ingest().status == schemas.SUCCEEDED
    assert area_row_counts(area) == (2, 2, 2, 1)


def test_every_row_is_accepted_or_rejected(spark, area):
    manifest_rows = dicts(build_manifest(registry(spark, "north", "off"), [BUYERS]))
    manifest_rows[1]["enabled_flag"] = 0
    area.manifest.overwrite(make_df(spark, schemas.MANIFEST, manifest_rows))
    sources = ["north", "North", "off", "", None]
    rows = [
        make_delivery(1, record_id, source)
        for source in sources
        for record_id in ("", "", None)
    ]
    assert ingest(area, feeds(spark, rows, rows)).raw_record_count == 2
    reject_counts_df = (
        area.rejects.read().groupBy("entity_type", "reject_reason").count()
    )
    assert collect_tuples(reject_counts_df) == [
        ("buyers", "feed_not_enabled", 8),
        ("buyers", "no_id", 5),
        ("opportunities", "feed_not_enabled", 10),
        ("opportunities", "no_id", 5),
    ]


def test_empty_batch_writes_audit_row(spark, area):
    run = ingest(area, feeds(spark), registry(spark, "north"))
    assert (run.status, run.raw_record_count) == (schemas.SUCCEEDED, 0)
    assert area_row_counts(area) == (0, 0, 0, 1)


def test_backlog_ingest_preserves_edge_case_batch_ids_and_is_idempotent(spark, area):
    backlog_feeds = feeds(
        spark,
        [make_delivery(1, "b", batch=batch_id) for batch_id in EDGE_CASE_BATCH_IDS],
    )
    run_backlog = partial(ingest_backlog, area, backlog_feeds, registry(spark, "north"))
    run_until(Step.RECORDS, run_backlog)
    assert {run["status"] for run in dicts(run_backlog())} == {schemas.SKIPPED}
    expected = [(batch_id,) for batch_id in sorted(EDGE_CASE_BATCH_IDS)]
    assert collect_tuples(area.raw_files.lines(), "batch_id") == expected
    assert collect_tuples(area.records.read(), "_ingestion_batch_id") == expected
    assert collect_tuples(area.audit.read(), "ingestion_batch_id") == expected


def test_compaction_before_retry_does_not_duplicate_rejects(spark, area):
    rows = [
        make_delivery(1, record_id, batch=batch_id)
        for batch_id in "xy"
        for record_id in ("b", None)
    ]
    run_backlog = partial(
        ingest_backlog, area, feeds(spark, rows), registry(spark, "north")
    )
    run_until(Step.RAW_FILES, run_backlog)
    compact_small_files(area)
    run_backlog()
    assert area_row_counts(area) == (2, 2, 2, 2)


def test_ingest_raises_on_missing_manifest_or_schema_mismatch(spark, area, small_feeds):
    with pytest.raises(ValueError, match="no manifest"):
        ingest(area, small_feeds)
    buyers_df = small_feeds[0].rows
    invalid_feed = Feed(BUYERS, buyers_df.withColumn("region", buyers_df.delivery_id))
    with pytest.raises(SchemaMismatch, match="region"):
        ingest(area, [invalid_feed], registry(spark, "north"))
    assert area_row_counts(area) == (0, 0, 0, 0)


def test_rejected_rows_are_reprocessed_once_their_feed_is_enabled(
    spark, area, small_feeds
):
    ingest(
        area, small_feeds, registry(spark, "north"), batch_id="b1", environment="live"
    )
    sync_manifest(area.manifest, registry(spark, "north", "unlisted"))
    for _ in range(2):
        readmit_rejects(area)
    assert area_row_counts(area) == (3, 2, 3, 2)
    reprocessed_df = area.records.read_batch("b1+unlisted+opportunities")
    rejected_df = area.rejects.read().where("source_system = 'unlisted'")
    assert collect_tuples(reprocessed_df, "raw_payload_json") == collect_tuples(
        rejected_df, "raw_payload_json"
    )
    assert collect_tuples(reprocessed_df, "_source_environment", "_is_synthetic") == [
        ("live", False)
    ]


def test_retry_with_fewer_sources_removes_stale_output(spark, area):
    run_ingest = partial(
        ingest, area, registry=registry(spark, "north", "south"), batch_id="a,{b}/*+"
    )
    rows = [
        make_delivery(1, "a"),
        make_delivery(2, "b", "south"),
        make_delivery(3, None),
    ]
    run_until(Step.RAW_FILES, partial(run_ingest, feeds(spark, rows)))
    run_ingest(feeds(spark, rows[:1]))
    assert area_row_counts(area) == (1, 0, 1, 1)


def test_ingesting_one_entity_type_preserves_other_manifest_rows(
    spark, area, small_feeds
):
    area.manifest.overwrite(build_manifest(registry(spark, "north")))
    ingest(area, small_feeds[:1], registry(spark, "north"))
    assert ingest(area, small_feeds).raw_record_count == 2


def test_ingest_writes_json_to_manifest_path_with_fallback_for_unsafe_paths(
    spark, area, tmp_path
):
    manifest_rows = dicts(build_manifest(registry(spark, "north", "south"), [BUYERS]))
    manifest_rows[1]["raw_path_pattern"] = "../outside/batch_id={batch_id}"
    area.manifest.overwrite(make_df(spark, schemas.MANIFEST, manifest_rows))
    with pytest.warns(
        UserWarning, match="outside.*using Files/raw/source_system=south"
    ) as caught_warnings:
        ingest(
            area,
            feeds(spark, [make_delivery(1, "a"), make_delivery(2, "b", "south")]),
            batch_id="007",
        )
    assert not any("north" in str(warning.message) for warning in caught_warnings)
    (raw_file,) = tmp_path.glob("area/Files/raw/north/buyers/batch_id=007/*.json")
    assert raw_file.read_text() == '{"source_record_id":"a","source_system":"north"}\n'
    assert not (tmp_path / "outside").exists()
    actual = collect_tuples(area.raw_files.placed_lines(), "source_system", "batch_id")
    assert actual == [("north", "007"), ("south", "007")]


def test_ingest_raises_on_empty_manifest(spark, area, small_feeds):
    area.manifest.overwrite(build_manifest(registry(spark)))
    with pytest.raises(ValueError, match="no manifest rows"):
        ingest(area, small_feeds)
    assert area_row_counts(area) == (0, 0, 0, 0)


def test_sync_manifest_updates_only_changed_rows(spark, area):
    existing_rows = dicts(
        build_manifest(registry(spark, "same", "renamed", "gone"), [BUYERS], START)
    )
    existing_rows[1] |= {
        "source_display_name": "Old name",
        "records_per_run": 99,
        "enabled_flag": 0,
    }
    area.import_history(manifest=make_df(spark, schemas.MANIFEST, existing_rows))
    registry_df = registry(spark, "same", "renamed", "new")
    sync = partial(sync_manifest, area.manifest, registry_df, [BUYERS])
    sync()
    synced_df = area.manifest.read()
    is_updated = synced_df.updated_at_utc != time_literal(START)
    assert collect_tuples(
        synced_df, "source_display_name", "enabled_flag", "records_per_run", is_updated
    ) == [
        ("Gone", 0, 6, True),
        ("New", 1, 6, True),
        ("Renamed", 0, 99, True),
        ("Same", 1, 6, False),
    ]
    first_sync_rows = collect_tuples(synced_df)
    sync()
    assert collect_tuples(area.manifest.read()) == first_sync_rows


def test_run_parameter_defaults_and_validation():
    assert RunContext.start(" 00123\n").batch_id == "00123"
    generated_ids = {RunContext.start(blank).batch_id for blank in (None, "", "  ")}
    assert len({uuid.UUID(batch_id) for batch_id in generated_ids}) == 3
    assert [RunContext.start("b", env).environment for env in (None, "")] == [
        "synthetic",
        "",
    ]
    assert [resolve_seed(seed) for seed in (None, " +7 ", -1)] == [42, 7, -1]
    for seed in ("", "1.0", "1_0", 2**63):
        with pytest.raises(ValueError):
            resolve_seed(seed)


def test_bulk_parameter_resolution_matches_single_runs(spark, odd_dir):
    resolved_rows = dicts(ingestion.run_parameters_resolve(spark, odd_dir))
    resolved_by_id = {row["request_id"]: row for row in resolved_rows}
    requests = stored(odd_dir, "run_requests")
    generated_ids = []
    assert len(resolved_by_id) == len(requests)
    for request in requests:
        row = resolved_by_id[request["request_id"]]
        run = RunContext.start(
            request["p_ingestion_batch_id"], request["p_source_environment"]
        )
        try:
            seed = resolve_seed(request["p_random_state"])
        except ValueError:
            seed = None
        assert (row["seed"], row["is_valid"]) == (seed, seed is not None)
        assert row["source_environment"] == run.environment
        if (request["p_ingestion_batch_id"] or "").strip():
            assert row["given_batch_id"] == row["ingestion_batch_id"] == run.batch_id
        else:
            assert row["given_batch_id"] is None
            generated_ids.append(uuid.UUID(row["ingestion_batch_id"]))
    assert len(set(generated_ids)) == len(generated_ids) > 1


def to_json_value(value):
    """Convert infinity and NaN to strings, since JSON cannot represent them as numbers."""
    if isinstance(value, float) and not math.isfinite(value):
        return "NaN" if math.isnan(value) else "Infinity"
    return value


def test_stored_payloads_match_accepted_feed_rows(spark, odd_dir):
    registered_sources = {
        source["source_system"] for source in stored(odd_dir, "source_registry")
    }
    expected = Counter(
        (
            entity.name,
            *[
                (key, to_json_value(row[key]))
                for key in sorted(entity.payload_schema.names)
            ],
        )
        for entity, table in [
            (BUYERS, "buyer_feed"),
            (OPPORTUNITIES, "opportunity_feed"),
        ]
        for row in stored(odd_dir, table)
        if row["source_record_id"] is not None
        and row["source_system"] in registered_sources
    )
    actual = Counter()
    for row in dicts(ingestion.bronze_ingest_first_run(spark, odd_dir)):
        payload = json.loads(row["raw_payload_json"])
        for name in (
            "source_system",
            "source_record_id",
            "buyer_name",
            "estimated_value",
        ):
            assert to_json_value(row[name]) == payload.get(name)
        actual[row["entity_type"], *payload.items()] += 1
    assert actual == expected


def test_new_entity_type_round_trips(spark, odd_dir):
    events = stored(odd_dir, "events")
    ingested_rows = dicts(ingestion.ingest_new_entity_type(spark, odd_dir))
    columns = ["ts", "user_id", "event_type", "props"]
    assert Counter(
        (row["source_record_id"], *map(row.get, columns)) for row in ingested_rows
    ) == Counter((str(event["event_id"]), *map(event.get, columns)) for event in events)
    for row in ingested_rows:
        payload = json.loads(row["raw_payload_json"])
        assert list(payload) == sorted(events[0])
        assert row["ts"] == (payload["ts"] and datetime.fromisoformat(payload["ts"]))
