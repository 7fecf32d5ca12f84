"""Tests that repair and maintenance operations reach the same final state even if interrupted."""

import re
from unittest.mock import Mock

import pytest

from bronzeyard import (
    BUYERS,
    BronzeArea,
    SchemaMismatch,
    ingest,
    ingest_backlog,
    schemas,
)
from bronzeyard.core import frames
from bronzeyard.operators import lifecycle, repair
from bronzeyard.operators.current_state import (
    StateTable,
    latest_opportunities,
    merge_opportunities,
)
from bronzeyard.operators.envelope import wrap_in_envelope
from bronzeyard.operators.manifest import sync_manifest
from bronzeyard.operators.readmission import readmit_rejects
from bronzeyard.sources import batch_tables, marking
from bronzeyard.sources.batch_tables import BatchTable
from bronzeyard.sources.tables import Table
from tests.support import (
    at,
    audit_row,
    crashing,
    make_delivery,
    feeds,
    make_df,
    make_record,
    registry,
    collect_tuples,
)

KEY = ["_ingestion_batch_id", "source_record_id"]


def seed_history(area, records, audit_rows=()):
    spark = area.spark
    return area.import_history(
        make_df(spark, schemas.RECORDS, records),
        make_df(spark, schemas.AUDIT, audit_rows),
    )


def test_repair_keeps_largest_load_and_backfills_one_audit_row(spark, area):
    retained = [make_record("a", time=at(hours=1))] * 2 + [
        make_record("t", batch="tie")
    ]
    duplicates = [make_record("a"), make_record("t", batch="tie", time=at(hours=1))]
    seed_history(area, retained + duplicates, [audit_row("tie")])
    for _ in range(2):
        repair.remove_duplicate_loads(area)
        repair.add_missing_audit_rows(area)
    assert collect_tuples(area.records.read()) == collect_tuples(
        make_df(spark, schemas.RECORDS, retained)
    )
    assert collect_tuples(
        area.audit.read(), "ingestion_batch_id", "raw_record_count", "status"
    ) == [
        ("b1", 2, schemas.SKIPPED),
        ("tie", 1, schemas.SUCCEEDED),
    ]


@pytest.mark.parametrize(
    "stop",
    [(BatchTable, "delete", 4), (Table, "_drop_partitions", 2), (Table, "rewrite", 3)],
    ids=["before the records", "amid the records", "after the records"],
)
def test_interrupted_rollback_completes_on_rerun(area, stop):
    seed_history(
        area,
        [
            make_record("a", batch="by records", _source_environment="staging"),
            make_record("b", batch="by records"),
            make_record("c", batch="by audit"),
            make_record("d", batch="kept", _source_environment="Staging"),
        ],
        [
            audit_row("by records"),
            audit_row("by audit", source_environment="staging"),
            audit_row("kept"),
        ],
    )
    with crashing(*stop):
        lifecycle.roll_back(area, "staging")
    lifecycle.roll_back(area, "staging")
    assert collect_tuples(area.records.read(), *KEY) == [("kept", "d")]
    assert collect_tuples(area.audit.read(), "ingestion_batch_id") == [("kept",)]


def test_interrupted_reload_completes_on_rerun(spark, area):
    existing = [
        make_record("old"),
        make_record("other", source_system="south"),
        make_record("kept", batch="b2"),
    ]
    seed_history(area, existing, [audit_row("b1"), audit_row("b1"), audit_row("b2", 5)])
    reload_feeds = feeds(
        spark, [make_delivery(1, "new"), make_delivery(2, "unasked", batch="b3")]
    )
    with crashing(BatchTable, "replace_batches"):
        lifecycle.reload_stored_batches(area, reload_feeds, registry(spark, "north"))
    lifecycle.reload_stored_batches(area, reload_feeds, registry(spark, "north"))
    assert collect_tuples(area.records.read(), *KEY) == [("b1", "new"), ("b2", "kept")]
    assert collect_tuples(area.raw_files.lines(), "batch_id") == [("b1",)]
    audit_counts = collect_tuples(
        area.audit.read(), "ingestion_batch_id", "raw_record_count"
    )
    assert audit_counts == [("b1", 1), ("b2", 5)]


def test_interrupted_purge_does_not_lose_or_duplicate_rows(spark, area):
    expired = [make_record("revised", {"v": 1})] * 2
    retained = [
        make_record("revised", {"v": 2}, "b2", at(days=10)),
        make_record("revised", {"v": 3}, "b3", at(days=40)),
        make_record("never revised", {"v": 1}),
        make_record("never revised", {"v": 2}, "b0"),
    ]
    seed_history(area, expired + retained)
    with crashing(BatchTable, "delete"):
        lifecycle.archive_superseded(area)
    lifecycle.archive_superseded(area)
    assert collect_tuples(area.records.read()) == collect_tuples(
        make_df(spark, schemas.RECORDS, retained)
    )
    assert collect_tuples(area.archive.read()) == collect_tuples(
        make_df(spark, schemas.RECORDS, expired)
    )


def make_expired_and_retained_records(count: int) -> tuple[list[dict], list[dict]]:
    """Return (expired, retained) records.

    Every third record is superseded, and one of the superseded records is duplicated.
    """
    originals = [make_record(str(n), {"n": n}, f"b{n % 40}") for n in range(count)]
    updates = [
        make_record(str(n), {}, f"c{n % 40}", at(days=40)) for n in range(0, count, 3)
    ]
    return originals[::3] + originals[:1], originals[1::3] + originals[2::3] + updates


@pytest.fixture
def no_unasked_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_large_purge_does_not_shuffle_payloads(
    spark, area, as_if_large, no_unasked_broadcast, monkeypatch, capsys
):
    expired, retained = make_expired_and_retained_records(600)
    seed_history(area, expired + retained)
    shuffle_inputs = []

    def capture_shuffle_inputs(write):
        def wrapper(table, df, *args, **kwargs):
            df.explain("formatted")
            shuffle_inputs.append(
                re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
            )
            write(table, df, *args, **kwargs)

        return wrapper

    for method_name in ("_insert", "_stage_and_install"):
        monkeypatch.setattr(
            Table, method_name, capture_shuffle_inputs(getattr(Table, method_name))
        )
    lifecycle.archive_superseded(area)
    assert len(shuffle_inputs) == 3 and "raw_payload_json" not in str(shuffle_inputs)
    assert collect_tuples(area.records.read()) == collect_tuples(
        make_df(spark, schemas.RECORDS, retained)
    )
    assert collect_tuples(area.archive.read()) == collect_tuples(
        make_df(spark, schemas.RECORDS, expired)
    )
    assert area.archive.read_batch("b0").count() == 6


@pytest.mark.parametrize(
    ("table_format", "broadcast_rows"), [("parquet", 100), ("parquet", 0), ("orc", 100)]
)
def test_interrupted_purge_of_many_rows_in_one_file_completes_on_rerun(
    spark, tmp_path, monkeypatch, table_format, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    expired, retained = make_expired_and_retained_records(3000)
    area = BronzeArea(spark, str(tmp_path), table_format=table_format)
    history_df = make_df(spark, schemas.RECORDS, expired + retained)
    area.import_history(history_df.coalesce(1).sortWithinPartitions("source_record_id"))
    with crashing(BatchTable, "delete"):
        lifecycle.archive_superseded(area)
    lifecycle.archive_superseded(area)
    assert collect_tuples(area.records.read()) == collect_tuples(
        make_df(spark, schemas.RECORDS, retained)
    )
    assert collect_tuples(area.archive.read()) == collect_tuples(
        make_df(spark, schemas.RECORDS, expired)
    )


def test_each_purge_marks_rows_once_without_a_key_join(
    spark, area, as_if_large, monkeypatch
):
    mark_spy = Mock(wraps=marking.marked_in_parquet)
    join_spy = Mock(wraps=marking.look_up)
    monkeypatch.setattr(batch_tables, "marked_in_parquet", mark_spy)
    monkeypatch.setattr(marking, "look_up", join_spy)
    records = [
        make_record("a", batch=f"b{day}", time=at(days=day)) for day in (0, 0, 40, 80)
    ]
    for purge_count, new_records in enumerate([records[:3], records[3:]], start=1):
        lifecycle.archive_superseded(seed_history(area, new_records))
        assert (mark_spy.call_count, join_spy.call_count) == (purge_count, 0)
    assert collect_tuples(area.records.read()) == collect_tuples(
        make_df(spark, schemas.RECORDS, records[3:])
    )
    assert collect_tuples(area.archive.read()) == collect_tuples(
        make_df(spark, schemas.RECORDS, records[:3])
    )


def test_small_key_set_uses_broadcast_join_when_bitmap_is_too_large(
    area, monkeypatch, capsys
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 20)
    seed_history(area, [make_record("a"), make_record("a"), make_record("b")])
    positions_df = area.records.read_located().where("source_record_id = 'a'")
    with area.records.selected(
        positions_df.select(*KEY, *marking.POSITION_COLUMNS)
    ) as selection:
        selection.marked.rows.explain()
        match_flags = collect_tuples(
            selection.marked.rows, "source_record_id", marking.MATCHES
        )
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert match_flags == [("a", True), ("a", True), ("b", False)]


@pytest.mark.parametrize(
    "rows",
    [
        None,
        [],
        [
            make_record(None),
            make_record(None),
            make_record(None, batch="b2", time=at(days=40)),
        ],
        [make_record("a", time=None), make_record("a", batch="b2", time=at(days=40))],
    ],
    ids=["no table", "no rows", "null keys", "null time"],
)
def test_purge_is_noop_without_superseded_records(spark, area, rows):
    records_df = make_df(spark, schemas.RECORDS, rows or [])
    if rows is not None:
        area.records.put(records_df)
    lifecycle.archive_superseded(area)
    assert collect_tuples(area.records.read()) == collect_tuples(records_df)
    assert area.archive.read().isEmpty()


def test_purge_moves_no_rows_on_archive_schema_mismatch(spark, area):
    rows = [
        make_record("a", raw_payload_json=None),
        make_record("a", batch="b2", time=at(days=40)),
    ]
    area.records.put(make_df(spark, schemas.RECORDS, rows))
    with pytest.raises(SchemaMismatch, match="raw_payload_json holds 1 nulls"):
        lifecycle.archive_superseded(area)
    assert (area.records.read().count(), area.archive.read().count()) == (2, 0)


def test_interrupted_purge_of_skewed_key_completes_on_rerun(spark, area, as_if_large):
    expired, retained = make_expired_and_retained_records(30)
    expired += expired[:1] * 60
    seed_history(area, expired + retained)
    with crashing(BatchTable, "delete"):
        lifecycle.archive_superseded(area)
    lifecycle.archive_superseded(area)
    assert collect_tuples(area.records.read()) == collect_tuples(
        make_df(spark, schemas.RECORDS, retained)
    )
    assert collect_tuples(area.archive.read()) == collect_tuples(
        make_df(spark, schemas.RECORDS, expired)
    )


def test_archived_batch_is_skipped_on_ingest_and_restored_when_successor_is_rolled_back(
    spark, area
):
    original_records = [make_record("a"), make_record("a"), make_record("b")]
    staging = {"_source_environment": "staging"}
    newer_records = [
        make_record("a", batch="s1", time=at(days=1), **staging),
        make_record("a", batch="s2", time=at(days=40), **staging),
        make_record("b", batch="b2", time=at(days=40)),
    ]
    seed_history(
        area,
        original_records + newer_records,
        [audit_row("s1", source_environment="staging")],
    )
    lifecycle.archive_superseded(area)
    ingest_args = feeds(spark, [make_delivery(1, "a")]), registry(spark, "north")
    assert ingest(area, *ingest_args, batch_id="b1").status == schemas.SKIPPED
    assert collect_tuples(ingest_backlog(area, *ingest_args), "status") == [
        (schemas.SKIPPED,)
    ]

    lifecycle.roll_back(area, "staging")
    assert collect_tuples(area.records.read(), *KEY) == [
        ("b1", "a"),
        ("b1", "a"),
        ("b2", "b"),
    ]
    assert collect_tuples(area.archive.read(), *KEY) == [("b1", "b")]


def test_compaction_reduces_file_count_and_preserves_rows(spark, area):
    for batch_id in ("b1", "b2", "b3"):
        seed_history(
            area, [make_record("a", batch=batch_id)] * 2, [audit_row(batch_id, 2)]
        )
    tables = [area.records, area.audit]
    rows_before = [collect_tuples(table.read()) for table in tables]
    lifecycle.compact_small_files(area)
    assert [collect_tuples(table.read()) for table in tables] == rows_before
    assert [len(table.read().inputFiles()) for table in tables] == [1, 1]
    assert area.has_records("b2") and not area.has_records("b4")


def test_merge_opportunities_is_idempotent(spark, area):
    existing = [
        make_record(record_id, {"status_raw": "Open"}, time=at(minutes=5))
        for record_id in "abcd"
    ]
    initial_df = latest_opportunities(make_df(spark, schemas.RECORDS, existing))
    target = StateTable(area, "current", initial_df.schema)
    target.upsert(initial_df)
    rows = [
        make_delivery(5, "a", status_raw="Closed"),
        make_delivery(6, "b", status_raw="Open"),
        make_delivery(7, "c"),
        make_delivery(8, "e", status_raw="Open"),
    ]
    feed_df = make_df(spark, schemas.OPPORTUNITY_FEED, rows)
    actions = collect_tuples(
        merge_opportunities(target, feed_df), "source_record_id", "action"
    )
    assert actions == [
        ("a", "stale"),
        ("b", "confirmed"),
        ("c", "updated"),
        ("e", "inserted"),
    ]
    merged_rows = collect_tuples(target.read())
    assert [row[2] for row in merged_rows] == ["Open", "Open", None, "Open", "Open"]

    assert collect_tuples(
        merge_opportunities(target, feed_df).select("action").distinct()
    ) == [("stale",)]
    assert collect_tuples(target.read()) == merged_rows


def test_reload_replaces_archived_streamed_rejected_and_reprocessed_rows(spark, area):
    seed_history(
        area, [make_record("a"), make_record("a", batch="b2", time=at(days=40))]
    )
    lifecycle.archive_superseded(area)
    area.raw_files.replace_folders(
        wrap_in_envelope(feeds(spark, [make_delivery(1, "a", "west")])), piece="first"
    )
    reload_feeds = feeds(
        spark, [make_delivery(1, "new"), make_delivery(2, "n", batch="b3")]
    )
    late_feeds = feeds(
        spark, [make_delivery(2, "n", batch="b3"), make_delivery(3, "s", "south", "b3")]
    )
    ingest_backlog(area, late_feeds, registry(spark, "north"))
    sync_manifest(area.manifest, registry(spark, "north", "south"))
    readmit_rejects(area)

    lifecycle.reload_stored_batches(area, [reload_feeds[0], late_feeds[0]])
    assert readmit_rejects(area).isEmpty() and area.rejects.read().isEmpty()
    reloaded_keys = [("b1", "new"), ("b3", "n"), ("b3", "n"), ("b3", "s")]
    assert collect_tuples(area.all_records(), *KEY) == sorted(
        [*reloaded_keys, ("b2", "a")]
    )
    assert (
        collect_tuples(
            area.raw_files.read(BUYERS), "batch_id", "payload.source_record_id"
        )
        == reloaded_keys
    )
    audit_counts = collect_tuples(
        area.audit.read(), "ingestion_batch_id", "raw_record_count"
    )
    assert audit_counts == [("b1", 1), ("b3", 3)]
