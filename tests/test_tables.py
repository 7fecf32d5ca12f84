"""Tests for tables, batch partitions and locks, including recovery from interrupted writes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, raise_error, when

from bronzeyard import BronzeArea, SchemaMismatch, schemas
from bronzeyard.core.folders import Folder
from bronzeyard.operators.manifest import build_manifest
from bronzeyard.operators.offers import try_appends
from bronzeyard.sources import change_log, schema_guard
from bronzeyard.sources.locks import hold_lock
from bronzeyard.sources.tables import Table
from tests.support import (
    audit_row,
    crashing,
    make_df,
    make_record,
    registry,
    collect_tuples,
)

BATCH_ID_COLUMN = "_ingestion_batch_id"


def records(spark, **batch_sizes):
    rows = [
        make_record(str(n), batch=batch)
        for batch, size in batch_sizes.items()
        for n in range(size)
    ]
    return make_df(spark, schemas.RECORDS, rows)


def count_rows_by_batch(table) -> dict:
    return dict(collect_tuples(table.read().groupBy(BATCH_ID_COLUMN).count()))


def make_batch_ids_df(spark, *batch_ids):
    return records(spark, **dict.fromkeys(batch_ids, 1)).select(BATCH_ID_COLUMN)


def test_missing_table_reads_as_empty(area):
    assert not area.records.exists()
    assert area.records.read().columns == schemas.RECORDS.names
    assert not area.has_records("b1") and not area.has_audit_row("b1")


@pytest.mark.parametrize(
    ("spoil", "column"),
    [
        (lambda df: df.withColumn("note", lit("x")), "note"),
        (lambda df: df.drop("schema_version"), "schema_version"),
        (lambda df: df.withColumn("_is_synthetic", lit("true")), "_is_synthetic"),
        (lambda df: df.select("*", "entity_type"), "entity_type"),
        (lambda df: df.replace("2", None, "source_record_id"), "source_record_id"),
    ],
)
def test_schema_mismatch_rejects_entire_append(spark, area, spoil, column):
    with pytest.raises(SchemaMismatch) as exc_info:
        area.records.append(spoil(records(spark, a=3)))
    assert exc_info.value.column == column
    assert not area.records.exists()


def test_append_resolves_columns_by_name_and_is_idempotent_per_load_id(spark, area):
    df = records(spark, a=2)
    for _ in range(2):
        area.records.append(df.select(*reversed(df.columns)), load_id="first")
    assert collect_tuples(area.records.read()) == collect_tuples(df)


def test_null_timestamps_are_rejected_without_non_pushable_filter(
    spark, area, as_if_large, monkeypatch
):
    count_nulls_spy = Mock(wraps=schema_guard.count_nulls)
    monkeypatch.setattr(schema_guard, "count_nulls", count_nulls_spy)
    rows = [make_record("a", batch="large", time=None)] * 150
    rows.append(make_record("b", time=None, _is_synthetic=None))
    with pytest.raises(SchemaMismatch, match="_ingested_at_utc holds 151 nulls"):
        area.records.append(make_df(spark, schemas.RECORDS, rows))
    assert not area.records.exists()
    _, checked_columns = count_nulls_spy.call_args.args
    assert set(schemas.RECORDS.names) - set(checked_columns) == {"_ingested_at_utc"}


def test_batch_read_and_delete_touch_only_requested_batches(spark, area, as_if_large):
    batch_sizes = {"large": 150} | {f"small-{n}": 10 for n in range(40)}
    area.records.append(records(spark, **batch_sizes))
    assert 10 < len(area.records.folders()) <= 17
    files_before = set(area.records.read().inputFiles())

    selected_df = area.records.read_batches(
        make_batch_ids_df(spark, "large", "small-7", "absent")
    )
    assert collect_tuples(selected_df.groupBy(BATCH_ID_COLUMN).count()) == [
        ("large", 150),
        ("small-7", 10),
    ]
    assert area.has_records("small-7") and not area.has_records("small-")

    area.records.delete(make_batch_ids_df(spark, "large", "small-7"))
    del batch_sizes["large"], batch_sizes["small-7"]
    assert count_rows_by_batch(area.records) == batch_sizes
    assert len(files_before - set(area.records.read().inputFiles())) == 2


@pytest.mark.parametrize("step", ["_insert", "_drop_partitions"])
def test_interrupted_delete_is_completed_on_next_read(spark, area, step):
    area.records.append(records(spark, kept=2, doomed=3))
    area.records.put(records(spark, alone=1))
    with crashing(Table, step):
        area.records.delete(
            make_batch_ids_df(spark, "doomed", "alone"), records(spark, doomed=1)
        )
    assert count_rows_by_batch(BronzeArea(spark, area.root.path).records) == {
        "kept": 2,
        "doomed": 1,
    }

    area.records.append(records(spark, alone=4))
    assert count_rows_by_batch(area.records) == {"kept": 2, "doomed": 1, "alone": 4}


def test_compaction_merges_partitions_and_preserves_rows(spark, area):
    area.records.put(records(spark, a=2, b=3, c=1))
    assert len(area.records.folders()) == 3
    area.records.pack(whole_batches=True)
    assert len(area.records.folders()) == 1
    assert count_rows_by_batch(area.records) == {"a": 2, "b": 3, "c": 1}


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_area_can_be_reopened_without_catalog_entries(spark, tmp_path, table_format):
    def open_area(database):
        return BronzeArea(
            spark, str(tmp_path), f"{database}_{table_format}", table_format
        )

    first_area = open_area("first")
    first_area.records.put(records(spark, a=2, b=1))
    first_area.import_history(audit=make_df(spark, schemas.AUDIT, [audit_row("a")]))

    second_area = open_area("second")
    assert second_area.has_audit_row("a")
    second_area.records.delete(make_batch_ids_df(spark, "a"))
    assert count_rows_by_batch(open_area("third").records) == {"b": 1}


def test_put_does_not_overwrite_existing_unpartitioned_table(spark, area):
    records(spark, a=1).write.saveAsTable(area.records.name)
    with pytest.raises(ValueError, match="not partitioned"):
        area.records.put(records(spark, b=1))
    assert count_rows_by_batch(area.records) == {"a": 1}


def test_overwrite_with_null_in_required_column_leaves_manifest_unchanged(spark, area):
    manifest_df = build_manifest(registry(spark, "north"))
    area.manifest.overwrite(manifest_df)
    with pytest.raises(SchemaMismatch, match="source_type"):
        area.manifest.overwrite(manifest_df.replace("portal", None, "source_type"))
    assert collect_tuples(area.manifest.read()) == collect_tuples(manifest_df)


def test_overwrite_is_atomic_on_failure(spark, area):
    old_df, new_df = (
        build_manifest(registry(spark, source)) for source in ("north", "south")
    )
    area.manifest.overwrite(old_df)
    failing_expr = when(
        new_df.entity_type != "buyers", raise_error("made up")
    ).otherwise(0)
    with pytest.raises(Exception, match="made up"):
        area.manifest.overwrite(new_df.withColumn("extra", failing_expr))
    assert collect_tuples(area.manifest.read()) == collect_tuples(old_df)

    extra_column_df = new_df.withColumn("extra", lit(1))
    with crashing(Table, "_install"):
        area.manifest.overwrite(extra_column_df)
    assert collect_tuples(area.manifest.snapshot()) == collect_tuples(extra_column_df)


def test_try_appends_continues_after_rejected_append(spark, area):
    df = records(spark, a=2)
    result_df = try_appends(area.records, [df.drop("entity_type"), df])
    assert collect_tuples(result_df) == [
        (1, False, "entity_type", 0, 0),
        (2, True, None, 2, 1),
    ]


def test_small_upserts_do_not_rewrite_change_log_files_until_compaction(
    spark, area, monkeypatch
):
    monkeypatch.setattr(change_log, "LOADS_PER_MERGE", 4)

    def make_updates_df(count, value):
        return spark.range(count).withColumn("value", lit(value))

    log = change_log.ChangeLog(area, "log", make_updates_df(0, 0).schema, ["id"])
    log.upsert(make_updates_df(1000, 0))
    initial_files = set(log.read().inputFiles())
    log.upsert(make_updates_df(3, 1))
    log.upsert(make_updates_df(2, 2))
    assert initial_files < set(log.read().inputFiles())
    with crashing(Table, "_drop_partitions"):
        log.upsert(make_updates_df(1, 3))
    assert len(log.read().inputFiles()) == 1
    assert collect_tuples(log.read().groupBy("value").count()) == [
        (0, 997),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_upserting_active_batch_does_not_rewrite_other_audit_files(spark, area):
    area.audit.append(
        make_df(spark, schemas.AUDIT, [audit_row(str(n)) for n in range(100)])
    )
    old_files = set(area.audit.read().inputFiles())
    for count in (1, 2):
        area.audit.replace_batches(
            make_df(spark, schemas.AUDIT, [audit_row("active", count)])
        )
    assert old_files < set(area.audit.read().inputFiles())
    assert collect_tuples(area.audit.read_batch("active"), "raw_record_count") == [(2,)]


def test_store_with_quarantine_splits_rows_and_overwrites_both_tables(spark, area):
    df = spark.sql(
        "VALUES (1, 'a', 5), (2, 'b', -5), (3, 'c', NULL) AS t(id, text, amount)"
    )
    store = partial(area.store_with_quarantine, "sums", df)
    store(df.amount > 0, ["id", "amount"], ["id", "text"])
    tables = [f"{area.database}.sums", f"{area.database}.sums_quarantine"]
    assert [collect_tuples(spark.table(name)) for name in tables] == [
        [(1, 5)],
        [(2, "b"), (3, "c")],
    ]
    store(lit(True), ["id"], ["text"])
    assert [collect_tuples(spark.table(name)) for name in tables] == [
        [(1,), (2,), (3,)],
        [],
    ]


@pytest.mark.parametrize(
    ("table_format", "why"), [("delta", "is set up"), ("csv", "one of")]
)
def test_unsupported_table_format_fails_fast(spark, tmp_path, table_format, why):
    with pytest.raises(ValueError, match=why):
        BronzeArea(spark, str(tmp_path), table_format=table_format)
    assert not list(tmp_path.iterdir())


def test_lock_enforces_mutual_exclusion(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    active_holders = []
    holder_counts = []

    def run_with_lock(lock_key):
        with hold_lock(folder, lock_key):
            active_holders.append(lock_key)
            time.sleep(0.05)
            holder_counts.append(len(active_holders))
            active_holders.remove(lock_key)

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(run_with_lock, ["b1", "b1", None, "b1", None]))
    assert holder_counts == [1] * 5
    assert not folder.children()


def test_lock_is_scoped_to_key_and_expires_unless_renewed(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with hold_lock(folder, "b1"), hold_lock(folder, "b2", patience_seconds=0):
        with pytest.raises(TimeoutError), hold_lock(folder, "b1", patience_seconds=0):
            pass
        for lock_file in tmp_path.iterdir():
            os.utime(lock_file, (0, 0))
        with hold_lock(folder, "b1", patience_seconds=0):
            pass


def test_multi_key_lock_is_acquired_atomically(spark, tmp_path):
    try_lock = partial(hold_lock, Folder(spark, str(tmp_path)), patience_seconds=0)
    with try_lock(["b1", "b2"]):
        for conflicting_keys in (["b3", "b2"], "b1", None):
            with pytest.raises(TimeoutError), try_lock(conflicting_keys):
                pass
        with try_lock(["b3", "b4"]):
            pass


def test_lock_tolerates_failed_renewal_but_raises_on_lease_expiry(
    spark, tmp_path, monkeypatch
):
    folder, failures, original_write_note = (
        Folder(spark, str(tmp_path)),
        [],
        Folder.write_note,
    )

    def flaky_write_note(*args):
        if failures:
            raise failures.pop()
        original_write_note(*args)

    monkeypatch.setattr(Folder, "write_note", flaky_write_note)
    with hold_lock(folder, lease_seconds=3):
        failures.append(OSError("made up"))
        time.sleep(3.5)
    with pytest.raises(TimeoutError, match="ran out"), hold_lock(
        folder, lease_seconds=0.2
    ):
        failures += [OSError("made up")] * 100
        time.sleep(0.4)
