"""Tests for raw line and payload processing, checked against plain Python references."""

import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from bronzeyard import Inputs, SchemaMismatch, schemas
from bronzeyard.operators.compaction import compact_lines
from bronzeyard.operators.envelope import wrap_in_envelope
from bronzeyard.operators.history import field_changes
from bronzeyard.operators.payload_schemas import check_payloads
from bronzeyard.operators.payloads import parse_opportunities
from bronzeyard.operators.raw_lines import extract_data_lines, add_line_numbers
from bronzeyard.operators.repair import restore_from_raw_lines
from bronzeyard.plans import records
from bronzeyard.sources.raw_files import read_plain_layout
from tests.support import (
    audit_row,
    make_delivery,
    dicts,
    feeds,
    make_df,
    parse_json_object,
    make_record,
    stored,
    collect_tuples,
    typed,
)

DATA_FILE_PATTERN = re.compile(
    r"Files/raw/([^/]+)/([^/]+)/batch_id=([^/]+)/[^/]+\.json"
)


def read_file_lines(data_dir) -> list[dict]:
    lines = []
    for line in stored(data_dir, "raw_file_lines"):
        path_match = DATA_FILE_PATTERN.fullmatch(line["file_path"])
        if path_match and line["line_text"].strip(" "):
            lines.append(
                line | dict(zip(["source", "entity", "batch"], path_match.groups()))
            )
    return lines


def content(text):
    payload = parse_json_object(text)
    if payload is not None:
        return typed(
            {name: value for name, value in payload.items() if value is not None}
        )


def test_field_changes_between_consecutive_deliveries(spark, odd_dir, as_if_large):
    histories = defaultdict(list)
    for row in stored(odd_dir, "bronze_raw_records"):
        if parse_json_object(row["raw_payload_json"]) is not None:
            key = row["source_system"], row["entity_type"], row["source_record_id"]
            histories[key].append([row[name] for name in schemas.DELIVERY_ORDER])
    change_counts = defaultdict(Counter)
    affected_ids = defaultdict(set)
    for (*feed_key, record_id), history in histories.items():
        payloads = [json.loads(text) for _, _, text in sorted(history)]
        for old, new in zip(payloads, payloads[1:]):
            for name in old | new:
                before = typed(old.get(name))
                after = typed(new.get(name))
                if before != after:
                    change_counts[*feed_key, name][
                        0 if before is None else 1 if after is None else 2
                    ] += 1
                    affected_ids[*feed_key, name].add(record_id)
    expected = [
        (*key, n[0], n[1], n[2], len(affected_ids[key]))
        for key, n in change_counts.items()
    ]
    assert collect_tuples(records.payload_field_changes(spark, odd_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("copies", [1, 20])
def test_field_changes_handles_nulls_duplicates_and_ties(spark, request, copies):
    if copies > 1:
        request.getfixturevalue("as_if_large")
    # The malformed payloads are synthetic test data.
    rows = [
        make_record("a", {"v": 1}, time=None),
        make_record("a", batch="b2", raw_payload_json=None),
        make_record("a", "", "b3"),
        make_record("a", '{"v": ', "b4"),
        make_record("a", {}, "b5"),
        make_record("a", {"v": 2}, "b5"),
        make_record(None, {"v": None}, None),
        make_record(None, {"v": 3}),
    ]
    records_df = make_df(spark, schemas.RECORDS, rows * copies)
    assert collect_tuples(field_changes(records_df)) == [
        ("north", "opportunities", "v", 1, 1, 1, 1)
    ]
    assert field_changes(records_df.limit(0)).isEmpty()


def test_restore_from_raw_lines_is_idempotent(spark, area):
    rows = [
        make_delivery(1, "a"),
        make_delivery(2, None),
        make_delivery(3, "c", batch="archived"),
    ]
    area.raw_files.replace_folders(wrap_in_envelope(feeds(spark, rows)))
    audit_rows = [audit_row("b1", is_synthetic=True), audit_row("archived")]
    area.import_history(audit=make_df(spark, schemas.AUDIT, audit_rows))
    area.archive.append(
        make_df(spark, schemas.RECORDS, [make_record("c", batch="archived")])
    )
    lines_df = add_line_numbers(area.raw_files.placed_lines())
    specs_df = make_df(spark, schemas.FIELD_SPECS, [])
    assert [
        restore_from_raw_lines(area, lines_df, specs_df).count() for _ in range(2)
    ] == [1, 0]
    assert collect_tuples(area.records.read(), "source_record_id", "_is_synthetic") == [
        ("a", True)
    ]
    assert collect_tuples(area.quarantined_lines.read(), "outcome") == [("no_id",)]
    assert area.audit.read().count() == len(audit_rows)


def test_read_plain_layout_preserves_line_numbers(spark, tmp_path, as_if_large):
    path = "Files/raw/a b+c/buyers/batch_id=007/part 1.json"
    texts = [f'{{"n":{number}}}' if number % 10 else "" for number in range(1, 200)]
    (tmp_path / path).parent.mkdir(parents=True)
    (tmp_path / path).write_text("\n".join(texts))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    lines_df = extract_data_lines(
        add_line_numbers(read_plain_layout(small_split_session, str(tmp_path)))
    )
    assert collect_tuples(
        lines_df, "file_path", "batch_id", "line_no", "line_text"
    ) == [
        (path, "007", line_no, text)
        for line_no, text in enumerate(texts, start=1)
        if text
    ]


def test_compaction_splits_large_feed_across_files_and_preserves_lines(
    spark, odd_dir, tmp_path
):
    lines_df = extract_data_lines(Inputs(spark, odd_dir).file_lines)
    archive_path = str(tmp_path / "archive")
    largest_feed = max(
        dicts(compact_lines(lines_df, archive_path, 10_000)),
        key=lambda row: row["text_bytes"],
    )
    assert largest_feed["files_after"] == -(-largest_feed["text_bytes"] // 10_000) > 2
    archived_df = spark.read.parquet(archive_path)
    assert collect_tuples(archived_df, *lines_df.columns) == collect_tuples(lines_df)
    file_sizes_df = archived_df.groupBy("_metadata.file_path").agg(
        F.sum(octet_length("line_text"))
    )
    assert max(size for _, size in file_sizes_df.collect()) < 20_000


def test_malformed_payloads_are_quarantined_unchanged(spark, area):
    truncated_record = make_record("b", '{"title": "made up and cut')
    rows = [make_record("a", {"title": 1, "estimated_value": "2.5"}), truncated_record]
    parsed_df, quarantined_df = parse_opportunities(
        make_df(spark, schemas.RECORDS, rows), area
    )
    assert collect_tuples(
        parsed_df, "source_record_id", "title", "estimated_value"
    ) == [("a", None, 2.5)]
    assert dicts(quarantined_df) == [truncated_record]


def test_check_payloads_raises_on_field_type_mismatch(spark):
    spec = ("opportunities", "1.0", "lots", "number", True)
    specs_df = make_df(
        spark, schemas.FIELD_SPECS, [dict(zip(schemas.FIELD_SPECS.names, spec))]
    )
    check_payloads(
        make_df(spark, schemas.RECORDS, [make_record("a", {"lots": 2})]), specs_df
    )
    with pytest.raises(SchemaMismatch, match="lots"):
        check_payloads(
            make_df(spark, schemas.RECORDS, [make_record("a", {"lots": "2"})]), specs_df
        )
