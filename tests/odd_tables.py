"""Input tables with edge-case rows appended. All added rows, including corrupt ones, are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at, audit_row, make_delivery, make_record

SPECIAL_CHARS_TEXT = 'He said "no"\\\n\ttab   Größe 入札 🏗️ é'
EDGE_CASE_BATCH_IDS = ["00123", "a/b:c=d e", "Überlauf %41+", "CASE", "case", ""]

INVALID_JSON_OBJECTS = [
    '{"source_record_id": "cut off',
    '{"source_record_id": "x"} trailing',
    '{"source_record_id": "x"}{"source_record_id": "y"}',
    '{"source_record_id": "x"}, "seal": 1',
    "{'source_record_id': 'x'}",
    '[{"source_record_id": "x"}]',
    '"text"',
    "42",
    "null",
    "\t",
]
EDGE_CASE_JSON_OBJECTS = [
    "{}",
    ' {"source_record_id" : "spaced" , "estimated_value" : 1E3 } ',
    '{"source_record_id": 7, "buyer_id": 7, "title": ["a"], "estimated_value": "12.5"}',
    '{"source_record_id": "", "buyer_id": "", "estimated_value": "1e3", "is_synthetic": "true"}',
    '{"source_record_id": "n", "title": {"b": [1, null], "a": true}, "Title": "case", "": 1}',
    '{"source_record_id": "d", "published_date": "2026-02-30", "closing_date": "2026-03-01\\n"}',
    '{"source_record_id": "big", "estimated_value": 123456789012345678901234567890}',
    '{"extra": {"x": 1, "x": 2}, "source_record_id": "twice", "title": [{"k": 1, "k": null}]}',
    json.dumps(
        {"source_record_id": "t", "title": SPECIAL_CHARS_TEXT, "buyer_name": None}
    ),
]

# Falls in the hour skipped when daylight saving time starts in New York.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 0, 123456)


def write(source: Path, target: Path) -> str:
    """Copy the job input tables from `source` to `target`, appending the edge-case rows."""
    source_system = pq.read_table(source / "source_registry.parquet")["source_system"][
        0
    ].as_py()
    extra_rows_by_table = {
        "source_registry": [],
        "payload_field_specs": [],
        "bronze_ingestion_manifest": [],
        "buyer_feed": _buyers(source_system),
        "opportunity_feed": _opportunities(source_system),
        "bronze_raw_records": _records(source_system),
        "bronze_ingestion_runs": _runs(),
        "run_requests": _requests(),
        "raw_file_lines": _lines(source_system),
        "events": _events(),
    }
    for table_name, rows in extra_rows_by_table.items():
        table = pq.read_table(source / f"{table_name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, target / f"{table_name}.parquet", row_group_size=200)
    return str(target)


def _make_july_delivery(
    number: int, record_id: str | None, source: str, batch: str, **fields
) -> dict:
    extracted_at = datetime(2026, 7, 2) + timedelta(minutes=number)
    timestamps = {
        "extracted_at_utc": extracted_at,
        "received_at_utc": extracted_at + timedelta(hours=1),
    }
    return make_delivery(
        10**9 + number, record_id, source, batch, **timestamps | fields
    )


def _buyers(source_system: str) -> list[dict]:
    tied_ts = datetime(2026, 7, 3)
    rows = [
        _make_july_delivery(
            n,
            "hot",
            source_system,
            "CASE",
            buyer_id="hot",
            buyer_name=f"v{n}",
            extracted_at_utc=tied_ts,
        )
        for n in range(4)
    ]
    rows += [
        _make_july_delivery(10 + n, None, source_system, batch)
        for n, batch in enumerate(EDGE_CASE_BATCH_IDS)
    ]
    rows += [
        _make_july_delivery(20, "", "", "rejects only", buyer_name=SPECIAL_CHARS_TEXT)
    ]
    return rows + rows[:1] * 50


def _opportunities(source_system: str) -> list[dict]:
    values = [float("nan"), float("inf"), -0.0, 0.0, -5.0, 1e21, 0.1 + 0.2, None]
    rows = [
        _make_july_delivery(
            n,
            "priced",
            source_system,
            "case",
            estimated_value=value,
            currency_code="XCU",
        )
        for n, value in enumerate(values)
    ]
    rows += [
        _make_july_delivery(
            10 + n,
            f"in {batch}",
            source_system,
            batch,
            title=SPECIAL_CHARS_TEXT,
            description=" " * n,
        )
        for n, batch in enumerate(EDGE_CASE_BATCH_IDS)
    ]
    rows += [
        _make_july_delivery(20, None, source_system, "CASE"),
        _make_july_delivery(21, "", f"{source_system} ", "CASE", buyer_id=""),
        _make_july_delivery(
            22,
            "dated",
            source_system,
            "CASE",
            published_date="2026-7-1",
            closing_date="2026-07-01 ",
        ),
        _make_july_delivery(
            23, "late", source_system, "CASE", extracted_at_utc=DST_GAP_TIMESTAMP
        ),
    ]
    rows += [
        _make_july_delivery(
            100 + n,
            f"link-{n}",
            source_system if n % 3 else "elsewhere",
            "CASE",
            buyer_id="hot" if n < 100 else f"buyer-{n // 2}",
            duplicate_group_hint="flood" if n < 100 else f"chain-{(n + 1) // 2}",
            external_reference="pending" if n < 100 else f"ref-{n // 2}",
        )
        for n in range(160)
    ]
    return rows + rows[-1:] * 100


def _records(source_system: str) -> list[dict]:
    def make_source_record(*args, **columns) -> dict:
        return make_record(*args, source_system=source_system, **columns)

    rows = [
        make_source_record(f"odd-{n}", text, "00123", at(days=n), entity_type=entity)
        for n, text in enumerate(["", *INVALID_JSON_OBJECTS, *EDGE_CASE_JSON_OBJECTS])
        for entity in ("buyers", "opportunities")
    ]
    record_ids = [
        "x-9",
        "x-010",
        "x-" + "9" * 18,
        "x-" + "9" * 19,
        "x-1e3",
        "x-٣",
        "77",
        "x-5\n",
    ]
    rows += [
        make_source_record(record_id, batch="123", time=DST_GAP_TIMESTAMP)
        for record_id in record_ids
    ]
    payload_variants = [
        '{"a": 1, "b": [1.0]}',
        '{"b":[1],"a":1.0,"c":null}',
        '{"a": true}',
        '{"a": "1"}',
    ]
    payload_variants += ['{"a": {"x": 1, "x": 2}}', '{"a": {"x": 2}}']
    rows += [
        make_source_record("respelt", text, f"s{n}", at(days=n))
        for n, text in enumerate(payload_variants)
    ]
    rows += [
        make_source_record("beta", text, schema_version="2.0-beta")
        for text in [*payload_variants, "[]"]
    ]
    rows += [
        make_source_record(
            "hot",
            {
                "buyer_id": "hot",
                "buyer_name": f"v{n // 7 % 3}",
                "region": n % 11 or None,
            },
            f"hot-{n % 40}",
            at(days=n % 40 * 3, hours=n % 2),
            entity_type="buyers" if n % 4 == 0 else "opportunities",
            _source_environment="staging" if n == 5 else "live",
        )
        for n in range(360)
    ]
    return rows + rows[-1:] * 80


def _runs() -> list[dict]:
    duplicate_run = audit_row("twins", start=at(days=-3))
    rows = [
        duplicate_run,
        duplicate_run,
        audit_row("instant", start=at(days=-2), end=at(days=-2), source_environment=""),
        audit_row("around", start=at(days=-2, hours=-1), end=at(days=-2, hours=1)),
        audit_row("touching", start=at(days=-2, hours=1)),
        audit_row("backwards", start=at(days=-1), end=at(days=-1, hours=-1)),
        audit_row("vanished", 9, DST_GAP_TIMESTAMP, source_environment="staging"),
        audit_row("vanished", 0, DST_GAP_TIMESTAMP, source_environment=""),
        audit_row("case", 0),
        audit_row("hot-3", source_environment="staging"),
    ]
    return rows + [
        audit_row(f"busy-{n}", start=at(days=9), end=at(days=10)) for n in range(20)
    ]


def _requests() -> list[dict]:
    parameters = [
        (" CASE\t", " live ", "+7"),
        ("CASE", None, None),
        ("case", "", "1.0"),
        ("case", "　", " -9223372036854775808\n"),
        ("00123", None, "9223372036854775808"),
        ("123", None, "٣"),
        ("rejects only", None, None),
        ("rejects only", None, None),
        ("a/b:c=d e", None, ""),
        (None, None, None),
        (" ", None, "0"),
    ]
    return [
        {
            "request_id": 10**9 - n,
            "requested_at_utc": at(hours=n // 2),
            "attempt": 1,
            "p_ingestion_batch_id": batch,
            "p_source_environment": environment,
            "p_random_state": seed,
        }
        for n, (batch, environment, seed) in enumerate(
            parameters + parameters[1:2] * 25
        )
    ]


def _lines(source_system: str) -> list[dict]:
    base_dir = f"Files/raw/{source_system}/opportunities"
    texts = ["", "   ", *INVALID_JSON_OBJECTS, *EDGE_CASE_JSON_OBJECTS]
    lines_by_path = {
        f"{base_dir}/batch_id=vanished/part-0.json": texts,
        f"{base_dir}/batch_id=00123/part-0.json": texts + texts[-1:] * 200,
        f"{base_dir}/batch_id=s1/respelt.json": ['{"a":1,"b":[10e-1]}'],
        f"{base_dir}/batch_id=s2/respelt.json": ['{"a":1}'],
        f"{base_dir}/batch_id=00123/_temporary/part-0.json": texts,
        f"{base_dir}/batch_id=/part-0.json": texts,
        f"{base_dir}/batch_id=00123/notes.txt": texts,
        "Files/raw/Größe %41/unknown/batch_id=a=b c/x.json": [
            '{"source_record_id":"x"}'
        ],
    }
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in lines_by_path.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _events() -> list[dict]:
    edge_case_event = {
        "event_id": -1,
        "ts": DST_GAP_TIMESTAMP,
        "props": '{"k": 1}',
        "event_type": SPECIAL_CHARS_TEXT,
    }
    return [edge_case_event, edge_case_event, {"event_id": 2**62}]
