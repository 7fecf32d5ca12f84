"""Row builders and comparisons that the tests share. All rows here are made up for the tests."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bronzeyard import BUYERS, OPPORTUNITIES, Feed, schemas
from bronzeyard.core import frames, skew
from bronzeyard.sources import batch_tables

START = datetime(2026, 3, 1)


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    values = [[row.get(name) for name in schema.names] for row in rows]
    return frames.create_literal_df(spark, values, schema.toNullable())


def dicts(rows) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_tuples(rows, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    tuples = [
        tuple(row.values()) for row in dicts(rows.select(*columns or rows.columns))
    ]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def row_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset, treating NaNs as equal and rounding floats to 12 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.12g}")
        return value

    names = sorted(table.column_names)
    return Counter(
        tuple((name, normalize(row[name])) for name in names)
        for row in table.to_pylist()
    )


def stored(data_dir, table_name) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, statement) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(statement).to_arrow_table()


def parse_json_object(text):
    """Parse `text` as strict JSON, returning None if it is invalid or not an object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def typed(value):
    """Normalize a JSON value for type-aware comparison: true differs from 1, but 1.0 equals 1."""
    if isinstance(value, dict):
        return frozenset((key, typed(item)) for key, item in value.items())
    if isinstance(value, list):
        return tuple(map(typed, value))
    return str(value).encode() if isinstance(value, bool) else value


def within_sampling_error(count, trials, probability) -> bool:
    expected = trials * probability
    return abs(count - expected) <= 5 * math.sqrt(expected) + 3


@contextmanager
def small_counts_as_large():
    """Lower the size thresholds so that small inputs exercise the large-scale code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frames, "SMALL_BYTES", -1)
        patch.setattr(skew, "MIN_HOT_ROWS", 4)
        patch.setattr(skew, "PROBE_FRACTION", 1.0)
        patch.setattr(batch_tables, "ROWS_PER_FOLDER", 100)
        yield


def registry(spark, *sources):
    rows = [
        {
            "source_system": source,
            "source_display_name": source.title(),
            "source_base_url": f"https://{source}.example",
            "source_type": "portal",
            "list_order": position,
        }
        for position, source in enumerate(sources)
    ]
    return make_df(spark, schemas.REGISTRY, rows)


def make_delivery(number, record_id, source="north", batch="b1", **fields) -> dict:
    """Build a row for the buyer or opportunity feed."""
    return {
        "delivery_id": number,
        "batch_id": batch,
        "extracted_at_utc": at(minutes=number),
        "received_at_utc": at(minutes=number + 1),
        "source_system": source,
        "source_record_id": record_id,
    } | fields


def feeds(spark, buyers=(), opportunities=()) -> list[Feed]:
    return [
        Feed(BUYERS, make_df(spark, schemas.BUYER_FEED, buyers)),
        Feed(OPPORTUNITIES, make_df(spark, schemas.OPPORTUNITY_FEED, opportunities)),
    ]


def make_record(record_id, payload="{}", batch="b1", time=START, **columns) -> dict:
    return {
        "entity_type": "opportunities",
        "source_system": "north",
        "source_record_id": record_id,
        "schema_version": "1.0",
        "raw_payload_json": (
            payload if isinstance(payload, str) else json.dumps(payload)
        ),
        "_ingestion_batch_id": batch,
        "_ingested_at_utc": time,
        "_source_environment": "live",
        "_is_synthetic": False,
    } | columns


def audit_row(batch, count=1, start=START, end=None, **columns) -> dict:
    return {
        "ingestion_batch_id": batch,
        "source_environment": "live",
        "started_at_utc": start,
        "completed_at_utc": end or start + timedelta(minutes=1),
        "manifest_row_count": 2,
        "raw_record_count": count,
        "status": schemas.SUCCEEDED,
        "is_synthetic": False,
    } | columns


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crashing(owner, method, on_call=1):
    """Patch `method` to crash on call number `on_call` and assert that the block raises."""
    original, calls = getattr(owner, method), []

    def inject_crash(*args, **kwargs):
        calls.append(None)
        if len(calls) == on_call:
            raise SimulatedCrash(method)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_crash)
        with pytest.raises(Exception, match=method):
            yield
