"""Record history across batches: point-in-time snapshots, versions and change detection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    map_zip_with,
    struct,
    when,
)

from bronzeyard.core.ordering import lead_scan, group_ordered, lag_scan, running_sum
from bronzeyard.functions.json_values import (
    canonicalize_value,
    parse_all_fields,
    parse_fields,
)
from bronzeyard.functions.scalars import digest
from bronzeyard.functions.times import time_literal
from bronzeyard.schemas import DELIVERY_ORDER, FEED_KEY, RECORD_KEY


def snapshot(records: DataFrame, as_of: datetime) -> DataFrame:
    """Return each record's latest delivery up to ``as_of``, and whether a later payload differs.

    A single aggregation computes both: all later payloads match the snapshot payload if and only
    if their min and max digests both match its digest.
    """
    is_known = col("_ingested_at_utc") <= time_literal(as_of)
    classified = records.select(
        *RECORD_KEY,
        when(is_known, struct(*DELIVERY_ORDER)).alias("known"),
        when(~is_known, digest(col("raw_payload_json"))).alias("later"),
    )
    min_digest = col("low")
    max_digest = col("high")
    has_changed = min_digest.isNotNull() & (
        (min_digest != max_digest)
        | (min_digest != digest(col("known.raw_payload_json")))
    )
    return (
        classified.groupBy(*RECORD_KEY)
        .agg(
            F.max("known").alias("known"),
            F.min("later").alias("low"),
            F.max("later").alias("high"),
        )
        .where(col("known").isNotNull())
        .select(*RECORD_KEY, "known.*", has_changed.alias("changed_since"))
    )


def versions(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, collapsing a record's consecutive identical payloads to one row."""
    payload = col("raw_payload_json")
    starts_version = col("starts_version")
    next_boundary = col("successor")
    deliveries = records.select(*RECORD_KEY, *DELIVERY_ORDER)
    numbered = group_ordered(deliveries, RECORD_KEY, DELIVERY_ORDER).scan(
        position=running_sum(lit(1)),
        payload_before=lag_scan(payload),
        has_next=lead_scan(lit(True)),
    )
    # A version ends where the next one starts, or else just after the record's last delivery.
    boundaries = (
        numbered.reordered_by("position")
        .with_column("starts_version", ~payload.eqNullSafe(col("payload_before")))
        .where(starts_version | col("has_next").isNull())
        .scan(
            version_no=running_sum(lit(1)),
            successor=lead_scan(struct("position", "_ingested_at_utc", starts_version)),
        )
    )
    is_current = ~next_boundary.starts_version.eqNullSafe(True)
    rows_to_boundary = coalesce(next_boundary.position - col("position"), lit(0))
    return boundaries.rows.where(starts_version).select(
        *RECORD_KEY,
        col("version_no").cast("int"),
        payload,
        col("_ingested_at_utc").alias("valid_from_utc"),
        col("_ingestion_batch_id").alias("first_batch_id"),
        when(~is_current, next_boundary["_ingested_at_utc"]).alias("valid_to_utc"),
        is_current.alias("is_current"),
        (rows_to_boundary + is_current.cast("long")).alias("deliveries"),
    )


def field_changes(records: DataFrame) -> DataFrame:
    """Count per feed how often each field is filled, cleared or altered between deliveries.

    Deliveries with unparseable payloads are skipped.
    """
    parseable = (
        records.select(
            *RECORD_KEY, *DELIVERY_ORDER, parse_fields("raw_payload_json").alias("json")
        )
        .where(col("json").isNotNull())
        .drop("json")
    )
    ordered = group_ordered(parseable, RECORD_KEY, DELIVERY_ORDER, skewed_like=records)
    revisions = (
        ordered.scan(payload_before=lag_scan("raw_payload_json"))
        .rows.where(col("payload_before") != col("raw_payload_json"))
        .withColumn("old", parse_all_fields("payload_before"))
        .withColumn("new", parse_all_fields("raw_payload_json"))
    )
    changes = explode(map_zip_with("old", "new", lambda _, old, new: _change(old, new)))
    change = col("change")
    return (
        revisions.select(*RECORD_KEY, changes.alias("field_name", "change"))
        .where(~change.old.eqNullSafe(change.new))
        .groupBy(*FEED_KEY, "field_name")
        .agg(
            count_if(change.old.isNull()).alias("times_filled"),
            count_if(change.new.isNull()).alias("times_cleared"),
            count_if(change.old != change.new).alias("times_altered"),
            count_distinct("source_record_id").alias("records_affected"),
        )
    )


def _change(old: Column, new: Column) -> Column:
    return struct(
        canonicalize_value(old).alias("old"), canonicalize_value(new).alias("new")
    )


def batch_changes(records: DataFrame) -> DataFrame:
    """Count new, changed and unchanged records per batch and entity type."""
    latest = F.max(struct("_ingested_at_utc", "raw_payload_json")).alias("last")
    latest_per_batch = (
        records.groupBy(*RECORD_KEY, "_ingestion_batch_id")
        .agg(latest)
        .select(
            *RECORD_KEY,
            col("_ingestion_batch_id").alias("ingestion_batch_id"),
            "last._ingested_at_utc",
            digest(col("last.raw_payload_json")).alias("content"),
        )
    )
    order_by = ["_ingested_at_utc", "ingestion_batch_id"]
    ordered = group_ordered(latest_per_batch, RECORD_KEY, order_by, skewed_like=records)
    current_digest = col("content")
    previous_digest = col("before")
    return (
        ordered.scan(before=lag_scan(current_digest))
        .rows.groupBy("ingestion_batch_id", "entity_type")
        .agg(
            count_if(previous_digest.isNull()).alias("new_records"),
            count_if(previous_digest != current_digest).alias("changed_records"),
            count_if(previous_digest == current_digest).alias("unchanged_records"),
        )
    )
