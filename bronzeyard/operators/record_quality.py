"""Data quality checks: nulls, duplicates, envelope mismatches, orphaned buyers, sequence gaps."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
    when,
)

from bronzeyard.core.frames import union_all
from bronzeyard.core.ordering import group_ordered, lag_scan
from bronzeyard.core.scratch import materialize
from bronzeyard.core.skew import look_up
from bronzeyard.entities import BUYERS, Entity
from bronzeyard.functions.json_values import json_boolean, json_string, parse_fields
from bronzeyard.functions.scalars import digest
from bronzeyard.operators.payloads import get_buyer_references
from bronzeyard.schemas import (
    BASE_SCHEMA_VERSION,
    FEED_KEY,
    RECORD_KEY,
    SOURCE_RECORD_KEY,
)
from bronzeyard.sources.schema_guard import count_nulls


def null_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in every column of the given tables.

    For a Parquet table without nulls, only the footers are read, however large its values are.
    """

    def build_report(name: str, df: DataFrame) -> DataFrame:
        null_counts = count_nulls(df, df.columns).unpivot(
            [], None, "column_name", "null_count"
        )
        return null_counts.select(
            lit(name).alias("table_name"),
            "column_name",
            df.agg(count("*")).scalar().alias("row_count"),
            "null_count",
            (col("null_count") == 0).alias("passed"),
        )

    return union_all(
        build_report(name, df) for name, df in tables.items() if df.columns
    )


def required_part(
    feed: DataFrame,
    specs: DataFrame,
    entity: Entity,
    version: str = BASE_SCHEMA_VERSION,
) -> DataFrame:
    """Select the feed columns that are required in the entity's schema version."""
    required = specs.where(
        (col("entity_type") == entity.name)
        & (col("schema_version") == version)
        & col("is_required")
        & col("field_name").isin(feed.columns)
    )
    return feed.select(
        *sorted({name for (name,) in required.select("field_name").collect()})
    )


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Find record keys duplicated within a batch and classify the cause."""
    key_cols = ["_ingestion_batch_id", *RECORD_KEY]
    # Find duplicate keys without reading payloads, then hash and compare only the matching rows.
    duplicates = materialize(
        records.groupBy(*key_cols)
        .agg(count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    cause = (
        when(col("distinct_payloads") > 1, "conflict")
        .when(col("distinct_load_times") > 1, "double_load")
        .otherwise("repeat")
    )
    payload_hash = digest(col("raw_payload_json")).alias("content")
    return (
        look_up(
            records.select(*key_cols, "_ingested_at_utc", payload_hash),
            duplicates,
            key_cols,
            "inner",
        )
        .groupBy(*key_cols, "copies")
        .agg(
            count_distinct("content").alias("distinct_payloads"),
            count_distinct("_ingested_at_utc").alias("distinct_load_times"),
        )
        .withColumn("cause", cause)
    )


def count_envelope_mismatches(records: DataFrame) -> DataFrame:
    """Count the records in each feed whose payload is malformed or doesn't match the envelope.

    ``test_records_in_real_runs`` counts records a portal marks as synthetic in a non-synthetic run.
    """
    payload = col("payload")
    fields = parse_fields("raw_payload_json", [*SOURCE_RECORD_KEY, "is_synthetic"])

    def is_mismatch(name: str) -> Column:
        return payload.isNotNull() & ~json_string(payload[name]).eqNullSafe(col(name))

    is_synthetic_in_real_run = json_boolean(payload.is_synthetic) & ~col(
        "_is_synthetic"
    )
    return (
        records.withColumn("payload", fields)
        .groupBy(*FEED_KEY)
        .agg(
            count("*").alias("record_count"),
            count_if(payload.isNull()).alias("unreadable"),
            count_if(is_mismatch("source_record_id")).alias("id_differs"),
            count_if(is_mismatch("source_system")).alias("source_differs"),
            count_if(is_synthetic_in_real_run).alias("test_records_in_real_runs"),
        )
    )


def find_orphaned_buyers(records: DataFrame) -> DataFrame:
    """Find buyers referenced by an opportunity that the same source delivered late or never."""
    buyer_key = ["source_system", "buyer_id"]
    referenced_at = col("_ingested_at_utc")
    arrived_at = col("buyer_first_seen_utc")
    ref_counts = materialize(
        get_buyer_references(records).groupBy(*buyer_key, referenced_at).count()
    )
    first_seen = (
        records.where(col("entity_type") == BUYERS.name)
        .groupBy("source_system", col("source_record_id").alias("buyer_id"))
        .agg(F.min("_ingested_at_utc").alias("buyer_first_seen_utc"))
    )
    unresolved_count = when(
        arrived_at.isNull() | (arrived_at > referenced_at), col("count")
    )
    return (
        look_up(ref_counts, first_seen, buyer_key)
        .groupBy(*buyer_key)
        .agg(
            F.sum("count").alias("all_references"),
            F.sum(unresolved_count).alias("unresolved_references"),
            F.min(referenced_at).alias("first_reference_utc"),
            F.min(arrived_at).alias("buyer_first_seen_utc"),
        )
        .where(col("unresolved_references").isNotNull())
        .withColumn("state", when(arrived_at.isNull(), "never").otherwise("late"))
    )


def find_sequence_gaps(records: DataFrame) -> DataFrame:
    """Find the ranges of record sequence numbers missing from each feed across all batches."""
    digits = regexp_extract("source_record_id", r"-([0-9]{1,18})\z", 1)
    numbers = (
        records.select(*FEED_KEY, digits.try_cast("long").alias("number"))
        .dropna()
        .distinct()
    )
    ordered = group_ordered(numbers, FEED_KEY, ["number"], skewed_like=records)
    number = col("number")
    prev_number = col("before")
    return (
        ordered.scan(before=lag_scan(number))
        .rows.where(number - prev_number > 1)
        .select(
            *FEED_KEY,
            (prev_number + 1).alias("first_missing"),
            (number - 1).alias("last_missing"),
            (number - prev_number - 1).alias("missing_count"),
        )
    )
