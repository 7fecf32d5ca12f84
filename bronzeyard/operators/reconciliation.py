"""Reconcile a Bronze area's records with its manifest, audit table and raw files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from bronzeyard.core.scratch import materialize
from bronzeyard.core.skew import look_up
from bronzeyard.functions.json_values import canonicalize_object, parse_all_fields
from bronzeyard.functions.scalars import fingerprint
from bronzeyard.operators.counting import count_rows_by_key, with_audit_totals
from bronzeyard.operators.manifest import enabled_rows
from bronzeyard.schemas import FEED_KEY
from bronzeyard.sources.raw_files import FOLDER_KEY


def reconcile_records_with_manifest(
    records: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Compare each batch's record counts with the manifest, for the sources in that batch.

    If such a source delivered nothing for an enabled entity type, it is reported as 'short'. Each
    count is joined to all of its source's expected counts, so the records are scanned only once.
    """

    def build_counts(expected: Column, actual: Column) -> Column:
        counts = [
            expected.cast("long").alias("expected"),
            actual.cast("long").alias("actual"),
        ]
        return struct("entity_type", *counts)

    expectations = (
        enabled_rows(manifest)
        .groupBy("source_system")
        .agg(
            collect_list(build_counts(col("records_per_run"), lit(0))).alias(
                "expectations"
            )
        )
    )
    batch_id = col("_ingestion_batch_id").alias("ingestion_batch_id")
    joined = look_up(
        records.groupBy(batch_id, *FEED_KEY).count(), expectations, ["source_system"]
    )
    observed = build_counts(lit(None), col("count"))
    count_rows = inline(
        coalesce(array_append("expectations", observed), array(observed))
    )

    expected = col("expected_records")
    actual = col("actual_records")
    verdict = (
        when(expected.isNull(), "unexpected")
        .when(actual < expected, "short")
        .when(actual > expected, "over")
        .otherwise("ok")
    )
    return (
        joined.select("ingestion_batch_id", "source_system", count_rows)
        .groupBy("ingestion_batch_id", *FEED_KEY)
        .agg(
            F.max("expected").alias("expected_records"),
            F.sum("actual").alias("actual_records"),
        )
        .withColumn("verdict", verdict)
    )


def count_rows_per_load(records: DataFrame) -> DataFrame:
    """Count the rows in each load, i.e. the rows that one run wrote for one batch."""
    return records.groupBy("_ingestion_batch_id", "_ingested_at_utc").agg(
        count("*").alias("load_rows")
    )


def reconcile_audit_with_records(audit: DataFrame, records: DataFrame) -> DataFrame:
    """Report the most severe discrepancy for each batch in the audit or records table."""
    batch_stats = (
        count_rows_per_load(records)
        .groupBy(col("_ingestion_batch_id").alias("ingestion_batch_id"))
        .agg(F.sum("load_rows").alias("stored_records"), count("*").alias("load_count"))
    )
    stored_records = col("stored_records")
    audited_records = col("audited_records")
    verdict = (
        when(col("audit_rows") == 0, "no_audit")
        .when((stored_records == 0) & (audited_records > 0), "records_missing")
        .when(col("load_count") > 1, "loaded_twice")
        .when(col("audit_rows") > 1, "audited_twice")
        .when(stored_records != audited_records, "count_differs")
        .otherwise("ok")
    )
    joined = with_audit_totals(batch_stats, audit, "full").fillna(
        0, ["stored_records", "load_count"]
    )
    count_cols = [stored_records, "audit_rows", audited_records, "load_count"]
    return joined.select("ingestion_batch_id", *count_cols, verdict.alias("verdict"))


def reconcile_files_with_records(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Count the lines in each folder that match a stored record, for batches with raw lines.

    Payloads are canonicalized because the two sides serialize them differently. Each is hashed
    before the shuffle, and matches are derived from counts per hash rather than from a join.
    """
    batch_ids = materialize(lines.select("batch_id").distinct())
    stored_records = records.withColumnRenamed("_ingestion_batch_id", "batch_id")
    stored_records = look_up(stored_records, batch_ids, ["batch_id"], "semi")
    content_counts = count_rows_by_key(
        [*FOLDER_KEY, "content"],
        file_lines=_with_content_fingerprint(lines, "line_text"),
        stored_records=_with_content_fingerprint(stored_records, "raw_payload_json"),
    )
    match_count = when(
        col("content").isNotNull(), least("file_lines", "stored_records")
    )
    return (
        content_counts.groupBy("batch_id", *FEED_KEY)
        .agg(
            F.sum("file_lines").alias("file_lines"),
            F.sum("stored_records").alias("stored_records"),
            F.sum(match_count.otherwise(0)).alias("matched"),
        )
        .withColumn(
            "in_step", col("matched") == greatest("file_lines", "stored_records")
        )
    )


def _with_content_fingerprint(df: DataFrame, json_col: str) -> DataFrame:
    fields = col("fields")
    return (
        df.withColumn("fields", parse_all_fields(json_col))
        .withColumn("content", canonicalize_object(fields))
        .withColumn("content", when(fields.isNotNull(), fingerprint("content")))
    )
