"""Repair and maintenance jobs. Each runs on a copy of the history and reports the resulting counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from bronzeyard.core.skew import look_up
from bronzeyard.operators import lifecycle, repair
from bronzeyard.operators.backlog import ingest_backlog
from bronzeyard.operators.counting import batch_totals
from bronzeyard.operators.manifest import build_manifest
from bronzeyard.plans import sql_fragments as sql
from bronzeyard.schemas import FEED_KEY
from bronzeyard.sources.area import BronzeArea
from bronzeyard.sources.inputs import Inputs


def repair_double_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate batches that were appended more than once by concurrent runs."""
    area = BronzeArea.scratch(spark).import_history(Inputs(spark, data_dir).records)
    counts_before = repair.remove_duplicate_loads(area)
    batches = area.records.read().groupBy("_ingestion_batch_id")
    counts_after = batches.agg(
        count("*").alias("rows_after"), F.min("_ingested_at_utc").alias("kept_at_utc")
    )
    comparison = counts_before.join(counts_after, "_ingestion_batch_id", "left")
    return comparison.withColumnRenamed("_ingestion_batch_id", "ingestion_batch_id")


DEDUPLICATED_LOADS_SQL = """
SELECT ingestion_batch_id, count(*) AS loads_before, sum(n)::BIGINT AS rows_before,
    max(n) AS rows_after, first(_ingested_at_utc ORDER BY n DESC, _ingested_at_utc) AS kept_at_utc
FROM (
    SELECT _ingestion_batch_id AS ingestion_batch_id, _ingested_at_utc, count(*) AS n
    FROM bronze_raw_records GROUP BY ALL
) GROUP BY ALL
"""


def repair_missing_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill audit rows for interrupted runs and return the audit table with new rows flagged."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark).import_history(
        inputs.records, inputs.audit, inputs.manifest
    )
    added_rows = repair.add_missing_audit_rows(area)
    added_flags = added_rows.select("ingestion_batch_id", lit(True).alias("added"))
    audit = look_up(area.audit.read(), added_flags, ["ingestion_batch_id"]).fillna(
        False, "added"
    )
    return audit.withColumn("raw_record_count", col("raw_record_count").cast("int"))


BACKFILLED_AUDIT_SQL = """
SELECT *, false AS added FROM bronze_ingestion_runs
UNION ALL
SELECT _ingestion_batch_id, min(_source_environment), min(_ingested_at_utc), max(_ingested_at_utc),
    (SELECT count(*) FROM bronze_ingestion_manifest)::INT, count(*)::INT, 'SkippedAlreadyLoaded',
    bool_and(_is_synthetic), true
FROM bronze_raw_records
WHERE _ingestion_batch_id NOT IN (SELECT ingestion_batch_id FROM bronze_ingestion_runs)
GROUP BY _ingestion_batch_id
"""


def reload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each refetched batch, count the keys that skipping would miss and reloading would drop."""
    inputs = Inputs(spark, data_dir)
    return lifecycle.preview_reload(
        inputs.feeds, build_manifest(inputs.registry), inputs.records
    )


KEYS_FETCHED_AND_STORED_SQL = f"""
WITH {sql.FEED_ROWS},
fetched AS (
    SELECT DISTINCT batch_id, entity_type, source_system, source_record_id, true AS is_fetched
    FROM feed_rows WHERE accepted
),
stored AS (
    SELECT DISTINCT _ingestion_batch_id AS batch_id, entity_type, source_system, source_record_id,
        true AS is_stored
    FROM bronze_raw_records
)
SELECT batch_id AS ingestion_batch_id, count(*) FILTER (is_fetched AND is_stored) AS in_both,
    count(*) - count(is_stored) AS only_fetched, count(*) - count(is_fetched) AS only_stored
FROM fetched FULL JOIN stored USING (batch_id, entity_type, source_system, source_record_id)
GROUP BY batch_id HAVING bool_or(is_fetched) AND bool_or(is_stored)
"""


def reload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite stored batches with refetched rows and compare batch counts before and after."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark).import_history(inputs.records, inputs.audit)
    reloaded = lifecycle.reload_stored_batches(area, inputs.feeds, inputs.registry)
    batch_id = col("_ingestion_batch_id").alias("ingestion_batch_id")
    counts_before = inputs.records.groupBy(batch_id).agg(
        count("*").alias("rows_before")
    )
    return (
        counts_before.join(reloaded, "ingestion_batch_id", "left")
        .join(
            batch_totals(area.records.read(), area.audit.read()),
            "ingestion_batch_id",
            "left",
        )
        .select(
            "ingestion_batch_id",
            col("raw_record_count").isNotNull().alias("reloaded"),
            "rows_before",
            col("stored_records").alias("rows_after"),
            "audit_rows",
            "audited_records",
        )
    )


BATCHES_AFTER_RELOAD_SQL = f"""
WITH {sql.FEED_ROWS}, {sql.STORED_BATCHES},
fetched AS (
    SELECT batch_id AS ingestion_batch_id, count(*) AS n FROM feed_rows WHERE accepted GROUP BY ALL
)
SELECT ingestion_batch_id, n IS NOT NULL AS reloaded, record_rows AS rows_before,
    coalesce(n, record_rows) AS rows_after, if(reloaded, 1, coalesce(ledger_rows, 0)) AS audit_rows,
    coalesce(n, claimed) AS audited_records
FROM stored LEFT JOIN fetched USING (ingestion_batch_id)
LEFT JOIN audited USING (ingestion_batch_id)
"""


def rollback_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back all writes from staging runs and compare batch counts before and after."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark).import_history(inputs.records, inputs.audit)
    counts_before = lifecycle.roll_back(area, "staging")
    counts_after = batch_totals(area.records.read(), area.audit.read()).select(
        "ingestion_batch_id",
        col("stored_records").alias("records_after"),
        col("audit_rows").alias("audit_rows_after"),
    )
    return counts_before.join(counts_after, "ingestion_batch_id", "left").fillna(0)


BATCHES_AFTER_ROLLBACK_SQL = """
SELECT ingestion_batch_id, bool_or(source_environment = 'staging') AS rolled_back,
    count(*) FILTER (is_record) AS records_before,
    count(*) FILTER (NOT is_record) AS audit_rows_before,
    if(rolled_back, 0, records_before) AS records_after,
    if(rolled_back, 0, audit_rows_before) AS audit_rows_after
FROM (
    SELECT ingestion_batch_id, source_environment, false AS is_record FROM bronze_ingestion_runs
    UNION ALL SELECT _ingestion_batch_id, _source_environment, true FROM bronze_raw_records
) GROUP BY ingestion_batch_id
"""


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive superseded deliveries older than 30 days; count retained and archived rows per feed."""
    area = BronzeArea.scratch(spark).import_history(Inputs(spark, data_dir).records)
    lifecycle.archive_superseded(area)
    is_kept = col("is_kept")
    return (
        area.records.read()
        .withColumn("is_kept", lit(True))
        .unionByName(area.archive.read().withColumn("is_kept", lit(False)))
        .groupBy(*FEED_KEY)
        .agg(
            count_if(is_kept).alias("kept_records"),
            count_if(~is_kept).alias("archived_records"),
            F.min(when(is_kept, col("_ingested_at_utc"))).alias("oldest_kept_utc"),
        )
    )


RETAINED_AND_ARCHIVED_SQL = """
WITH judged AS (
    SELECT *, _ingested_at_utc < max(_ingested_at_utc) OVER () - INTERVAL 720 HOURS
        AND _ingested_at_utc < max(_ingested_at_utc) OVER (
            PARTITION BY entity_type, source_system, source_record_id) AS moves
    FROM bronze_raw_records
)
SELECT source_system, entity_type, count(*) FILTER (NOT moves) AS kept_records,
    count(*) FILTER (moves) AS archived_records,
    min(_ingested_at_utc) FILTER (NOT moves) AS oldest_kept_utc
FROM judged GROUP BY ALL
"""


def pack_small_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending batches, compact the resulting small files, and return counts per batch."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark).import_history(inputs.records, inputs.audit)
    ingest_backlog(area, inputs.feeds, inputs.registry)
    lifecycle.compact_small_files(area)
    return batch_totals(area.records.read(), area.audit.read())


BATCH_TOTALS_AFTER_COMPACTION_SQL = f"""
WITH {sql.FEED_ROWS}, {sql.STORED_BATCHES},
waiting AS (
    SELECT batch_id AS ingestion_batch_id, count(*) FILTER (accepted) AS n
    FROM feed_rows GROUP BY ALL
)
SELECT ingestion_batch_id, coalesce(record_rows, n, 0) AS stored_records,
    coalesce(ledger_rows, (n IS NOT NULL)::BIGINT) AS audit_rows,
    coalesce(claimed, n) AS audited_records
FROM stored FULL JOIN audited USING (ingestion_batch_id)
FULL JOIN waiting USING (ingestion_batch_id)
"""
