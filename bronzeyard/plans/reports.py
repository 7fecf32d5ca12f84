"""Counts, reconciliations and operational reports over the stored Bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from bronzeyard.operators import monitoring, reconciliation, validation
from bronzeyard.plans import sql_fragments as sql
from bronzeyard.sources.inputs import Inputs


def bronze_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-load record counts by entity type and by source, plus the manifest row count."""
    inputs = Inputs(spark, data_dir)
    return validation.validation_counts(inputs.records, inputs.manifest)


VALIDATION_COUNTS_SQL = """
SELECT *, row_number() OVER (PARTITION BY section ORDER BY group_value)::INT AS position
FROM (
    SELECT 'entity_type' AS section, entity_type AS group_value, count(*) AS row_count
    FROM bronze_raw_records GROUP BY entity_type
    UNION ALL
    SELECT 'source_system', source_system, count(*) FROM bronze_raw_records GROUP BY source_system
    UNION ALL
    SELECT 'manifest_rows', '', count(*) FROM bronze_ingestion_manifest
)
"""


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audited runs, latest first."""
    return validation.recent_runs(Inputs(spark, data_dir).audit)


RUN_HISTORY_SQL = """
SELECT ingestion_batch_id, source_environment, raw_record_count, status, started_at_utc,
    completed_at_utc, rank() OVER (ORDER BY completed_at_utc DESC) AS recency_rank
FROM bronze_ingestion_runs ORDER BY completed_at_utc DESC
"""


def records_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per batch to help detect duplicate loads caused by retries."""
    records = Inputs(spark, data_dir).records
    return validation.count_by(records, "_ingestion_batch_id", "raw_record_count")


RECORDS_BY_BATCH_SQL = """
SELECT _ingestion_batch_id, count(*) AS raw_record_count
FROM bronze_raw_records GROUP BY ALL ORDER BY _ingestion_batch_id
"""


def reconcile_manifest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts per batch and feed against the manifest's expected counts."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_records_with_manifest(
        inputs.records, inputs.manifest
    )


MANIFEST_RECONCILIATION_SQL = """
WITH actual AS (
    SELECT _ingestion_batch_id AS ingestion_batch_id, source_system, entity_type, count(*) AS n
    FROM bronze_raw_records GROUP BY ALL
), expected AS (
    SELECT DISTINCT ingestion_batch_id, source_system, m.entity_type, records_per_run
    FROM actual JOIN bronze_ingestion_manifest m USING (source_system) WHERE enabled_flag = 1
)
SELECT ingestion_batch_id, source_system, entity_type, records_per_run::BIGINT AS expected_records,
    coalesce(n, 0) AS actual_records,
    CASE sign(actual_records - expected_records) WHEN 0 THEN 'ok' WHEN -1 THEN 'short'
        WHEN 1 THEN 'over' ELSE 'unexpected' END AS verdict
FROM actual FULL JOIN expected USING (ingestion_batch_id, source_system, entity_type)
"""


def reconcile_audit_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's audit rows against its stored records and report discrepancies."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_audit_with_records(inputs.audit, inputs.records)


AUDIT_RECONCILIATION_SQL = f"""
WITH {sql.STORED_BATCHES}
SELECT ingestion_batch_id, coalesce(record_rows, 0) AS stored_records,
    coalesce(ledger_rows, 0) AS audit_rows, claimed AS audited_records,
    coalesce(loads, 0) AS load_count,
    CASE WHEN audit_rows = 0 THEN 'no_audit'
        WHEN stored_records = 0 AND claimed > 0 THEN 'records_missing'
        WHEN load_count > 1 THEN 'loaded_twice' WHEN audit_rows > 1 THEN 'audited_twice'
        WHEN stored_records <> claimed THEN 'count_differs' ELSE 'ok' END AS verdict
FROM stored FULL JOIN audited USING (ingestion_batch_id)
"""


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each enabled feed is stale, and its longest gap between loads."""
    inputs = Inputs(spark, data_dir)
    return monitoring.freshness(inputs.records, inputs.manifest)


FRESHNESS_SQL = f"""
WITH spaced AS (
    SELECT *, lag(_ingested_at_utc) OVER (
        PARTITION BY source_system, entity_type ORDER BY _ingested_at_utc) AS earlier
    FROM bronze_raw_records
)
SELECT source_system, entity_type, count(DISTINCT _ingestion_batch_id) AS batches,
    max(_ingested_at_utc) AS last_ingested_utc,
    nullif(max({sql.seconds("earlier", "_ingested_at_utc")}), 0) AS longest_gap_seconds,
    coalesce(max(_ingested_at_utc)
        < (SELECT max(_ingested_at_utc) FROM spaced) - INTERVAL 168 HOURS, true) AS is_stale
FROM bronze_ingestion_manifest LEFT JOIN spaced USING (source_system, entity_type)
WHERE enabled_flag = 1 GROUP BY source_system, entity_type
"""


def ingestion_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored volume by source, entity type and day for capacity planning."""
    return monitoring.volume_rollup(Inputs(spark, data_dir).records)


VOLUME_ROLLUP_SQL = """
SELECT CASE grouping(source_system, entity_type, ingest_date)
        WHEN 0 THEN 'day' WHEN 1 THEN 'entity' WHEN 3 THEN 'source' ELSE 'total' END AS level,
    source_system, entity_type, ingest_date, count(*) AS record_count,
    sum(strlen(raw_payload_json))::BIGINT AS payload_bytes,
    count(DISTINCT _ingestion_batch_id) AS batches
FROM (SELECT *, _ingested_at_utc::DATE AS ingest_date FROM bronze_raw_records)
GROUP BY ROLLUP (source_system, entity_type, ingest_date) HAVING count(*) > 0
"""


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize skipped runs, durations and overlaps per day and environment."""
    return monitoring.daily_run_health(Inputs(spark, data_dir).audit)


DAILY_RUN_HEALTH_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM bronze_ingestion_runs),
timed AS (
    SELECT *, {sql.seconds("started_at_utc", "completed_at_utc")} AS duration,
        EXISTS (
            SELECT 1 FROM numbered other WHERE other.id <> own.id
                AND other.started_at_utc < own.completed_at_utc
                AND other.completed_at_utc > own.started_at_utc
        ) AS overlapped
    FROM numbered own
)
SELECT started_at_utc::DATE AS run_date, source_environment, count(*) AS runs,
    count(*) FILTER (status = 'SkippedAlreadyLoaded') AS skipped_runs,
    sum(if(status = 'Succeeded', raw_record_count, 0))::BIGINT AS records_loaded,
    median(duration) AS median_seconds, max(duration) AS max_seconds,
    count(*) FILTER (overlapped) AS overlapping_runs
FROM timed GROUP BY ALL
"""
