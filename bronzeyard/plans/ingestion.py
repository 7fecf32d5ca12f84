"""Jobs that ingest feeds into a Bronze area: single batches, backlogs and scheduler requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, when

from bronzeyard import schemas
from bronzeyard.core.frames import create_literal_df
from bronzeyard.entities import Entity, Feed
from bronzeyard.operators.backlog import get_load_status, ingest_backlog, serve_requests
from bronzeyard.operators.counting import batch_totals, count_rows_by_key
from bronzeyard.operators.envelope import FEED_NOT_ENABLED, NO_ID, wrap_in_envelope
from bronzeyard.operators.ingest import ingest
from bronzeyard.operators.manifest import sync_manifest
from bronzeyard.operators.parameters import resolve_requests
from bronzeyard.operators.readmission import readmit_rejects
from bronzeyard.plans import sql_fragments as sql
from bronzeyard.schemas import FEED_KEY, RECORD_KEY
from bronzeyard.sources.area import BronzeArea
from bronzeyard.sources.inputs import Inputs


def bronze_ingest_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds into an empty area as one batch and return the stored records.

    This is the main job. Two fields are parsed from the stored JSON to show that payloads are
    stored without cleaning.
    """
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark)
    ingest(area, inputs.feeds, inputs.registry, batch_id="run-001")
    payload_fields = from_json(
        "raw_payload_json", "buyer_name string, estimated_value double"
    )
    records = area.records.read().drop("_ingested_at_utc")
    return records.withColumn("shown", payload_fields).select(
        *records.columns, "shown.*"
    )


def bronze_ingest_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one incremental batch to the existing history and return counts per batch."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark).import_history(
        inputs.records, inputs.audit, inputs.manifest
    )
    ingest(area, inputs.feeds, inputs.registry, batch_id="run-002")
    return batch_totals(area.records.read(), area.audit.read())


BATCH_TOTALS_AFTER_NEXT_BATCH_SQL = f"""
WITH {sql.FEED_ROWS}, {sql.STORED_BATCHES},
run AS (SELECT 'run-002' AS ingestion_batch_id, count(*) AS n FROM feed_rows WHERE accepted)
SELECT ingestion_batch_id, coalesce(record_rows, n, 0) AS stored_records,
    coalesce(ledger_rows, (n IS NOT NULL)::BIGINT) AS audit_rows,
    coalesce(claimed, n) AS audited_records
FROM stored FULL JOIN audited USING (ingestion_batch_id) FULL JOIN run USING (ingestion_batch_id)
"""


def bronze_catch_up_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending batches, skipping the load or audit step where it is already done."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark).import_history(inputs.records, inputs.audit)
    runs = ingest_backlog(area, inputs.feeds, inputs.registry).drop(
        "source_environment"
    )
    stored_records = area.records.read_batches(runs.select("ingestion_batch_id"))
    totals = batch_totals(stored_records, area.audit.read())
    return runs.join(
        totals.drop("audited_records"), "ingestion_batch_id", "left"
    ).fillna(0)


CAUGHT_UP_BATCHES_SQL = f"""
WITH {sql.FEED_ROWS}, {sql.STORED_BATCHES},
waiting AS (
    SELECT batch_id AS ingestion_batch_id, count(*) FILTER (accepted) AS n
    FROM feed_rows GROUP BY ALL
)
SELECT ingestion_batch_id, record_rows IS NOT NULL AS had_records,
    ledger_rows IS NOT NULL AS had_audit,
    if(had_records, 'SkippedAlreadyLoaded', 'Succeeded') AS status, n AS raw_record_count,
    coalesce(record_rows, n) AS stored_records, coalesce(ledger_rows, 1) AS audit_rows
FROM waiting LEFT JOIN stored USING (ingestion_batch_id)
LEFT JOIN audited USING (ingestion_batch_id)
"""


def bronze_triggered_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process scheduler run requests, including retries, and return the outcome of each."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark).import_history(inputs.records, inputs.audit)
    return serve_requests(area, inputs.run_requests, inputs.feeds, inputs.registry)


SERVED_REQUESTS_SQL = f"""
WITH {sql.FEED_ROWS}, {sql.STORED_BATCHES}, {sql.RESOLVED_REQUESTS},
waiting AS (
    SELECT batch_id AS ingestion_batch_id, count(*) AS n FROM feed_rows WHERE accepted GROUP BY ALL
),
queue AS (
    SELECT *, is_valid AND (ingestion_batch_id IS NULL OR row_number() OVER (
        PARTITION BY ingestion_batch_id, is_valid ORDER BY requested_at_utc, request_id) = 1
    ) AS is_first
    FROM resolved
)
SELECT request_id, ingestion_batch_id,
    CASE WHEN NOT is_valid THEN 'Invalid'
        WHEN record_rows > 0 OR (n > 0 AND NOT is_first) THEN 'SkippedAlreadyLoaded'
        ELSE 'Succeeded' END AS status,
    if(status = 'Succeeded', coalesce(n, 0), 0) AS records_appended,
    is_first AND ledger_rows IS NULL AS audit_written
FROM queue LEFT JOIN waiting USING (ingestion_batch_id)
LEFT JOIN stored USING (ingestion_batch_id) LEFT JOIN audited USING (ingestion_batch_id)
"""


def run_parameters_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's raw parameters to a batch id, environment and seed."""
    return resolve_requests(Inputs(spark, data_dir).run_requests).select(
        "request_id",
        "given_batch_id",
        "ingestion_batch_id",
        "source_environment",
        "seed",
        "is_valid",
    )


def batch_gate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status and next action for each requested batch (dry run)."""
    inputs = Inputs(spark, data_dir)
    return get_load_status(inputs.run_requests, inputs.records, inputs.audit)


GATE_STATUS_SQL = f"""
WITH {sql.STORED_BATCHES}, {sql.RESOLVED_REQUESTS},
requested AS (
    SELECT ingestion_batch_id, count(*) AS requests FROM resolved
    WHERE ingestion_batch_id IS NOT NULL GROUP BY ALL
)
SELECT ingestion_batch_id, requests, record_rows IS NOT NULL AS has_records,
    ledger_rows IS NOT NULL AS has_audit,
    if(has_records, if(has_audit, 'nothing', 'audit_only'),
        if(has_audit, 'load_only', 'load_and_audit')) AS next_action
FROM requested LEFT JOIN stored USING (ingestion_batch_id)
LEFT JOIN audited USING (ingestion_batch_id)
"""


def manifest_driven_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only feeds enabled in the stored manifest; compare input and stored counts per feed."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark).import_history(manifest=inputs.manifest)
    ingest(area, inputs.feeds, batch_id="run-001")

    input_counts = (
        wrap_in_envelope(inputs.feeds)
        .groupBy(*FEED_KEY)
        .agg(count("*").alias("feed_rows"))
    )
    stored_counts = area.records.read().groupBy(*FEED_KEY)
    stored_counts = stored_counts.agg(
        count("*").alias("stored_records"),
        F.max("schema_version").alias("schema_version"),
    )
    flag = col("enabled_flag")
    setting = (
        when(flag == 1, "enabled")
        .when(flag.isNotNull(), "disabled")
        .otherwise("unlisted")
    )
    return (
        input_counts.join(
            area.manifest.read().select(*FEED_KEY, flag), FEED_KEY, "full"
        )
        .join(stored_counts, FEED_KEY, "left")
        .select(
            *FEED_KEY,
            setting.alias("setting"),
            "feed_rows",
            "stored_records",
            "schema_version",
        )
        .fillna(0)
    )


ROWS_STORED_BY_MANIFEST_SQL = f"""
WITH {sql.FEED_ROWS},
offered AS (
    SELECT source_system, entity_type, count(*) AS n, count(source_record_id) AS with_id
    FROM feed_rows GROUP BY ALL
)
SELECT source_system, entity_type,
    CASE WHEN enabled_flag = 1 THEN 'enabled' WHEN enabled_flag IS NULL THEN 'unlisted'
        ELSE 'disabled' END AS setting,
    coalesce(n, 0) AS feed_rows, if(setting = 'enabled', coalesce(with_id, 0), 0) AS stored_records,
    if(stored_records > 0, schema_version, NULL) AS schema_version
FROM offered FULL JOIN bronze_ingestion_manifest USING (source_system, entity_type)
"""


def readmit_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with a stale manifest, update it, and reprocess the rejected rows.

    For each feed with rejected rows, returns counts by reject reason and the number re-ingested.
    """
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark).import_history(manifest=inputs.manifest)
    ingest(area, inputs.feeds, batch_id="run-001")
    sync_manifest(area.manifest, inputs.registry)
    readmit_rejects(area)
    rejects = area.rejects.read()
    reason = col("reject_reason")
    return count_rows_by_key(
        FEED_KEY,
        without_id=rejects.where(reason == NO_ID),
        not_enabled=rejects.where(reason == FEED_NOT_ENABLED),
        readmitted=area.records.read().where(col("_ingestion_batch_id") != "run-001"),
    )


READMITTED_ROWS_SQL = f"""
WITH {sql.FEED_ROWS}
SELECT source_system, entity_type, count(*) - count(source_record_id) AS without_id,
    count(source_record_id) FILTER (enabled_flag IS DISTINCT FROM 1) AS not_enabled,
    count(*) FILTER (accepted AND enabled_flag IS NULL) AS readmitted
FROM feed_rows LEFT JOIN bronze_ingestion_manifest USING (source_system, entity_type)
GROUP BY source_system, entity_type HAVING without_id + not_enabled > 0
"""

EVENTS = Entity("events", id_column="event_id", payload_schema=schemas.EVENT_PAYLOAD)


def ingest_new_entity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest portal events as a third entity type through the same job, and parse the payloads."""
    source = "portal_activity"
    area = BronzeArea.scratch(spark)
    registry_row = (
        source,
        "Portal activity",
        "https://activity.example",
        "event_log",
        1,
    )
    feed = Feed(EVENTS, Inputs(spark, data_dir).events, source_system=source)
    ingest(
        area,
        [feed],
        create_literal_df(spark, [registry_row], schemas.REGISTRY),
        batch_id="run-001",
    )
    event = from_json("raw_payload_json", EVENTS.payload_schema)
    return (
        area.records.read()
        .withColumn("event", event)
        .select(
            *RECORD_KEY,
            "schema_version",
            "_ingestion_batch_id",
            "raw_payload_json",
            *[f"event.{name}" for name in ("ts", "user_id", "event_type", "props")],
        )
    )
