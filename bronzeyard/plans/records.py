"""Jobs that derive typed rows, current state and history from stored records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from bronzeyard.core.frames import union_all
from bronzeyard.operators import current_state, enrichment, history, payloads
from bronzeyard.operators.handoff import copy_completed_batches
from bronzeyard.plans import sql_fragments as sql
from bronzeyard.schemas import RECORDS, SOURCE_RECORD_KEY
from bronzeyard.sources.batch_tables import BatchTable
from bronzeyard.sources.inputs import Inputs
from bronzeyard.sources.tables import Workspace


def parse_opportunity_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored opportunity payloads into a typed table, quarantining malformed ones."""
    records = Inputs(spark, data_dir).records
    parsed_df, _ = payloads.parse_opportunities(records, Workspace.scratch(spark))
    return parsed_df


TYPED_OPPORTUNITIES_SQL = f"""
WITH {sql.PARSED_RECORDS}
SELECT source_system, source_record_id, schema_version, _ingestion_batch_id,
    {sql.string_field("title")} AS title, {sql.string_field("buyer_id")} AS buyer_id,
    {sql.string_field("category_raw")} AS category_raw,
    {sql.string_field("status_raw")} AS status_raw,
    {sql.string_field("currency_code")} AS currency_code,
    {sql.iso_date(sql.string_field("published_date"))} AS published_date,
    {sql.iso_date(sql.string_field("closing_date"))} AS closing_date,
    coalesce({sql.number_field("estimated_value")}, try_cast(regexp_extract(
        {sql.string_field("estimated_value")}, '^-?[0-9]+([.][0-9]+)?$') AS DOUBLE)
    ) AS estimated_value
FROM parsed WHERE entity_type = 'opportunities' AND doc IS NOT NULL
"""


def current_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per buyer, from its latest parseable record."""
    return current_state.latest_buyers(Inputs(spark, data_dir).records)


CURRENT_BUYERS_SQL = f"""
WITH {sql.PARSED_RECORDS}
SELECT source_system, source_record_id, {sql.string_field("buyer_name")} AS buyer_name,
    {sql.string_field("buyer_type")} AS buyer_type, {sql.string_field("region")} AS region,
    {sql.string_field("website")} AS website, _ingestion_batch_id AS last_batch_id,
    _ingested_at_utc AS last_seen_utc, min(_ingested_at_utc) OVER buyer AS first_seen_utc,
    count(*) OVER buyer AS deliveries
FROM parsed WHERE entity_type = 'buyers' AND doc IS NOT NULL
WINDOW buyer AS (PARTITION BY source_system, source_record_id)
QUALIFY row_number() OVER (buyer ORDER BY {sql.LATEST_FIRST}) = 1
"""


def records_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2026, 6, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of Bronze records, flagging those that changed since."""
    return history.snapshot(Inputs(spark, data_dir).records, moment)


SNAPSHOT_SQL = f"""
WITH known AS (
    SELECT entity_type, source_system, source_record_id, {sql.DELIVERY_ORDER}
    FROM bronze_raw_records WHERE _ingested_at_utc <= TIMESTAMP '2026-06-01'
    QUALIFY row_number() OVER (
        PARTITION BY entity_type, source_system, source_record_id ORDER BY {sql.LATEST_FIRST}) = 1
)
SELECT *, EXISTS (
    SELECT 1 FROM bronze_raw_records later
    WHERE later.entity_type = known.entity_type AND later.source_system = known.source_system
        AND later.source_record_id = known.source_record_id
        AND later._ingested_at_utc > TIMESTAMP '2026-06-01'
        AND later.raw_payload_json <> known.raw_payload_json
) AS changed_since
FROM known
"""


def current_opportunities_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed opportunity state from history, upsert the feed and report each row's merge action."""
    inputs = Inputs(spark, data_dir)
    initial_state = current_state.latest_opportunities(inputs.records)
    target = current_state.StateTable(
        Workspace.scratch(spark), "current_opportunities", initial_state.schema
    )
    target.upsert(initial_state)
    actions = current_state.merge_opportunities(target, inputs.opportunities)
    return (
        target.read()
        .join(actions, SOURCE_RECORD_KEY, "left")
        .fillna("untouched", "action")
    )


MERGED_OPPORTUNITIES_SQL = f"""
WITH {sql.PARSED_RECORDS}, {sql.CURRENT_OPPORTUNITIES},
target AS (
    SELECT source_system, source_record_id, _ingested_at_utc AS old_time,
        struct_pack(status_raw := {sql.string_field("status_raw")},
            closing_date := {sql.string_field("closing_date")},
            estimated_value := {sql.number_field("estimated_value")}) AS old_state
    FROM parsed WHERE entity_type = 'opportunities' AND doc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_system, source_record_id ORDER BY {sql.LATEST_FIRST}) = 1
),
merged AS (
    SELECT *, struct_pack(status_raw, closing_date, estimated_value) AS new_state,
        CASE WHEN old_time IS NULL THEN 'inserted' WHEN extracted_at_utc IS NULL THEN 'untouched'
            WHEN extracted_at_utc <= old_time THEN 'stale'
            WHEN new_state IS DISTINCT FROM old_state THEN 'updated' ELSE 'confirmed' END AS action
    FROM target FULL JOIN listings USING (source_system, source_record_id)
)
SELECT source_system, source_record_id,
    unnest(if(action IN ('untouched', 'stale'), old_state, new_state)),
    greatest(old_time, extracted_at_utc) AS as_of_utc, action
FROM merged
"""


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each record's versions with their validity intervals (SCD Type 2)."""
    versions = history.versions(Inputs(spark, data_dir).records)
    return Workspace.scratch(spark).store("record_versions", versions)


RECORD_VERSIONS_SQL = f"""
WITH counted AS (
    SELECT entity_type, source_system, source_record_id, {sql.DELIVERY_ORDER}, count(*) AS copies
    FROM bronze_raw_records GROUP BY ALL
),
marked AS (
    SELECT *, raw_payload_json IS DISTINCT FROM lag(raw_payload_json) OVER (
        PARTITION BY entity_type, source_system, source_record_id ORDER BY {sql.DELIVERY_ORDER}
    ) AS is_change
    FROM counted
),
numbered AS (
    SELECT *, sum(is_change::INT) OVER (
        PARTITION BY entity_type, source_system, source_record_id ORDER BY {sql.DELIVERY_ORDER}
    )::INT AS version_no
    FROM marked
)
SELECT entity_type, source_system, source_record_id, version_no, raw_payload_json,
    min(_ingested_at_utc) AS valid_from_utc,
    min(_ingestion_batch_id) FILTER (is_change) AS first_batch_id,
    lead(min(_ingested_at_utc)) OVER (
        PARTITION BY entity_type, source_system, source_record_id ORDER BY version_no
    ) AS valid_to_utc,
    valid_to_utc IS NULL AS is_current, sum(copies)::BIGINT AS deliveries
FROM numbered GROUP BY 1, 2, 3, 4, 5
"""


def payload_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each payload field changes between deliveries, per source."""
    return history.field_changes(Inputs(spark, data_dir).records)


def batch_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged records in each batch."""
    return history.batch_changes(Inputs(spark, data_dir).records)


BATCH_CHANGES_SQL = f"""
WITH counted AS (
    SELECT * FROM bronze_raw_records QUALIFY row_number() OVER (
        PARTITION BY entity_type, source_system, source_record_id, _ingestion_batch_id
        ORDER BY {sql.LATEST_FIRST}) = 1
),
compared AS (
    SELECT *, raw_payload_json = lag(raw_payload_json) OVER (
        PARTITION BY entity_type, source_system, source_record_id ORDER BY {sql.DELIVERY_ORDER}
    ) AS is_same
    FROM counted
)
SELECT _ingestion_batch_id AS ingestion_batch_id, entity_type,
    count(*) FILTER (is_same IS NULL) AS new_records,
    count(*) FILTER (NOT is_same) AS changed_records, count(*) FILTER (is_same) AS unchanged_records
FROM compared GROUP BY ALL
"""


def opportunity_buyer_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming opportunity with its current buyer and source attributes."""
    inputs = Inputs(spark, data_dir)
    return enrichment.with_current_buyer(
        inputs.opportunities, inputs.buyers, inputs.registry
    )


OPPORTUNITIES_WITH_CURRENT_BUYER_SQL = """
WITH buyers AS (
    SELECT * FROM buyer_feed QUALIFY row_number() OVER (
        PARTITION BY source_system, buyer_id ORDER BY extracted_at_utc DESC, delivery_id DESC) = 1
)
SELECT DISTINCT o.delivery_id, source_system, buyer_id, b.delivery_id IS NOT NULL AS buyer_found,
    b.buyer_name, b.buyer_type, b.region AS buyer_region,
    coalesce(b.buyer_name <> o.buyer_name, false) AS name_differs, source_display_name,
    source_base_url || '/buyers/' || buyer_id AS buyer_url
FROM opportunity_feed o LEFT JOIN buyers b USING (source_system, buyer_id)
LEFT JOIN source_registry USING (source_system)
"""


def opportunity_buyer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored opportunity to its buyer as of ingestion time, ignoring later versions."""
    return enrichment.with_buyer_as_of(Inputs(spark, data_dir).records)


OPPORTUNITIES_WITH_BUYER_AS_OF_SQL = f"""
WITH {sql.PARSED_RECORDS},
buyers AS (
    SELECT source_system, source_record_id AS buyer_id, _ingested_at_utc AS buyer_as_of_utc,
        {sql.string_field("buyer_name")} AS buyer_name,
        {sql.string_field("buyer_type")} AS buyer_type
    FROM parsed WHERE entity_type = 'buyers' AND doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, source_record_id, _ingested_at_utc
        ORDER BY {sql.LATEST_FIRST}) = 1
),
opportunities AS (
    SELECT source_system, source_record_id, _ingestion_batch_id, _ingested_at_utc,
        {sql.string_field("buyer_id")} AS buyer_id
    FROM parsed WHERE entity_type = 'opportunities' AND doc IS NOT NULL
)
SELECT o.*, buyer_name, buyer_type, buyer_as_of_utc
FROM opportunities o ASOF LEFT JOIN buyers b ON o.source_system = b.source_system
    AND o.buyer_id = b.buyer_id AND o._ingested_at_utc >= b.buyer_as_of_utc
"""


def handoff_finished_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy completed batches to a new table in three pulls and report each batch's outcome.

    The first pull is cut off just before the longest run completes, so it must skip that run.
    """
    inputs = Inputs(spark, data_dir)
    batch_col = "_ingestion_batch_id"
    records, audit = inputs.records, inputs.audit
    target = BatchTable(
        Workspace.scratch(spark), "handed_off_records", RECORDS, batch_col
    )
    end_ts = col("completed_at_utc")
    cutoff = audit.agg(
        min_by(end_ts, struct(col("started_at_utc") - end_ts, end_ts))
    ).scalar()
    pre_cutoff = records.where(col("_ingested_at_utc") < cutoff), inputs.audit.where(
        end_ts < cutoff
    )
    copied_batches = union_all(
        copy_completed_batches(target, *snapshot).withColumn(
            "pull_number", lit(pull_number)
        )
        for pull_number, snapshot in enumerate(
            [pre_cutoff, (records, audit), (records, audit)], start=1
        )
    )

    payload_bytes = F.sum(octet_length("raw_payload_json")).alias("target_bytes")
    target_stats = (
        target.read()
        .groupBy(batch_col)
        .agg(count("*").alias("target_records"), payload_bytes)
    )
    audit_counts = audit.groupBy(col("ingestion_batch_id").alias(batch_col)).count()
    outcome = when(isnotnull("pull_number"), "taken").when(isnull("count"), "no_audit")
    return (
        records.select(batch_col)
        .distinct()
        .join(copied_batches, batch_col, "left")
        .join(audit_counts, batch_col, "left")
        .join(target_stats, batch_col, "left")
        .select(
            col(batch_col).alias("ingestion_batch_id"),
            "pull_number",
            outcome.otherwise("count_differs").alias("outcome"),
            *[
                zeroifnull(name).alias(name)
                for name in ("target_records", "target_bytes")
            ],
        )
    )


HANDED_OFF_BATCHES_SQL = """
WITH moments AS (
    SELECT 1 AS pull_number, (
        SELECT completed_at_utc FROM bronze_ingestion_runs
        ORDER BY started_at_utc - completed_at_utc, completed_at_utc LIMIT 1
    ) AS moment
    UNION ALL SELECT 2, 'infinity'::TIMESTAMP
), seen AS (
    SELECT _ingestion_batch_id AS ingestion_batch_id, pull_number, count(*) AS n,
        sum(strlen(raw_payload_json))::BIGINT AS bytes
    FROM bronze_raw_records JOIN moments ON _ingested_at_utc < moment GROUP BY ALL
), claimed AS (
    SELECT ingestion_batch_id, pull_number, max(raw_record_count) AS n
    FROM bronze_ingestion_runs JOIN moments ON completed_at_utc < moment GROUP BY ALL
), taken AS (
    SELECT * FROM seen JOIN claimed USING (ingestion_batch_id, pull_number, n)
    QUALIFY pull_number = min(pull_number) OVER (PARTITION BY ingestion_batch_id)
)
SELECT ingestion_batch_id, pull_number,
    CASE WHEN pull_number IS NOT NULL THEN 'taken'
        WHEN ingestion_batch_id IN (SELECT ingestion_batch_id FROM claimed) THEN 'count_differs'
        ELSE 'no_audit' END AS outcome,
    coalesce(n, 0) AS target_records, coalesce(bytes, 0) AS target_bytes
FROM (SELECT DISTINCT ingestion_batch_id FROM seen) LEFT JOIN taken USING (ingestion_batch_id)
"""
