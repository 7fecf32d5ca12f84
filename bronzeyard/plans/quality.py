"""Data quality checks for incoming feeds and stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from bronzeyard.core.frames import union_all
from bronzeyard.entities import BUYERS, OPPORTUNITIES
from bronzeyard.operators import feed_quality, payload_schemas, record_quality
from bronzeyard.plans import sql_fragments as sql
from bronzeyard.sources.inputs import Inputs
from bronzeyard.sources.tables import Workspace


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in Bronze tables and required payload fields; storage doesn't reject them."""
    inputs = Inputs(spark, data_dir)
    specs = inputs.field_specs
    select_required = record_quality.required_part
    return record_quality.null_report(
        {
            "bronze_raw_records": inputs.records,
            "bronze_ingestion_runs": inputs.audit,
            "bronze_ingestion_manifest": inputs.manifest,
            "buyer_feed": select_required(inputs.buyers, specs, BUYERS),
            "opportunity_feed": select_required(
                inputs.opportunities, specs, OPPORTUNITIES
            ),
        }
    )


_NULLS_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count,
        (SELECT count(*) FROM {table}) - filled AS null_count
    FROM (SELECT count(COLUMNS(*)) FROM {table}) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))"""
    for table in (
        "bronze_raw_records",
        "bronze_ingestion_runs",
        "bronze_ingestion_manifest",
        "buyer_feed",
        "opportunity_feed",
    )
)
NULL_REPORT_SQL = f"""
SELECT *, null_count = 0 AS passed FROM ({_NULLS_PER_COLUMN})
WHERE table_name LIKE 'bronze%' OR EXISTS (
    SELECT 1 FROM payload_field_specs
    WHERE is_required AND schema_version = '1.0' AND field_name = column_name
        AND entity_type = if(table_name = 'buyer_feed', 'buyers', 'opportunities')
)
"""


def repeated_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within a batch, classified as repeats, double loads or conflicts."""
    return record_quality.find_duplicate_keys(Inputs(spark, data_dir).records)


DUPLICATE_KEYS_SQL = """
SELECT _ingestion_batch_id, entity_type, source_system, source_record_id, count(*) AS copies,
    count(DISTINCT raw_payload_json) AS distinct_payloads,
    count(DISTINCT _ingested_at_utc) AS distinct_load_times,
    CASE WHEN distinct_payloads > 1 THEN 'conflict' WHEN distinct_load_times > 1 THEN 'double_load'
        ELSE 'repeat' END AS cause
FROM bronze_raw_records GROUP BY 1, 2, 3, 4 HAVING copies > 1
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload drift from the declared schema version, and when it was first seen."""
    inputs = Inputs(spark, data_dir)
    return payload_schemas.schema_drift(inputs.records, inputs.field_specs)


SCHEMA_DRIFT_SQL = f"""
WITH {sql.PARSED_RECORDS},
checked AS (
    SELECT source_system, entity_type, schema_version, _ingested_at_utc, doc,
        (entity_type, schema_version) IN
            (SELECT (entity_type, schema_version) FROM payload_field_specs) AS is_known
    FROM parsed
),
sent AS (
    SELECT checked.*, f.key AS field_name, {sql.json_type_name("f.value")} AS kind
    FROM checked, json_each(doc) f WHERE is_known
),
issues AS (
    SELECT *, '' AS field_name, if(doc IS NULL, 'malformed', 'unknown_version') AS issue
    FROM checked WHERE doc IS NULL OR NOT is_known
    UNION ALL BY NAME
    SELECT sent.*, if(s.json_type IS NULL, 'undeclared', 'wrong_type') AS issue
    FROM sent LEFT JOIN payload_field_specs s USING (entity_type, schema_version, field_name)
    WHERE s.json_type IS NULL OR s.json_type <> kind
    UNION ALL BY NAME
    SELECT checked.*, field_name, 'missing' AS issue
    FROM checked JOIN payload_field_specs USING (entity_type, schema_version)
    WHERE is_required AND doc IS NOT NULL AND coalesce(json_type(doc, field_name), 'NULL') = 'NULL'
)
SELECT source_system, entity_type, schema_version, field_name, issue, count(*) AS record_count,
    min(_ingested_at_utc) AS first_seen_utc, max(_ingested_at_utc) AS last_seen_utc
FROM issues GROUP BY ALL
"""


def propose_field_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field specs for undeclared schema versions found in stored records."""
    inputs = Inputs(spark, data_dir)
    return payload_schemas.specs_for_undeclared_versions(
        inputs.records, inputs.field_specs
    )


PROPOSED_SPECS_SQL = f"""
WITH {sql.PARSED_RECORDS},
undeclared AS (
    SELECT entity_type, schema_version, doc,
        count(*) OVER (PARTITION BY entity_type, schema_version) AS payloads
    FROM parsed ANTI JOIN payload_field_specs USING (entity_type, schema_version)
    WHERE doc IS NOT NULL
),
sent AS (
    SELECT undeclared.*, f.key AS field_name, {sql.json_type_name("f.value")} AS kind
    FROM undeclared, json_each(doc) f
)
SELECT entity_type, schema_version, field_name,
    if(count(DISTINCT kind) = 1, min(kind), 'string') AS json_type,
    count(*) = min(payloads) AS is_required
FROM sent WHERE kind IS NOT NULL GROUP BY entity_type, schema_version, field_name
"""


def envelope_payload_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records whose envelope ID, source or synthetic flag does not match the payload."""
    return record_quality.count_envelope_mismatches(Inputs(spark, data_dir).records)


ENVELOPE_MISMATCHES_SQL = f"""
WITH {sql.PARSED_RECORDS}
SELECT source_system, entity_type, count(*) AS record_count, count(*) - count(doc) AS unreadable,
    count(doc) FILTER ({sql.string_field("source_record_id")} IS DISTINCT FROM source_record_id)
        AS id_differs,
    count(doc) FILTER ({sql.string_field("source_system")} IS DISTINCT FROM source_system)
        AS source_differs,
    count(doc) FILTER ((doc -> 'is_synthetic')::VARCHAR = 'true' AND NOT _is_synthetic)
        AS test_records_in_real_runs
FROM parsed GROUP BY source_system, entity_type
"""


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every incoming text field per source to help detect upstream changes."""
    return union_all(
        map(feed_quality.profile_text_fields, Inputs(spark, data_dir).feeds)
    )


FIELD_PROFILE_SQL = """
WITH cells AS (
    SELECT 'buyers' AS entity_type, source, field_name, cell
    FROM (SELECT source_system AS source, * FROM buyer_feed)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (
        source, delivery_id, batch_id, extracted_at_utc, received_at_utc, is_synthetic))))
    UNION ALL
    SELECT 'opportunities', source, field_name, cell
    FROM (SELECT source_system AS source, * EXCLUDE (estimated_value) FROM opportunity_feed)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (
        source, delivery_id, batch_id, extracted_at_utc, received_at_utc, is_synthetic))))
)
SELECT entity_type, source AS source_system, field_name, count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (replace(cell, ' ', '') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length
FROM cells GROUP BY ALL
"""


def opportunity_feed_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming opportunities, quarantine invalid rows and list each row's failed rules."""
    inputs = Inputs(spark, data_dir)
    valid_df, quarantined_df = feed_quality.split_opportunities(
        inputs.opportunities, inputs.registry, Workspace.scratch(spark)
    )
    failed_rules = coalesce("failed_rules", lit(""))
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "delivery_id",
        failed_rules.alias("failed_rules"),
        (failed_rules == "").alias("is_valid"),
    )


FAILED_RULES_SQL = f"""
WITH dated AS (
    SELECT *, {sql.iso_date("published_date")} AS opens, {sql.iso_date("closing_date")} AS closes,
        source_system IN (SELECT source_system FROM source_registry) AS is_registered
    FROM opportunity_feed
)
SELECT DISTINCT delivery_id, concat_ws(',',
    if(coalesce(source_record_id, '') = '', 'no_id', NULL),
    if(opportunity_id IS DISTINCT FROM source_record_id, 'id_mismatch', NULL),
    if(is_registered, NULL, 'unknown_source'),
    if(coalesce(buyer_id, '') = '', 'no_buyer', NULL),
    if(opens IS NULL OR closes IS NULL, 'bad_date', NULL),
    if(closes <= opens, 'closes_too_early', NULL),
    if(NOT (isfinite(estimated_value) AND estimated_value > 0), 'bad_value', NULL)
) AS failed_rules, failed_rules = '' AS is_valid
FROM dated
"""


def orphan_buyer_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or late-arriving buyers referenced by stored opportunities."""
    return record_quality.find_orphaned_buyers(Inputs(spark, data_dir).records)


ORPHANED_BUYERS_SQL = f"""
WITH {sql.PARSED_RECORDS},
mentions AS (
    SELECT source_system, {sql.string_field("buyer_id")} AS buyer_id, _ingested_at_utc AS named_at
    FROM parsed WHERE entity_type = 'opportunities'
),
buyers AS (
    SELECT source_system, source_record_id AS buyer_id, min(_ingested_at_utc) AS known_at
    FROM bronze_raw_records WHERE entity_type = 'buyers' GROUP BY ALL
)
SELECT source_system, buyer_id, count(*) AS all_references,
    count(*) FILTER (known_at IS NULL OR known_at > named_at) AS unresolved_references,
    min(named_at) AS first_reference_utc, known_at AS buyer_first_seen_utc,
    if(known_at IS NULL, 'never', 'late') AS state
FROM mentions LEFT JOIN buyers USING (source_system, buyer_id) WHERE buyer_id IS NOT NULL
GROUP BY source_system, buyer_id, known_at HAVING unresolved_references > 0
"""


def record_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in record ID sequences, which may indicate data loss."""
    return record_quality.find_sequence_gaps(Inputs(spark, data_dir).records)


SEQUENCE_GAPS_SQL = """
WITH numbers AS (
    SELECT DISTINCT source_system, entity_type,
        try_cast(regexp_extract(source_record_id, '-([0-9]{1,18})$', 1) AS BIGINT) AS n
    FROM bronze_raw_records
)
SELECT source_system, entity_type,
    lag(n) OVER (PARTITION BY source_system, entity_type ORDER BY n) + 1 AS first_missing,
    n - 1 AS last_missing, n - first_missing AS missing_count
FROM numbers WHERE n IS NOT NULL QUALIFY missing_count > 0
"""
