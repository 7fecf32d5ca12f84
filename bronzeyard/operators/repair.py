"""Repair a Bronze area after concurrent or failed runs.

Every job takes an exclusive lock on the area, rewrites only the affected batches, and is safe to
rerun after an interruption at any point.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    map_from_arrays,
    map_keys,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
)

from bronzeyard import schemas
from bronzeyard.core.scratch import held_briefly, materialize, workspace
from bronzeyard.core.skew import look_up
from bronzeyard.functions.json_values import parse_all_fields
from bronzeyard.operators.audit import audit_rows
from bronzeyard.operators.envelope import with_base_schema_version, with_lineage
from bronzeyard.operators.raw_lines import OK, parse_lines, get_invalid_lines
from bronzeyard.operators.reconciliation import count_rows_per_load
from bronzeyard.schemas import VERSION_KEY
from bronzeyard.sources.area import BronzeArea


def remove_duplicate_loads(area: BronzeArea) -> DataFrame:
    """Keep only the largest load of each batch, breaking ties by earliest ingestion time.

    Returns every batch's ``loads_before`` and ``rows_before``.
    """
    load_key = ["_ingestion_batch_id", "_ingested_at_utc"]
    largest_load_ts = min_by(
        "_ingested_at_utc", struct(-col("load_rows"), "_ingested_at_utc")
    )
    with area.exclusive():
        loads = materialize(count_rows_per_load(area.records.read()))
        batches = loads.groupBy("_ingestion_batch_id").agg(
            count("*").alias("loads_before"),
            F.sum("load_rows").alias("rows_before"),
            largest_load_ts.alias("_ingested_at_utc"),
        )
        with held_briefly(
            loads.join(batches, load_key, "anti").select(*load_key)
        ) as duplicates:
            area.records.delete(duplicates)
    return batches.drop("_ingested_at_utc")


def add_missing_audit_rows(area: BronzeArea) -> DataFrame:
    """Backfill and return the audit rows a retry would write for stored but unaudited batches."""
    with area.exclusive():
        audited_ids = area.audit.read().select("ingestion_batch_id").distinct()
        unaudited_batches = (
            area.records.read()
            .groupBy(col("_ingestion_batch_id").alias("ingestion_batch_id"))
            .agg(
                F.min("_source_environment").alias("source_environment"),
                F.min("_ingested_at_utc").alias("started_at_utc"),
                F.max("_ingested_at_utc").alias("completed_at_utc"),
                count("*").alias("raw_record_count"),
                bool_and("_is_synthetic").alias("is_synthetic"),
            )
            .join(audited_ids, "ingestion_batch_id", "anti")
        )
        manifest_count = area.manifest.read().agg(count("*")).scalar()
        new_audit_rows = materialize(
            audit_rows(
                unaudited_batches,
                status=schemas.SKIPPED,
                manifest_row_count=manifest_count,
            )
        )
        area.audit.append(new_audit_rows)
    return new_audit_rows


def restore_from_raw_lines(
    area: BronzeArea, lines: DataFrame, specs: DataFrame
) -> DataFrame:
    """Rebuild audited batches that have no records from their raw lines; return the new records.

    Fully archived batches don't count as missing and stay in the archive.
    Raw lines omit null fields, so the declared ones are added back and counted in ``nulls_added``.
    Invalid lines are quarantined first, because a restored batch is never reprocessed.
    """
    with area.exclusive(), workspace(area.spark) as scratch:
        first_run = F.min(
            struct("started_at_utc", "source_environment", "is_synthetic")
        )
        stored_ids = (
            area.all_records().select("_ingestion_batch_id").distinct().toDF("batch_id")
        )
        missing_batches = scratch.store(
            area.audit.read()
            .groupBy(col("ingestion_batch_id").alias("batch_id"))
            .agg(first_run.alias("run"))
            .join(stored_ids, "batch_id", "anti")
        )
        parsed = parse_lines(look_up(lines, missing_batches, ["batch_id"], "inner"))
        area.quarantined_lines.put(get_invalid_lines(parsed))

        run = col("run")
        valid = with_base_schema_version(parsed.where(col("outcome") == OK))
        enriched = with_lineage(
            valid, run.started_at_utc, run.source_environment, run.is_synthetic
        )
        restored = materialize(
            _with_full_payload(enriched, specs).select(
                *schemas.RECORDS.names, "nulls_added"
            )
        )
        area.records.append(restored.drop("nulls_added"))
    return restored


def _with_full_payload(lines: DataFrame, specs: DataFrame) -> DataFrame:
    declared_fields = specs.groupBy(*VERSION_KEY).agg(
        collect_set("field_name").alias("declared")
    )
    fields, names = col("fields"), col("names")
    all_names = array_union(map_keys(fields), coalesce("declared", array()))
    values = transform(names, lambda name: try_element_at(fields, name))
    return (
        look_up(lines, declared_fields, VERSION_KEY)
        .withColumn("fields", parse_all_fields("line_text"))
        .withColumn("names", sort_array(all_names))
        .withColumn("raw_payload_json", to_json(map_from_arrays(names, values)))
        .withColumn("nulls_added", size(names) - size(fields))
    )
