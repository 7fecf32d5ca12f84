"""Bulk ingestion of many batches, with the same result as loading them sequentially.

The idempotency check is a join and each step is a single write, so the number of Spark jobs doesn't
depend on the number of batches or requests.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from bronzeyard.core.scratch import held_briefly, materialize
from bronzeyard.core.skew import look_up
from bronzeyard.entities import Feed
from bronzeyard.functions.times import time_literal, utc_now
from bronzeyard.operators.audit import audit_rows, run_status
from bronzeyard.operators.envelope import is_accepted, build_arrivals, with_lineage
from bronzeyard.operators.ingest import (
    Step,
    StepListener,
    clear_raw_files_and_rejects,
    ignore_step,
    land,
    manifest_for_run,
)
from bronzeyard.operators.parameters import (
    DEFAULT_ENVIRONMENT,
    resolve_environment,
    resolve_requests,
)
from bronzeyard.sources.area import BronzeArea

INVALID = "Invalid"


def with_load_state(
    batches: DataFrame, records: DataFrame, audit: DataFrame
) -> DataFrame:
    """Add ``has_records`` and ``has_audit`` to a table with one row per ``ingestion_batch_id``."""
    loaded = records.select(
        col("_ingestion_batch_id").alias("ingestion_batch_id")
    ).distinct()
    audited = audit.select("ingestion_batch_id").distinct()
    return (
        batches.join(
            loaded.withColumn("has_records", lit(True)), "ingestion_batch_id", "left"
        )
        .join(audited.withColumn("has_audit", lit(True)), "ingestion_batch_id", "left")
        .fillna(False, ["has_records", "has_audit"])
    )


def get_load_status(
    requests: DataFrame, records: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return the load state and next action for each requested batch, without writing anything."""
    requested_batches = (
        resolve_requests(requests)
        .where(col("given_batch_id").isNotNull())
        .groupBy(col("given_batch_id").alias("ingestion_batch_id"))
        .agg(count("*").alias("requests"))
    )
    has_records = col("has_records")
    has_audit = col("has_audit")
    next_action = (
        when(has_records & has_audit, "nothing")
        .when(has_records, "audit_only")
        .when(has_audit, "load_only")
        .otherwise("load_and_audit")
    )
    return with_load_state(requested_batches, records, audit).withColumn(
        "next_action", next_action
    )


def ingest_backlog(
    area: BronzeArea,
    feeds: Sequence[Feed],
    registry: DataFrame | None = None,
    *,
    environment: str | None = None,
    batches: DataFrame | None = None,
    on_step: StepListener = ignore_step,
) -> DataFrame:
    """Load every feed row under its own ``batch_id``, skipping batches that are already loaded.

    If ``batches`` is given, only those batches run. It needs one row per ``ingestion_batch_id``,
    with ``source_environment`` and optionally ``is_synthetic``. Returns each batch's prior load
    state, run status and record count.
    """
    started_at = utc_now()
    with area.exclusive():
        manifest = manifest_for_run(area, feeds, registry, started_at)
        on_step(Step.MANIFEST)

        incoming = build_arrivals(feeds, manifest)
        runs = _plan_runs(area, incoming, batches, resolve_environment(environment))

        pending_batches = runs.where(~col("had_records")).select(
            col("ingestion_batch_id").alias("batch_id"),
            "source_environment",
            "is_synthetic",
        )
        clear_raw_files_and_rejects(area, pending_batches.select("batch_id"))
        pending_rows = look_up(incoming, pending_batches, ["batch_id"], "inner")
        ingested_at = time_literal(started_at)
        pending_rows = with_lineage(
            pending_rows, ingested_at, col("source_environment"), col("is_synthetic")
        )
        land(area, pending_rows, manifest, on_step)

        area.audit.append(
            audit_rows(
                runs.where(~col("had_audit")),
                started_at_utc=ingested_at,
                completed_at_utc=time_literal(utc_now()),
                manifest_row_count=manifest.count(),
            )
        )
        on_step(Step.AUDIT)
    return runs.drop("is_synthetic")


def _plan_runs(
    area: BronzeArea, incoming: DataFrame, batches: DataFrame | None, environment: str
) -> DataFrame:
    batch_counts = incoming.groupBy(col("batch_id").alias("ingestion_batch_id")).agg(
        count_if(is_accepted()).alias("raw_record_count")
    )
    if batches is None:
        batches = batch_counts.withColumn("source_environment", lit(environment))
    else:
        batches = batches.join(batch_counts, "ingestion_batch_id", "left").fillna(
            0, "raw_record_count"
        )
    if "is_synthetic" not in batches.columns:
        is_synthetic = col("source_environment") == DEFAULT_ENVIRONMENT
        batches = batches.withColumn("is_synthetic", is_synthetic)
    with held_briefly(batches) as batches:
        existing_records = area.records_of(batches.select("ingestion_batch_id"))
        return materialize(
            with_load_state(batches, existing_records, area.audit.read()).select(
                "ingestion_batch_id",
                "source_environment",
                "is_synthetic",
                col("has_records").alias("had_records"),
                col("has_audit").alias("had_audit"),
                run_status(col("has_records")).alias("status"),
                "raw_record_count",
            )
        )


def serve_requests(
    area: BronzeArea,
    requests: DataFrame,
    feeds: Sequence[Feed],
    registry: DataFrame | None = None,
) -> DataFrame:
    """Process queued run requests and return each one's outcome as if they had run sequentially.

    Only the earliest valid request for a batch can write anything. Later requests see the batch as
    already loaded, unless it is empty.
    """
    resolved = resolve_requests(requests)
    first_requests = materialize(
        resolved.where("is_valid")
        .groupBy("ingestion_batch_id")
        .agg(
            F.min(struct("requested_at_utc", "request_id", "source_environment")).alias(
                "first"
            )
        )
    )
    batches = first_requests.select("ingestion_batch_id", "first.source_environment")
    runs = ingest_backlog(area, feeds, registry, batches=batches)
    batch_results = runs.drop("source_environment").join(
        first_requests, "ingestion_batch_id"
    )

    is_first = col("request_id").eqNullSafe(col("first.request_id"))
    already_loaded = col("had_records") | (~is_first & (col("raw_record_count") > 0))
    appended_count = when(
        is_first & ~col("had_records"), col("raw_record_count")
    ).otherwise(0)
    status = when(col("is_valid"), run_status(already_loaded)).otherwise(INVALID)
    return look_up(resolved, batch_results, ["ingestion_batch_id"]).select(
        "request_id",
        col("given_batch_id").alias("ingestion_batch_id"),
        status.alias("status"),
        appended_count.alias("records_appended"),
        (is_first & ~col("had_audit")).alias("audit_written"),
    )
