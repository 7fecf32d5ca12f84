"""Idempotent ingestion of a single batch into a Bronze area.

Idempotency depends on the write order. Raw files and rejects are written first and are overwritten
on retry. Records are committed next, atomically; from then on the batch counts as loaded. The audit
row is written last, and a retry adds it if it is missing.
"""

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bronzeyard import schemas
from bronzeyard.core.frames import load_into_memory, create_literal_df, run_concurrently
from bronzeyard.entities import Feed
from bronzeyard.functions.times import time_literal, utc_now
from bronzeyard.operators.envelope import (
    accepted_records,
    is_accepted,
    may_be_rejected,
    rejected_rows,
    build_arrivals,
    with_lineage,
)
from bronzeyard.operators.manifest import build_manifest
from bronzeyard.operators.parameters import RunContext
from bronzeyard.sources.area import BronzeArea
from bronzeyard.sources.raw_files import PARTITIONED_LAYOUT


class Step(Enum):
    """The durable steps of a run, in order."""

    MANIFEST = "manifest"
    RAW_FILES = "raw files"
    RECORDS = "records"
    AUDIT = "audit row"


StepListener = Callable[[Step], None]


def ignore_step(step: Step) -> None:
    """Default no-op step listener."""


@dataclass(frozen=True)
class RunSummary:
    """The result of a run, in the audit table schema. Only a batch's first run is stored."""

    ingestion_batch_id: str
    source_environment: str
    started_at_utc: datetime
    completed_at_utc: datetime
    manifest_row_count: int
    raw_record_count: int
    status: str
    is_synthetic: bool


def ingest(
    area: BronzeArea,
    feeds: Sequence[Feed],
    registry: DataFrame | None = None,
    *,
    batch_id: str | None = None,
    environment: str | None = None,
    is_synthetic: bool | None = None,
    on_step: StepListener = ignore_step,
) -> RunSummary:
    """Load all feed rows as one batch, unless that batch is already loaded.

    If a registry is given, the manifest rows for the feeds' entity types are rebuilt for all its
    sources. Otherwise the stored manifest is used unchanged. Runs of the same batch are serialized
    by a lock; different batches can load concurrently. ``on_step`` is called after each step is
    committed.
    """
    run = RunContext.start(batch_id, environment, is_synthetic)
    with area.exclusive(run.batch_id):
        manifest, already_loaded, already_audited, has_prior_output = run_concurrently(
            area.spark,
            lambda: manifest_for_run(area, feeds, registry, run.started_at),
            lambda: area.has_records(run.batch_id),
            lambda: area.has_audit_row(run.batch_id),
            lambda: area.has_raw_files_or_rejects(run.batch_id),
        )
        on_step(Step.MANIFEST)

        arrivals = build_arrivals(feeds, manifest, run.batch_id)
        if already_loaded:
            accepted_count = arrivals.where(is_accepted()).count()
        else:
            if has_prior_output:
                clear_raw_files_and_rejects(
                    area, area.spark.range(1).select(lit(run.batch_id))
                )
            started_at = time_literal(run.started_at)
            arrivals_with_lineage = with_lineage(
                arrivals, started_at, run.environment, run.is_synthetic
            )
            accepted_count = land(
                area, arrivals_with_lineage, manifest, on_step, is_one_batch=True
            )

        summary = RunSummary(
            ingestion_batch_id=run.batch_id,
            source_environment=run.environment,
            started_at_utc=run.started_at,
            completed_at_utc=utc_now(),
            manifest_row_count=len(manifest.collect()),
            raw_record_count=accepted_count,
            status=schemas.SKIPPED if already_loaded else schemas.SUCCEEDED,
            is_synthetic=run.is_synthetic,
        )
        if not already_audited:
            audit_entry = create_literal_df(
                area.spark, [astuple(summary)], schemas.AUDIT
            )
            area.audit.put(audit_entry, is_one_batch=True)
            on_step(Step.AUDIT)
    return summary


def manifest_for_run(
    area: BronzeArea,
    feeds: Sequence[Feed],
    registry: DataFrame | None,
    started_at: datetime,
) -> DataFrame:
    """Return the run's manifest as an in-memory snapshot, isolated from concurrent runs."""
    if registry is None:
        manifest = area.manifest.snapshot()
        if manifest.isEmpty():
            raise ValueError(
                "the area has no manifest rows; pass a registry to build them from"
            )
        return manifest
    entities = [feed.entity for feed in feeds]
    manifest = load_into_memory(
        build_manifest(registry, entities, started_at, PARTITIONED_LAYOUT)
    )
    is_run_entity = col("entity_type").isin([entity.name for entity in entities])
    area.manifest.overwrite(manifest.coalesce(1), keeping=~is_run_entity)
    return manifest


def land(
    area: BronzeArea,
    arrivals: DataFrame,
    manifest: DataFrame,
    on_step: StepListener = ignore_step,
    is_one_batch: bool = False,
) -> int:
    """Write raw files and rejects, then records, and return the record count.

    The arrivals must have lineage columns and belong to batches that aren't loaded yet.
    """
    write_raw_files_and_rejects(area, arrivals, manifest)
    on_step(Step.RAW_FILES)
    record_count = area.records.put(accepted_records(arrivals), is_one_batch)
    on_step(Step.RECORDS)
    return record_count


def clear_raw_files_and_rejects(area: BronzeArea, batch_ids: DataFrame) -> None:
    """Clear the batches' raw files and rejects from earlier runs and streams, for all sources."""
    area.raw_files.empty_batches(
        batch_id for (batch_id,) in batch_ids.toLocalIterator()
    )
    area.rejects.delete(batch_ids.toDF("_ingestion_batch_id"))


def write_raw_files_and_rejects(
    area: BronzeArea, arrivals: DataFrame, manifest: DataFrame
) -> None:
    """Write accepted arrivals to the manifest's raw paths and the rest to the rejects table."""
    run_concurrently(
        area.spark,
        lambda: area.raw_files.land(arrivals.where(is_accepted()), manifest),
        lambda: area.rejects.put(
            rejected_rows(arrivals.where(may_be_rejected(manifest)))
        ),
    )
