"""Maintenance jobs that modify stored history: reload, rollback, archival and compaction.

Every job locks the whole area, leaves the files of unaffected batches untouched, and reaches the
same final state if it is rerun after an interruption.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, least

from bronzeyard import schemas
from bronzeyard.core.scratch import held_briefly, materialize, workspace
from bronzeyard.core.skew import look_up
from bronzeyard.entities import Feed
from bronzeyard.functions.times import interval, time_literal, utc_now
from bronzeyard.operators.audit import audit_rows
from bronzeyard.operators.counting import count_rows_by_key
from bronzeyard.operators.envelope import (
    accepted_records,
    is_accepted,
    build_arrivals,
    with_lineage,
)
from bronzeyard.operators.ingest import (
    clear_raw_files_and_rejects,
    manifest_for_run,
    write_raw_files_and_rejects,
)
from bronzeyard.operators.parameters import RunContext
from bronzeyard.operators.readmission import readmission_batch_id
from bronzeyard.schemas import RECORD_KEY
from bronzeyard.sources.area import BronzeArea
from bronzeyard.sources.batch_tables import BatchTable
from bronzeyard.sources.marking import POSITION_COLUMNS, has_position

_BATCH_ID_COLUMN = "_ingestion_batch_id"
_DELIVERY_KEY = [*RECORD_KEY, _BATCH_ID_COLUMN, "_ingested_at_utc"]


def preview_reload(
    feeds: Sequence[Feed], manifest: DataFrame, records: DataFrame
) -> DataFrame:
    """Count the record keys that are fetched, stored or both, for each redelivered batch.

    Ingestion skips batches that are already loaded, so it never loads the ``only_fetched`` keys. A
    reload would load them, but would drop the ``only_stored`` keys. This is a dry run: nothing is
    written and no payloads are read.
    """
    fetched = (
        build_arrivals(feeds, manifest)
        .where(is_accepted())
        .withColumnRenamed("batch_id", _BATCH_ID_COLUMN)
    )
    batch_counts = count_rows_by_key(
        [_BATCH_ID_COLUMN], fetched=fetched, stored=records
    )
    is_in_both = least("fetched", "stored") > 0
    redelivered_ids = materialize(
        batch_counts.where(is_in_both).select(_BATCH_ID_COLUMN)
    )
    key_counts = count_rows_by_key(
        [_BATCH_ID_COLUMN, *RECORD_KEY],
        fetched=look_up(fetched, redelivered_ids, [_BATCH_ID_COLUMN], "semi"),
        stored=look_up(records, redelivered_ids, [_BATCH_ID_COLUMN], "semi"),
    )
    return key_counts.groupBy(col(_BATCH_ID_COLUMN).alias("ingestion_batch_id")).agg(
        count_if(is_in_both).alias("in_both"),
        count_if(col("stored") == 0).alias("only_fetched"),
        count_if(col("fetched") == 0).alias("only_stored"),
    )


def reload_stored_batches(
    area: BronzeArea,
    feeds: Sequence[Feed],
    registry: DataFrame | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Replace all stored data for each batch that the feeds redeliver.

    This covers raw files from batch and streaming writes, rejects and rows readmitted from them,
    active and archived records, and audit rows.

    Returns the reloaded batches with their new ``raw_record_count``.
    """
    run = RunContext.start(environment=environment)
    started_at = time_literal(run.started_at)
    with area.exclusive(), workspace(area.spark) as scratch:
        manifest = manifest_for_run(area, feeds, registry, run.started_at)
        arrivals = build_arrivals(feeds, manifest)
        accepted_by_batch = arrivals.where(is_accepted()).groupBy("batch_id")
        fetched_counts = scratch.store(
            accepted_by_batch.agg(count("*").alias("raw_record_count"))
        )
        stored_ids = (
            area.records_of(fetched_counts.select("batch_id"))
            .select(_BATCH_ID_COLUMN)
            .distinct()
        )
        reloaded = materialize(
            fetched_counts.join(stored_ids.toDF("batch_id"), "batch_id")
        )
        batch_ids = reloaded.select("batch_id").toDF(_BATCH_ID_COLUMN)

        _remove_readmitted(area, batch_ids)
        arrivals_to_reload = look_up(arrivals, reloaded, ["batch_id"], "semi")
        arrivals_to_reload = with_lineage(
            arrivals_to_reload, started_at, run.environment, run.is_synthetic
        )
        clear_raw_files_and_rejects(area, batch_ids)
        write_raw_files_and_rejects(area, arrivals_to_reload, manifest)
        area.records.delete(batch_ids, accepted_records(arrivals_to_reload))
        area.archive.delete(batch_ids)

        reloaded = reloaded.withColumnRenamed("batch_id", "ingestion_batch_id")
        audit_entries = audit_rows(
            reloaded,
            source_environment=run.environment,
            started_at_utc=started_at,
            completed_at_utc=time_literal(utc_now()),
            manifest_row_count=manifest.count(),
            status=schemas.SUCCEEDED,
            is_synthetic=run.is_synthetic,
        )
        area.audit.replace_batches(audit_entries)
    return reloaded


def _remove_readmitted(area: BronzeArea, batch_ids: DataFrame) -> None:
    """Delete rows readmitted from the batches' rejects, since a reload revalidates every row."""
    if area.rejects.exists():
        derived_ids = (
            area.rejects.read_batches(batch_ids)
            .select(readmission_batch_id())
            .distinct()
        )
        with held_briefly(derived_ids.toDF(_BATCH_ID_COLUMN)) as readmission_ids:
            clear_raw_files_and_rejects(area, readmission_ids)
            area.records.delete(readmission_ids)
            area.archive.delete(readmission_ids)
            area.audit.delete(readmission_ids.toDF("ingestion_batch_id"))


def roll_back(area: BronzeArea, environment: str) -> DataFrame:
    """Delete all of an environment's batches so that their ids can be loaded again.

    A batch matches if either its records or its audit rows have that environment. It is deleted
    from a matching table last, so a retry can still identify it. Its rejects and archived rows are
    also deleted, and deliveries that only it had superseded are restored from the archive. Raw
    files are kept.

    Returns every batch with a ``rolled_back`` flag and its row counts before the rollback.
    """
    with area.exclusive():
        records_by_batch = area.records.read().groupBy(_BATCH_ID_COLUMN)
        audit_by_batch = area.audit.read().groupBy(
            col("ingestion_batch_id").alias(_BATCH_ID_COLUMN)
        )
        record_stats = records_by_batch.agg(
            count("*").alias("records_before"),
            bool_or(col("_source_environment") == environment).alias(
                "named_by_records"
            ),
        )
        audit_stats = audit_by_batch.agg(
            count("*").alias("audit_rows_before"),
            bool_or(col("source_environment") == environment).alias("named_by_audit"),
        )
        batches = materialize(
            record_stats.join(audit_stats, _BATCH_ID_COLUMN, "full")
            .fillna(0)
            .fillna(False)
            .withColumn("ingestion_batch_id", col(_BATCH_ID_COLUMN))
            .withColumn("rolled_back", col("named_by_records") | col("named_by_audit"))
        )
        batches_to_delete = batches.where("rolled_back")
        area.audit.delete(
            batches_to_delete.where("NOT named_by_audit").select("ingestion_batch_id")
        )
        for table in (area.rejects, area.archive, area.records):
            table.delete(batches_to_delete.select(_BATCH_ID_COLUMN))
        area.audit.delete(
            batches_to_delete.where("named_by_audit").select("ingestion_batch_id")
        )
        if area.archive.exists():
            _move_deliveries(_find_archived_latest(area), area.archive, area.records)
    count_columns = ["records_before", "audit_rows_before"]
    return batches.select("ingestion_batch_id", "rolled_back", *count_columns)


def _find_archived_latest(area: BronzeArea) -> DataFrame:
    time_column = "_ingested_at_utc"
    latest = (
        area.all_records()
        .groupBy(*RECORD_KEY)
        .agg(F.max(time_column).alias(time_column))
    )
    archived = area.archive.read().select(*_DELIVERY_KEY)
    return look_up(archived, latest, latest.columns, "semi").distinct()


def archive_superseded(
    area: BronzeArea, retention: timedelta = timedelta(days=30)
) -> None:
    """Archive deliveries older than the retention period, except each record's latest.

    Age is measured from the latest ingestion time in the table.
    """
    with area.exclusive():
        expired = expired_deliveries(area.records.read_located(), retention)
        _move_deliveries(expired, area.records, area.archive)


def _move_deliveries(
    deliveries: DataFrame, source: BatchTable, target: BatchTable
) -> None:
    """Copy rows to the target, then delete them from the source. Retries add no duplicates."""
    with workspace(source.spark) as scratch:
        deliveries, total_count = scratch.store_counted(deliveries)
        if target.exists():
            batch_ids = scratch.store(deliveries.select(_BATCH_ID_COLUMN).distinct())
            copied = target.read_batches(batch_ids).select(*_DELIVERY_KEY).distinct()
            pending, pending_count = scratch.store_counted(
                look_up(deliveries, copied, _DELIVERY_KEY, "anti")
            )
            if pending_count < total_count:
                # An interrupted run already copied some rows, so copy the rest but delete them all.
                with source.selected(pending) as selection:
                    source.copy_to(target, selection)
                source.delete(deliveries)
                return
        with source.selected(deliveries) as selection:
            source.copy_to(target, selection)
            source.delete(selection)


def expired_deliveries(records: DataFrame, retention: timedelta) -> DataFrame:
    """Return the key, batch id and ingestion time of superseded deliveries past retention.

    If the input has position columns, they are kept, with one row per duplicate, so the rows don't
    have to be located again.
    """
    ingested_at = col("_ingested_at_utc")
    position_columns = POSITION_COLUMNS if has_position(records) else []
    latest = records.groupBy(*RECORD_KEY).agg(F.max(ingested_at).alias("newest"))
    cutoff = records.agg(F.max(ingested_at)).scalar() - interval(retention)
    candidates = records.where(ingested_at < cutoff).select(
        *_DELIVERY_KEY, *position_columns
    )
    with_latest = look_up(candidates, latest, RECORD_KEY, "inner", skewed_like=records)
    expired = with_latest.where(ingested_at < col("newest")).select(*candidates.columns)
    return expired if position_columns else expired.distinct()


def compact_small_files(area: BronzeArea) -> None:
    """Compact the directories written by small runs, without changing any rows."""
    with area.exclusive():
        for table in area.batch_tables:
            # Idempotency checks stop retries from rewriting records or audit rows, but not rejects.
            table.pack(whole_batches=table in (area.records, area.audit))
