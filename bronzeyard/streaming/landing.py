"""Streaming ingestion of feeds and raw files, where an ingestion batch may span micro-batches.

Each micro-batch writes to partitions named after its ID. A replay after a restart overwrites those
partitions, so writes are idempotent. All chunks of a batch share the first chunk's ingestion time;
otherwise they would look like a duplicate load. A micro-batch locks only the batches it contains,
so other runs and streams can load concurrently.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager, ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from bronzeyard import schemas
from bronzeyard.core.frames import run_concurrently
from bronzeyard.core.scratch import held_briefly
from bronzeyard.core.skew import look_up
from bronzeyard.entities import Feed
from bronzeyard.functions.times import time_literal, utc_now
from bronzeyard.operators.audit import audit_rows
from bronzeyard.operators.envelope import (
    accepted_records,
    with_base_schema_version,
    is_accepted,
    rejected_rows,
    build_arrivals,
    with_lineage,
)
from bronzeyard.operators.ingest import manifest_for_run
from bronzeyard.operators.parameters import RunContext
from bronzeyard.operators.raw_lines import (
    OK,
    extract_data_lines,
    add_line_numbers,
    parse_lines,
    get_invalid_lines,
)
from bronzeyard.sources.area import BronzeArea
from bronzeyard.sources.batch_tables import get_stream_id
from bronzeyard.sources.new_files import MAX_BYTES_PER_TRIGGER
from bronzeyard.sources.raw_files import stream_plain_layout
from bronzeyard.streaming.queries import apply_micro_batches

# Each batch lock is a file that must be refreshed. Above this limit, lock the whole area instead.
MAX_BATCH_LOCKS = 32


def land_feeds(
    area: BronzeArea,
    feeds: Sequence[Feed],
    registry: DataFrame | None = None,
    *,
    checkpoint: str,
    environment: str | None = None,
) -> StreamingQuery:
    """Write each incoming row under its own batch ID and upsert one audit row per batch."""
    run = RunContext.start(environment=environment)
    manifest = manifest_for_run(area, feeds, registry, run.started_at)
    manifest_row_count = manifest.count()

    def write_micro_batch(arrivals_df: DataFrame, increment_id: str) -> None:
        accepted_df = arrivals_df.where(is_accepted())
        with _lock_batches(area, arrivals_df, increment_id), ExitStack() as stack:
            with area.audit.undisturbed():
                totals_df = _batch_totals(area, accepted_df, increment_id)
                totals_df = stack.enter_context(held_briefly(totals_df))
            enriched_df = _with_run_lineage(arrivals_df, totals_df, run)
            run_concurrently(
                area.spark,
                lambda: area.raw_files.replace_folders(accepted_df, piece=increment_id),
                lambda: area.rejects.append(rejected_rows(enriched_df), increment_id),
                lambda: area.records.append(
                    accepted_records(enriched_df), increment_id
                ),
            )
            audit_df = audit_rows(
                totals_df,
                ingestion_batch_id=col("batch_id"),
                source_environment=run.environment,
                completed_at_utc=time_literal(utc_now()),
                manifest_row_count=manifest_row_count,
                status=schemas.SUCCEEDED,
                is_synthetic=run.is_synthetic,
            )
            area.audit.replace_batches(audit_df)

    return apply_micro_batches(
        build_arrivals(feeds, manifest), write_micro_batch, checkpoint
    )


def ingest_raw_files(
    area: BronzeArea,
    root: str,
    *,
    checkpoint: str,
    environment: str | None = None,
    max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
) -> StreamingQuery:
    """Ingest the JSON files that collectors write to ``root/Files/raw``, each line exactly once.

    Files must appear atomically, so collectors write them elsewhere and then move them into place.
    """
    run = RunContext.start(environment=environment)
    # A micro-batch is materialized without a shuffle, so its rows keep their original line order.
    line_position = struct(
        "file_block_start", "_metadata.file_name", "_metadata.row_index"
    )

    def write_micro_batch(df: DataFrame, increment_id: str) -> None:
        numbered_df = add_line_numbers(
            df.select("file_path", "line_text", line_position.alias("place"))
        )
        with held_briefly(parse_lines(extract_data_lines(numbered_df))) as lines:
            _store_lines(area, run, lines, increment_id)

    stream_df = stream_plain_layout(area.spark, root, max_bytes_per_trigger)
    return apply_micro_batches(stream_df, write_micro_batch, checkpoint)


def pick_up_lines(
    area: BronzeArea,
    file_lines: DataFrame,
    *,
    checkpoint: str,
    environment: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of ``file_path``, ``line_no`` and ``line_text`` rows, each exactly once."""
    write_micro_batch = partial(
        _store_lines, area, RunContext.start(environment=environment)
    )
    return apply_micro_batches(
        parse_lines(extract_data_lines(file_lines)), write_micro_batch, checkpoint
    )


def _store_lines(
    area: BronzeArea, run: RunContext, lines: DataFrame, increment_id: str
) -> None:
    """Write valid lines as records, quarantine invalid lines, and log the ingested files."""
    with (
        _lock_batches(area, lines, increment_id),
        held_briefly(_get_batch_start_times(area, lines, increment_id)) as batches_df,
    ):
        enriched_df = _with_run_lineage(lines, batches_df, run)
        records_df = (
            with_base_schema_version(enriched_df.where(col("outcome") == OK))
            .withColumnRenamed("line_text", "raw_payload_json")
            .select(*schemas.RECORDS.names)
        )
        files_df = enriched_df.select(*schemas.INGESTED_FILES.names).distinct()
        run_concurrently(
            area.spark,
            lambda: area.records.append(records_df, increment_id),
            lambda: area.quarantined_lines.append(
                get_invalid_lines(lines), increment_id
            ),
            lambda: area.picked_up_files.append(files_df, increment_id),
        )


def _lock_batches(
    area: BronzeArea, df: DataFrame, increment_id: str
) -> AbstractContextManager[None]:
    """Lock the batches in ``df``, and the micro-batch itself in case it has no batch IDs."""
    batch_id_rows = df.select("batch_id").dropna().distinct().head(MAX_BATCH_LOCKS + 1)
    if len(batch_id_rows) > MAX_BATCH_LOCKS:
        return area.exclusive()
    return area.exclusive([increment_id, *[batch_id for (batch_id,) in batch_id_rows]])


def _batch_totals(
    area: BronzeArea, accepted_df: DataFrame, increment_id: str
) -> DataFrame:
    """Return each affected batch's start time and record count, including this micro-batch.

    Counts for the stream's earlier writes come from the audit table to avoid rescanning records.
    They are recounted only for a replayed micro-batch, which the audit table may already include.
    """
    counts_df = accepted_df.groupBy("batch_id").count()
    excluded_load_ids = _get_stream_load_ids(area, increment_id)
    audit_df = area.audit.read_batches(counts_df.select("batch_id"))
    if increment_id in excluded_load_ids:
        excluded_load_ids = {increment_id}
        audit_df = audit_df.where(lit(False))
    audit_totals_df = audit_df.groupBy(col("ingestion_batch_id").alias("batch_id")).agg(
        F.min("started_at_utc").alias("audited_at"),
        F.max("raw_record_count").alias("audited"),
    )
    batches_df = _with_stored_counts(area, counts_df, excluded_load_ids)
    return batches_df.join(audit_totals_df, "batch_id", "left").select(
        "batch_id",
        _coalesce_with_now("stored_at", "audited_at").alias("started_at_utc"),
        (col("count") + greatest("stored", "audited", lit(0))).alias(
            "raw_record_count"
        ),
    )


def _get_batch_start_times(
    area: BronzeArea, lines: DataFrame, increment_id: str
) -> DataFrame:
    """Return each batch in ``lines`` with the ingestion time of its first chunk."""
    batch_ids_df = lines.select("batch_id").distinct()
    files_df = area.picked_up_files.read_batches(batch_ids_df)
    first_ingested_df = files_df.groupBy("batch_id").agg(
        F.min("_ingested_at_utc").alias("picked_up_at")
    )
    batches_df = _with_stored_counts(
        area, batch_ids_df, _get_stream_load_ids(area, increment_id)
    )
    return batches_df.join(first_ingested_df, "batch_id", "left").select(
        "batch_id",
        _coalesce_with_now("stored_at", "picked_up_at").alias("started_at_utc"),
    )


def _get_stream_load_ids(area: BronzeArea, increment_id: str) -> set[str]:
    return {
        load_id
        for load_id in area.records.loads()
        if get_stream_id(load_id) == get_stream_id(increment_id)
    }


def _with_stored_counts(
    area: BronzeArea, batches_df: DataFrame, excluded_load_ids: set[str]
) -> DataFrame:
    """Add each batch's record count (``stored``) and earliest ingestion time (``stored_at``).

    Records from ``excluded_load_ids`` are ignored.
    """
    records_df = area.records.read_batches(
        batches_df.select("batch_id"), excluded_load_ids
    )
    stats_df = records_df.groupBy(col("_ingestion_batch_id").alias("batch_id")).agg(
        F.min("_ingested_at_utc").alias("stored_at"), count("*").alias("stored")
    )
    return batches_df.join(stats_df, "batch_id", "left")


def _coalesce_with_now(*timestamp_cols: str) -> Column:
    return coalesce(*timestamp_cols, time_literal(utc_now()))


def _with_run_lineage(
    df: DataFrame, batches_df: DataFrame, run: RunContext
) -> DataFrame:
    joined_df = look_up(df, batches_df, ["batch_id"])
    return with_lineage(
        joined_df,
        _coalesce_with_now("started_at_utc"),
        run.environment,
        run.is_synthetic,
    )
