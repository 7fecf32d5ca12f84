"""Streaming jobs that maintain small monitoring tables. None of them drops late data."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_format, greatest, lead, lit
from pyspark.sql.streaming import StreamingQuery

from bronzeyard.core.skew import look_up
from bronzeyard.functions.times import interval, seconds_between
from bronzeyard.operators.manifest import enabled_rows
from bronzeyard.schemas import (
    BOOLEAN,
    DOUBLE,
    FEED_KEY,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    columns,
)
from bronzeyard.sources.change_log import ChangeLog
from bronzeyard.sources.tables import Table, Workspace
from bronzeyard.streaming.queries import apply_micro_batches
from bronzeyard.streaming.repeats import deduplicate_within_arrow_batches


def hourly_arrivals_table(workspace: Workspace) -> Table:
    """Return the hourly arrivals table, partitioned so upserts rewrite only affected months."""
    schema = columns(
        source_system=STRING,
        hour_start_utc=TIMESTAMP_NTZ,
        on_time_rows=LONG,
        late_rows=LONG,
        max_delay_seconds=DOUBLE,
        month=STRING,
    )
    return workspace.table("hourly_arrivals", schema, "month")


def track_hourly_arrivals(
    table: Table,
    feed: DataFrame,
    *,
    checkpoint: str,
    late_after: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Count on-time and late rows per source and extraction hour.

    No watermark is set because cached rows arrive weeks late. State is one row per source and
    hour, regardless of feed volume.
    """
    extracted_at = col("extracted_at_utc")
    received_at = col("received_at_utc")
    is_late = received_at - extracted_at > interval(late_after)
    hourly_df = (
        feed.groupBy(
            "source_system",
            F.window(extracted_at, "1 hour").start.alias("hour_start_utc"),
        )
        .agg(
            count_if(~is_late).alias("on_time_rows"),
            count_if(is_late).alias("late_rows"),
            F.max(seconds_between(extracted_at, received_at)).alias(
                "max_delay_seconds"
            ),
        )
        .withColumn("month", date_format(col("hour_start_utc").cast("date"), "yyyy-MM"))
    )
    keys = ["source_system", "hour_start_utc"]
    return apply_micro_batches(
        hourly_df, lambda df, _: table.upsert(df, keys), checkpoint, "update"
    )


def activity_sessions_table(workspace: Workspace) -> Table:
    """Return the table of activity sessions per source. Each gap starts where a session ends."""
    schema = columns(
        source_system=STRING,
        active_from_utc=TIMESTAMP_NTZ,
        active_until_utc=TIMESTAMP_NTZ,
        resumed_at_utc=TIMESTAMP_NTZ,
        fell_silent=BOOLEAN,
    )
    return workspace.table("active_spells", schema)


def track_silences(
    table: Table,
    feed: DataFrame,
    *,
    checkpoint: str,
    longer_than: timedelta = timedelta(hours=6),
) -> StreamingQuery:
    """Maintain activity sessions, opening and closing inactivity gaps as rows arrive.

    A window as long as the threshold cannot contain a gap, so rows are pre-aggregated to each
    window's min and max timestamps. Merging these into the stored sessions is idempotent.
    """
    received_at = col("received_at_utc")
    window = F.window(received_at, f"{longer_than // timedelta(seconds=1)} seconds")

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        new_df = (
            batch_df.groupBy("source_system", window)
            .agg(
                F.min(received_at).alias("active_from_utc"),
                F.max(received_at).alias("active_until_utc"),
            )
            .drop("window")
        )
        existing_df = table.read().select(*new_df.columns)
        table.rewrite(_merge_sessions(new_df.unionByName(existing_df), longer_than))

    return apply_micro_batches(
        feed.select("source_system", received_at), merge_batch, checkpoint
    )


def _merge_sessions(sessions_df: DataFrame, longer_than: timedelta) -> DataFrame:
    """Merge sessions at most ``longer_than`` apart. Each source has only a few sessions per day."""
    start = col("active_from_utc")
    end = col("active_until_utc")
    max_gap = interval(longer_than)
    source_window = Window.partitionBy("source_system").orderBy(start, end)
    prev_max_end = F.max(end).over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        sessions_df.withColumn("follows_silence", start - prev_max_end > max_gap)
        .withColumn("spell", count_if("follows_silence").over(source_window))
        .groupBy("source_system", "spell")
        .agg(
            F.min(start).alias("active_from_utc"), F.max(end).alias("active_until_utc")
        )
    )
    latest_end = sessions_df.agg(F.max(end)).scalar()
    return merged_df.select(
        "source_system",
        start,
        end,
        lead(start).over(source_window).alias("resumed_at_utc"),
        (latest_end - end > max_gap).alias("fell_silent"),
    )


def find_activity_gaps(sessions_df: DataFrame) -> DataFrame:
    """Return the gaps in a table of activity sessions. ``resumed_at_utc`` is null for open gaps."""
    return sessions_df.where("fell_silent").select(
        "source_system",
        col("active_until_utc").alias("silent_from_utc"),
        "resumed_at_utc",
    )


def batch_progress_table(workspace: Workspace) -> ChangeLog:
    """Return the table of ingestion progress per batch and feed."""
    schema = columns(
        ingestion_batch_id=STRING,
        source_system=STRING,
        entity_type=STRING,
        distinct_records=LONG,
        expected_records=LONG,
        outstanding=LONG,
        is_complete=BOOLEAN,
    )
    return ChangeLog(
        workspace, "batch_progress", schema, ["ingestion_batch_id", *FEED_KEY]
    )


def track_batch_progress(
    table: ChangeLog, manifest: DataFrame, records: DataFrame, *, checkpoint: str
) -> StreamingQuery:
    """Track distinct record counts per batch and feed against the manifest's expected counts."""
    keys = ["ingestion_batch_id", *FEED_KEY]
    expected_df = enabled_rows(manifest).select(
        *FEED_KEY, col("records_per_run").cast("long").alias("expected_records")
    )
    renamed_df = records.withColumnRenamed("_ingestion_batch_id", "ingestion_batch_id")
    ids_df = renamed_df.select(*keys, "source_record_id")
    counts_df = (
        deduplicate_within_arrow_batches(ids_df, ids_df.columns)
        .dropDuplicates()
        .groupBy(*keys)
        .agg(count("*").alias("distinct_records"))
    )
    outstanding = greatest(col("expected_records") - col("distinct_records"), lit(0))

    def upsert_progress(batch_df: DataFrame, _: str) -> None:
        progress_df = look_up(batch_df, expected_df, FEED_KEY, "inner")
        table.upsert(
            progress_df.withColumns(
                {"outstanding": outstanding, "is_complete": outstanding == 0}
            )
        )

    return apply_micro_batches(counts_df, upsert_progress, checkpoint, "update")
