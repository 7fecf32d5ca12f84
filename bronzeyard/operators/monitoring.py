"""Operational reports on feed freshness, data volume and run health."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    least,
    lit,
    octet_length,
    when,
)

from bronzeyard import schemas
from bronzeyard.core.ordering import group_ordered, lag_scan, running_max, running_sum
from bronzeyard.core.scratch import materialize
from bronzeyard.core.skew import look_up
from bronzeyard.functions.times import interval, seconds_between
from bronzeyard.operators.manifest import enabled_rows
from bronzeyard.schemas import FEED_KEY


def freshness(
    records: DataFrame, manifest: DataFrame, stale_after: timedelta = timedelta(days=7)
) -> DataFrame:
    """Report each enabled feed's last ingestion time, longest gap between loads and staleness.

    Staleness is measured from the latest record in the whole table, not from the wall clock.
    """
    ingested_at = col("_ingested_at_utc")
    loads = materialize(
        records.select(*FEED_KEY, "_ingestion_batch_id", ingested_at).distinct()
    )
    with_previous = (
        group_ordered(loads, FEED_KEY, ["_ingested_at_utc"])
        .scan(before=lag_scan(ingested_at))
        .rows
    )
    gap_seconds = when(
        col("before") < ingested_at, seconds_between(col("before"), ingested_at)
    )
    feed_stats = with_previous.groupBy(*FEED_KEY).agg(
        count_distinct("_ingestion_batch_id").alias("batches"),
        F.max(ingested_at).alias("last_ingested_utc"),
        F.max(gap_seconds).alias("longest_gap_seconds"),
    )
    cutoff = loads.agg(F.max(ingested_at)).scalar() - interval(stale_after)
    return (
        enabled_rows(manifest)
        .select(*FEED_KEY)
        .join(feed_stats, FEED_KEY, "left")
        .fillna(0, "batches")
        .withColumn("is_stale", coalesce(col("last_ingested_utc") < cutoff, lit(True)))
    )


def volume_rollup(records: DataFrame) -> DataFrame:
    """Roll up record counts and payload bytes by day, entity type, source and grand total.

    Records are pre-aggregated per batch so the rollup doesn't replicate them for every level.
    """
    rollup_columns = [*FEED_KEY, "ingest_date"]
    batch_totals = (
        records.withColumn("ingest_date", col("_ingested_at_utc").cast("date"))
        .groupBy(*rollup_columns, "_ingestion_batch_id")
        .agg(
            count("*").alias("rows"),
            F.sum(octet_length("raw_payload_json")).alias("bytes"),
        )
    )
    level = get(lit(["day", "entity", "source", "total"]), bit_count(grouping_id()))
    return (
        batch_totals.rollup(*rollup_columns)
        .agg(
            level.alias("level"),
            F.sum("rows").alias("record_count"),
            F.sum("bytes").alias("payload_bytes"),
            count_distinct("_ingestion_batch_id").alias("batches"),
        )
        .select("level", *rollup_columns, "record_count", "payload_bytes", "batches")
    )


def daily_run_health(audit: DataFrame) -> DataFrame:
    """Summarize runs, skips, loaded records, durations and overlaps per day and environment."""
    group_columns = ["run_date", "source_environment"]
    status = col("status")
    runs = audit.withColumns(
        {
            "run_date": col("started_at_utc").cast("date"),
            "seconds": seconds_between(col("started_at_utc"), col("completed_at_utc")),
        }
    )
    loaded_count = when(status == schemas.SUCCEEDED, col("raw_record_count")).otherwise(
        0
    )
    totals = (
        with_overlap_flag(runs, "started_at_utc", "completed_at_utc")
        .groupBy(*group_columns)
        .agg(
            count("*").alias("runs"),
            count_if(status == schemas.SKIPPED).alias("skipped_runs"),
            F.sum(loaded_count).alias("records_loaded"),
            F.max("seconds").alias("max_seconds"),
            count_if("overlaps").alias("overlapping_runs"),
        )
    )
    return totals.join(
        exact_median(runs, group_columns, "seconds"), group_columns
    ).select(
        *group_columns,
        "runs",
        "skipped_runs",
        "records_loaded",
        col("median").alias("median_seconds"),
        "max_seconds",
        "overlapping_runs",
    )


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute each group's exact ``median`` from cumulative counts.

    Avoids the built-in median, which holds a whole group in memory.
    """
    value_counts = df.groupBy(*keys, column).agg(count("*").alias("copies"))
    ordered = group_ordered(value_counts, keys, [column], skewed_like=df)
    group_sizes = df.groupBy(*keys).agg(count("*").alias("size"))
    cumulative_count = col("through")
    midpoint = col("size") / 2
    with_cumulative_count = ordered.scan(through=running_sum("copies")).rows
    return (
        look_up(with_cumulative_count, group_sizes, keys, "inner", skewed_like=df)
        .where(
            (cumulative_count >= midpoint)
            & (cumulative_count - col("copies") <= midpoint)
        )
        .groupBy(*keys)
        .agg(avg(column).alias("median"))
    )


def with_overlap_flag(df: DataFrame, start: str, end: str) -> DataFrame:
    """Add ``overlaps``: another row starts before this one ends and ends after this one starts.

    A sweep line tracks the two latest end times among the intervals started so far, and each row is
    checked at its own end time. A row that has already started by then is compared with the second
    latest end, so that it doesn't match itself.
    """
    start_events = (
        df.groupBy(col(start).alias("_at"), col(end).alias("_reach"))
        .agg((count("*") > 1).alias("_has_twin"))
        .withColumn("_is_opening", lit(True))
    )
    end_events = df.withColumns({"_at": col(end), "_is_opening": lit(False)})
    events = end_events.unionByName(start_events, allowMissingColumns=True)

    interval_end = col("_reach")
    previous_max_end = col("_latest_before")
    second_latest_candidate = when(col("_has_twin"), interval_end).when(
        col("_is_opening") & previous_max_end.isNotNull(),
        least(interval_end, previous_max_end),
    )
    with_latest_ends = (
        group_ordered(events, [], ["_at", "_is_opening", "_reach"])
        .scan(_latest_before=running_max(interval_end, inclusive=False))
        .scan(_second_latest=running_max(second_latest_candidate))
        .rows.where(~col("_is_opening"))
    )
    comparison_end = when(col(start) < col(end), col("_second_latest")).otherwise(
        previous_max_end
    )
    overlaps = coalesce(comparison_end > col(start), lit(False))
    return with_latest_ends.select(*df.columns, overlaps.alias("overlaps"))
