"""Streaming jobs that run on replayed tables and restart from a checkpoint after each increment."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from bronzeyard.core.scratch import new_scratch_path
from bronzeyard.entities import BUYERS, OPPORTUNITIES, Feed
from bronzeyard.functions.times import epoch_micros
from bronzeyard.operators.counting import count_rows_by_key
from bronzeyard.operators.current_state import StateTable
from bronzeyard.plans import sql_fragments as sql
from bronzeyard.schemas import FEED_KEY, SOURCE_RECORD_KEY
from bronzeyard.sources.area import BronzeArea
from bronzeyard.sources.inputs import Inputs
from bronzeyard.sources.tables import Workspace
from bronzeyard.streaming import landing, monitors, opportunities
from bronzeyard.streaming.queries import append_to_folder
from bronzeyard.streaming.replay import replay


def _arrival_time_micros() -> Column:
    return epoch_micros(col("received_at_utc"))


def _replay_into_table(
    transform: Callable[..., DataFrame], *feeds: DataFrame
) -> DataFrame:
    """Stream the feeds through ``transform`` into a new table and return its contents."""
    spark = feeds[0].sparkSession
    output_path = new_scratch_path(spark, "stream-output")

    def start_query(*streams: DataFrame, checkpoint: str) -> StreamingQuery:
        return append_to_folder(transform(*streams), output_path, checkpoint)

    replay(start_query, feeds, _arrival_time_micros())
    return spark.read.schema(transform(*feeds).schema).parquet(output_path)


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into Bronze; report record, raw line and audited counts per folder."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark)

    def start_query(
        buyer_df: DataFrame, opportunity_df: DataFrame, checkpoint: str
    ) -> StreamingQuery:
        feeds = [Feed(BUYERS, buyer_df), Feed(OPPORTUNITIES, opportunity_df)]
        return landing.land_feeds(area, feeds, inputs.registry, checkpoint=checkpoint)

    replay(start_query, [inputs.buyers, inputs.opportunities], _arrival_time_micros())
    batch_col = "ingestion_batch_id"
    reported_count = col("raw_record_count").alias("batch_audited_records")
    audit_counts = area.audit.read().select(batch_col, reported_count)
    return count_rows_by_key(
        [batch_col, *FEED_KEY],
        stored_records=area.records.read().withColumnRenamed(
            "_ingestion_batch_id", batch_col
        ),
        raw_lines=area.raw_files.lines().withColumnRenamed("batch_id", batch_col),
    ).join(audit_counts, batch_col, "left")


LANDED_FOLDERS_SQL = f"""
WITH {sql.FEED_ROWS}
SELECT batch_id AS ingestion_batch_id, source_system, entity_type, count(*) AS stored_records,
    count(*) AS raw_lines,
    sum(count(*)) OVER (PARTITION BY batch_id)::BIGINT AS batch_audited_records
FROM feed_rows WHERE accepted GROUP BY batch_id, source_system, entity_type
"""


def stream_raw_file_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw files incrementally; count files, records and quarantined lines per folder."""
    area = BronzeArea.scratch(spark)
    path_hash = F.hash("file_path")
    replay(
        partial(landing.pick_up_lines, area),
        [Inputs(spark, data_dir).file_lines],
        path_hash,
    )
    return count_rows_by_key(
        ["batch_id", *FEED_KEY],
        file_count=area.picked_up_files.read().distinct(),
        loaded_records=area.records.read().withColumnRenamed(
            "_ingestion_batch_id", "batch_id"
        ),
        quarantined_lines=area.quarantined_lines.read(),
    )


INGESTED_FOLDERS_SQL = f"""
WITH {sql.DATA_LINES}
SELECT batch_id, source_system, entity_type, count(DISTINCT file_path) AS file_count,
    count({sql.string_field("source_record_id")}) AS loaded_records,
    count(*) - loaded_records AS quarantined_lines
FROM lines GROUP BY batch_id, source_system, entity_type
"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate opportunity versions, regardless of how often or how late duplicates arrive."""
    feed = Inputs(spark, data_dir).opportunities
    return _replay_into_table(opportunities.new_versions, feed).select(
        *SOURCE_RECORD_KEY, "status_raw", "closing_date", "region", "estimated_value"
    )


DISTINCT_VERSIONS_SQL = """
SELECT source_system, source_record_id, status_raw, closing_date, region, estimated_value
FROM (
    SELECT DISTINCT * EXCLUDE (delivery_id, batch_id, extracted_at_utc, received_at_utc)
    FROM opportunity_feed WHERE source_record_id IS NOT NULL
)
"""


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late-arriving opportunities per source and extraction hour."""
    table = monitors.hourly_arrivals_table(Workspace.scratch(spark))
    feed = Inputs(spark, data_dir).opportunities
    replay(
        partial(monitors.track_hourly_arrivals, table), [feed], _arrival_time_micros()
    )
    return table.read().drop("month")


HOURLY_ARRIVALS_SQL = f"""
SELECT source_system, date_trunc('hour', extracted_at_utc) AS hour_start_utc,
    count(*) FILTER (delay <= 3600) AS on_time_rows, count(*) FILTER (delay > 3600) AS late_rows,
    max(delay) AS max_delay_seconds
FROM (
    SELECT *, {sql.seconds("extracted_at_utc", "received_at_utc")} AS delay FROM opportunity_feed
) GROUP BY ALL
"""


def stream_current_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each opportunity, tolerating late and duplicate rows."""
    workspace = Workspace.scratch(spark)
    feed = Inputs(spark, data_dir).opportunities
    table = StateTable(workspace, "current_opportunities", opportunities.CURRENT_STATE)
    replay(
        partial(opportunities.track_current_state, table),
        [feed],
        _arrival_time_micros(),
    )
    return table.read()


LATEST_DELIVERIES_SQL = f"""
WITH {sql.CURRENT_OPPORTUNITIES}
SELECT source_system, source_record_id, delivery_id, extracted_at_utc, title, status_raw,
    closing_date, estimated_value
FROM listings
"""


def stream_opportunity_buyer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the opportunity and buyer streams within each batch, regardless of arrival order."""
    inputs = Inputs(spark, data_dir)
    salt_buckets = opportunities.salt_buckets_by_buyer(inputs.opportunities)
    join_buyers = partial(opportunities.pair_with_buyers, lanes=salt_buckets)
    return _replay_into_table(join_buyers, inputs.opportunities, inputs.buyers)


OPPORTUNITY_BUYER_PAIRS_SQL = f"""
SELECT DISTINCT o.delivery_id AS opportunity_delivery_id, b.delivery_id AS buyer_delivery_id,
    source_system, buyer_id, b.buyer_name, buyer_type
FROM opportunity_feed o JOIN buyer_feed b USING (batch_id, source_system, buyer_id)
WHERE abs({sql.seconds("o.received_at_utc", "b.received_at_utc")}) <= 24 * 3600
"""


def stream_source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than six hours in each source's opportunity feed."""
    table = monitors.activity_sessions_table(Workspace.scratch(spark))
    feed = Inputs(spark, data_dir).opportunities
    replay(partial(monitors.track_silences, table), [feed], _arrival_time_micros())
    return monitors.find_activity_gaps(table.read())


ACTIVITY_GAPS_SQL = """
SELECT source_system, received_at_utc AS silent_from_utc,
    lead(received_at_utc) OVER (PARTITION BY source_system ORDER BY received_at_utc)
        AS resumed_at_utc
FROM opportunity_feed
QUALIFY coalesce(resumed_at_utc, max(received_at_utc) OVER ()) > received_at_utc + INTERVAL 6 HOURS
"""


def stream_batch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records table and track completeness per batch and feed against the manifest."""
    inputs = Inputs(spark, data_dir)
    table = monitors.batch_progress_table(Workspace.scratch(spark))
    start_query = partial(monitors.track_batch_progress, table, inputs.manifest)
    replay(start_query, [inputs.records], epoch_micros(col("_ingested_at_utc")))
    return table.read()


BATCH_PROGRESS_SQL = """
SELECT _ingestion_batch_id AS ingestion_batch_id, source_system, entity_type,
    count(DISTINCT source_record_id) AS distinct_records,
    min(records_per_run)::BIGINT AS expected_records,
    greatest(expected_records - distinct_records, 0) AS outstanding, outstanding = 0 AS is_complete
FROM bronze_raw_records JOIN bronze_ingestion_manifest USING (source_system, entity_type)
WHERE enabled_flag = 1 GROUP BY 1, 2, 3
"""
