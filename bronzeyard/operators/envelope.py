"""Wrap feed rows of any entity type in a common envelope schema.

An *arrival* is a feed row with its key, batch id, typed payload and, if the manifest enables its
feed, a schema version. Payloads are only serialized to JSON when they are written.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from bronzeyard import schemas
from bronzeyard.core.frames import union_all
from bronzeyard.core.skew import look_up
from bronzeyard.entities import Feed
from bronzeyard.functions.json_values import sorted_struct
from bronzeyard.operators.manifest import enabled_rows
from bronzeyard.schemas import FEED_KEY
from bronzeyard.sources.raw_files import payload_column, payload_json
from bronzeyard.sources.schema_guard import check_columns

# Values of the reject_reason column.
NO_ID = "no_id"
FEED_NOT_ENABLED = "feed_not_enabled"


def wrap_in_envelope(
    feeds: Sequence[Feed],
    batch_id: str | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Union all feeds in the envelope schema, using ``batch_id`` if given or else each row's own.

    Raises if a feed's column types don't match its entity's schema. ``extra_columns`` lists feed
    columns to pass through alongside the payload.
    """

    def wrap_feed(feed: Feed) -> DataFrame:
        entity, source = feed.entity, feed.source_system
        check_columns(
            feed.rows.select(*entity.payload_schema.names), entity.payload_schema
        )
        return feed.rows.select(
            lit(entity.name).alias("entity_type"),
            (col("source_system") if source is None else lit(source)).alias(
                "source_system"
            ),
            col(entity.id_column).cast("string").alias("source_record_id"),
            (col("batch_id") if batch_id is None else lit(batch_id)).alias("batch_id"),
            sorted_struct(entity.payload_schema).alias(payload_column(entity)),
            *extra_columns,
        )

    return union_all(map(wrap_feed, feeds), fill_missing=True)


def build_arrivals(
    feeds: Sequence[Feed], manifest: DataFrame, batch_id: str | None = None
) -> DataFrame:
    """Wrap all feed rows in the envelope and look up their schema version in the manifest."""
    schema_versions = enabled_rows(manifest).select(*FEED_KEY, "schema_version")
    return look_up(wrap_in_envelope(feeds, batch_id), schema_versions, FEED_KEY)


def is_accepted() -> Column:
    """Return a predicate for arrivals that have a record id and belong to an enabled feed."""
    return col("source_record_id").isNotNull() & col("schema_version").isNotNull()


def may_be_rejected(manifest: DataFrame) -> Column:
    """Return a pre-filter that matches every rejected arrival using only the feeds' own columns.

    Unlike ``is_accepted``, Spark can push this down to the scan, before payloads are built.
    """
    sources_by_entity = defaultdict(list)
    for feed in (
        enabled_rows(manifest).select(*FEED_KEY, "schema_version").dropna().collect()
    ):
        sources_by_entity[feed.entity_type].append(feed.source_system)
    is_enabled = lit(False)
    for entity_type, sources in sources_by_entity.items():
        is_enabled |= (col("entity_type") == entity_type) & col("source_system").isin(
            sources
        )
    return isnull("source_record_id") | isnull("source_system") | ~is_enabled


def accepted_records(arrivals: DataFrame) -> DataFrame:
    """Return accepted arrivals in the records table schema. Requires the lineage columns."""
    return _with_json(arrivals.where(is_accepted())).select(*schemas.RECORDS.names)


def rejected_rows(arrivals: DataFrame) -> DataFrame:
    """Return rejected arrivals in the rejects table schema. Requires the lineage columns."""
    reason = when(col("source_record_id").isNull(), NO_ID).otherwise(FEED_NOT_ENABLED)
    rejected = arrivals.where(~is_accepted()).withColumn("reject_reason", reason)
    return _with_json(rejected).select(*schemas.REJECTS.names)


def _with_json(arrivals: DataFrame) -> DataFrame:
    return arrivals.withColumn(
        "raw_payload_json", payload_json(arrivals, keep_nulls=True)
    )


def with_lineage(
    df: DataFrame,
    ingested_at: Column,
    environment: Column | str,
    is_synthetic: Column | bool,
) -> DataFrame:
    """Add the ingestion lineage columns to a DataFrame that has a ``batch_id`` column."""
    return df.withColumns(
        {
            "_ingestion_batch_id": col("batch_id"),
            "_ingested_at_utc": ingested_at,
            "_source_environment": lit(environment),
            "_is_synthetic": lit(is_synthetic),
        }
    )


def with_base_schema_version(df: DataFrame) -> DataFrame:
    """Set ``schema_version`` to the base version, for inputs that don't provide one."""
    return df.withColumn("schema_version", lit(schemas.BASE_SCHEMA_VERSION))
