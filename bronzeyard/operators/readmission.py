"""Reprocess rows that were rejected only because their feed wasn't enabled at the time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat_ws, from_json

from bronzeyard.core.scratch import workspace
from bronzeyard.core.skew import look_up
from bronzeyard.entities import STANDARD_ENTITIES, Entity, Feed
from bronzeyard.operators.backlog import ingest_backlog
from bronzeyard.operators.envelope import FEED_NOT_ENABLED
from bronzeyard.operators.manifest import enabled_rows
from bronzeyard.schemas import FEED_KEY
from bronzeyard.sources.area import BronzeArea


def readmission_batch_id() -> Column:
    """Build the batch ID for a readmitted row: ``<batch>+<source>+<entity type>``."""
    return concat_ws("+", "_ingestion_batch_id", *FEED_KEY)


def readmit_rejects(
    area: BronzeArea, entities: Sequence[Entity] = STANDARD_ENTITIES
) -> DataFrame:
    """Ingest the rejected rows of feeds that the manifest now enables; return the batches run.

    The rejects of each batch and feed form a new batch, in the original's source environment.
    Existing batches therefore still match their audit rows, and the standard idempotency check
    ensures that each row is ingested only once.
    """
    with workspace(area.spark) as scratch:
        with area.exclusive():
            rejects = area.rejects.read().where(
                col("reject_reason") == FEED_NOT_ENABLED
            )
            is_known = col("entity_type").isin([entity.name for entity in entities])
            enabled_feeds = (
                enabled_rows(area.manifest.read()).where(is_known).select(*FEED_KEY)
            )
            eligible = scratch.store(look_up(rejects, enabled_feeds, FEED_KEY, "semi"))
        batches = eligible.groupBy(
            readmission_batch_id().alias("ingestion_batch_id")
        ).agg(
            F.min("_source_environment").alias("source_environment"),
            bool_and("_is_synthetic").alias("is_synthetic"),
        )
        return ingest_backlog(
            area, [_as_feed(eligible, entity) for entity in entities], batches=batches
        )


def _as_feed(rejects: DataFrame, entity: Entity) -> Feed:
    fields = [name for name in entity.payload_schema.names if name != "source_system"]
    feed_df = (
        rejects.where(col("entity_type") == entity.name)
        .withColumn("payload", from_json("raw_payload_json", entity.payload_schema))
        .select(
            readmission_batch_id().alias("batch_id"),
            "source_system",
            *[col("payload")[name].alias(name) for name in fields],
        )
    )
    return Feed(entity, feed_df)
