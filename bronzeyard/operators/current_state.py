"""Current-state tables, holding the latest known version of each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when
from pyspark.sql.types import StructType

from bronzeyard.core.scratch import materialize
from bronzeyard.entities import BUYERS, OPPORTUNITIES, Entity
from bronzeyard.functions.json_values import json_number, json_strings
from bronzeyard.operators.deliveries import RECENCY_ORDER, get_latest_rows
from bronzeyard.operators.payloads import filter_valid_payloads
from bronzeyard.schemas import DELIVERY_ORDER, SOURCE_RECORD_KEY
from bronzeyard.sources.change_log import ChangeLog
from bronzeyard.sources.tables import Workspace

_BUYER_FIELDS = ["buyer_name", "buyer_type", "region", "website"]
_TRACKED_FIELDS = ["status_raw", "closing_date", "estimated_value"]


class StateTable(ChangeLog):
    """Table with one row per record. A late-arriving delivery never overwrites a newer one."""

    def __init__(self, workspace: Workspace, name: str, schema: StructType):
        order_columns = [column for column in RECENCY_ORDER if column in schema.names]
        super().__init__(workspace, name, schema, SOURCE_RECORD_KEY, order_columns)


def _latest_readable(
    records: DataFrame, entity: Entity, fields: Sequence[str]
) -> DataFrame:
    delivery = struct("_ingested_at_utc", "_ingestion_batch_id", "payload")
    return (
        filter_valid_payloads(records, entity, fields)
        .groupBy(*SOURCE_RECORD_KEY)
        .agg(
            max_by(delivery, struct(*DELIVERY_ORDER)).alias("latest"),
            F.min("_ingested_at_utc").alias("first_seen_utc"),
            count("*").alias("deliveries"),
        )
    )


def latest_buyers(records: DataFrame) -> DataFrame:
    """Return each buyer's latest valid delivery, with first/last seen times and delivery count."""
    return _latest_readable(records, BUYERS, _BUYER_FIELDS).select(
        *SOURCE_RECORD_KEY,
        *json_strings(col("latest.payload"), _BUYER_FIELDS),
        col("latest._ingestion_batch_id").alias("last_batch_id"),
        col("latest._ingested_at_utc").alias("last_seen_utc"),
        "first_seen_utc",
        "deliveries",
    )


def latest_opportunities(records: DataFrame) -> DataFrame:
    """Return each opportunity's status, closing date and value from its latest valid delivery."""
    payload = col("latest.payload")
    return _latest_readable(records, OPPORTUNITIES, _TRACKED_FIELDS).select(
        *SOURCE_RECORD_KEY,
        *json_strings(payload, ["status_raw", "closing_date"]),
        json_number(payload.estimated_value).alias("estimated_value"),
        col("latest._ingested_at_utc").alias("as_of_utc"),
    )


def merge_opportunities(target: StateTable, feed: DataFrame) -> DataFrame:
    """Upsert a feed into a ``latest_opportunities`` table and return the action per incoming key.

    Rows extracted no later than the stored state are marked 'stale' and ignored, which also makes
    the merge idempotent.
    """
    incoming = get_latest_rows(feed, _TRACKED_FIELDS).select(
        *SOURCE_RECORD_KEY, *_TRACKED_FIELDS, col("extracted_at_utc").alias("as_of_utc")
    )
    existing = target.read().select(
        *SOURCE_RECORD_KEY,
        struct(*_TRACKED_FIELDS).alias("stored_values"),
        col("as_of_utc").alias("stored_as_of"),
    )
    action = (
        when(col("stored_as_of").isNull(), "inserted")
        .when(col("as_of_utc") <= col("stored_as_of"), "stale")
        .when(struct(*_TRACKED_FIELDS) == col("stored_values"), "confirmed")
        .otherwise("updated")
    )
    classified = materialize(
        incoming.join(existing, SOURCE_RECORD_KEY, "left").select(
            *incoming.columns, action.alias("action")
        )
    )
    target.upsert(classified.where(col("action") != "stale").drop("action"))
    return classified.select(*SOURCE_RECORD_KEY, "action")
