"""Buyer enrichment for opportunities. The join is skewed: one buyer may own a third of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, max_by, struct

from bronzeyard.core.ordering import group_ordered, running_max
from bronzeyard.core.scratch import materialize
from bronzeyard.core.skew import look_up
from bronzeyard.entities import BUYERS, OPPORTUNITIES
from bronzeyard.functions.json_values import json_strings
from bronzeyard.operators.deliveries import get_latest_rows, deduplicate_deliveries
from bronzeyard.operators.payloads import filter_valid_payloads
from bronzeyard.schemas import DELIVERY_ORDER, SOURCE_RECORD_KEY

BUYER_KEY = ["source_system", "buyer_id"]


def with_current_buyer(
    opportunities: DataFrame, buyers: DataFrame, registry: DataFrame
) -> DataFrame:
    """Join deduplicated opportunity deliveries to the latest buyer details and source metadata."""
    buyer_details = get_latest_rows(
        buyers, ["buyer_name", "buyer_type", "region"], BUYER_KEY
    ).select(*BUYER_KEY, lit(True).alias("found"), "buyer_name", "buyer_type", "region")
    deduplicated = deduplicate_deliveries(
        opportunities.select(
            "delivery_id", *BUYER_KEY, col("buyer_name").alias("listed_name")
        )
    )
    name_differs = col("buyer_name") != col("listed_name")
    with_buyer = look_up(
        deduplicated, buyer_details, BUYER_KEY, skewed_like=opportunities
    )
    return look_up(
        with_buyer, registry, ["source_system"], skewed_like=opportunities
    ).select(
        "delivery_id",
        *BUYER_KEY,
        col("found").isNotNull().alias("buyer_found"),
        "buyer_name",
        "buyer_type",
        col("region").alias("buyer_region"),
        coalesce(name_differs, lit(False)).alias("name_differs"),
        "source_display_name",
        concat("source_base_url", lit("/buyers/"), "buyer_id").alias("buyer_url"),
    )


def with_buyer_as_of(records: DataFrame) -> DataFrame:
    """As-of join each opportunity record to its buyer's state at ingestion time.

    Buyer states and opportunities are unioned into one timeline per buyer, and the latest state is
    forward-filled. This avoids joining each opportunity to its buyer's full history.
    """
    ingested_at = col("_ingested_at_utc")
    buyer_fields = ["buyer_name", "buyer_type"]
    state = struct(
        ingested_at.alias("buyer_as_of_utc"),
        *json_strings(col("payload"), buyer_fields),
    )
    buyer_states = (
        filter_valid_payloads(records, BUYERS, buyer_fields)
        .groupBy(
            "source_system", col("source_record_id").alias("buyer_id"), ingested_at
        )
        .agg(max_by(state, struct(*DELIVERY_ORDER)).alias("state"))
    )
    opportunities = filter_valid_payloads(records, OPPORTUNITIES, ["buyer_id"]).select(
        *SOURCE_RECORD_KEY,
        "_ingestion_batch_id",
        ingested_at,
        *json_strings(col("payload"), ["buyer_id"]),
    )
    timeline = materialize(
        opportunities.unionByName(buyer_states, allowMissingColumns=True).withColumn(
            "is_opportunity", col("state").isNull()
        )
    )
    return (
        group_ordered(timeline, BUYER_KEY, ["_ingested_at_utc", "is_opportunity"])
        .scan(known=running_max("state"))
        .rows.where("is_opportunity")
        .select(
            *opportunities.columns,
            *[f"known.{n}" for n in [*buyer_fields, "buyer_as_of_utc"]],
        )
    )
