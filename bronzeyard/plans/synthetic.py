"""Synthetic and masked data for test environments. All output is deterministic for a given seed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, lit

from bronzeyard.operators import synthesis
from bronzeyard.operators.backlog import ingest_backlog
from bronzeyard.operators.deliveries import record_keys, with_id
from bronzeyard.operators.masking import blank_out, mask, masked_feeds
from bronzeyard.operators.parameters import DEFAULT_SEED
from bronzeyard.operators.payload_schemas import check_payloads
from bronzeyard.operators.synthetic_load import load_synthetic
from bronzeyard.plans import sql_fragments as sql
from bronzeyard.schemas import FEED_KEY, SOURCE_RECORD_KEY
from bronzeyard.sources.area import BronzeArea
from bronzeyard.sources.inputs import Inputs


def synthetic_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two synthetic batches for all registered sources and return the stored records."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark)
    for batch_id in ("first", "second"):
        load_synthetic(area, inputs.registry, batch_id=batch_id, seed=DEFAULT_SEED)
    check_payloads(area.records.read(), inputs.field_specs)
    payload_fields = from_json(
        "raw_payload_json", "duplicate_group_hint string, buyer_id string"
    )
    return (
        area.records.read()
        .withColumn("shown", payload_fields)
        .select(
            "_ingestion_batch_id",
            *FEED_KEY,
            "source_record_id",
            "shown.*",
            "raw_payload_json",
        )
    )


def synthetic_load_at_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-test ingestion with synthetic data at real feed volumes and return counts per feed."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark)
    volumes = synthesis.feed_volumes(
        buyers=inputs.buyers, opportunities=inputs.opportunities
    )
    load_synthetic(area, inputs.registry, batch_id="load-test", volumes=volumes)
    return spark.sql(f"""SELECT source_system, entity_type, count(*) AS stored_records,
            count(DISTINCT source_record_id) AS distinct_ids
        FROM {area.records.name} GROUP BY source_system, entity_type""")


SYNTHETIC_VOLUMES_SQL = f"""
WITH {sql.FEED_ROWS}
SELECT source_system, entity_type, count(*) AS stored_records, count(*) AS distinct_ids
FROM feed_rows SEMI JOIN source_registry USING (source_system) GROUP BY ALL
"""


def synthesize_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic buyers for each source, matching its real feed's row count."""
    inputs = Inputs(spark, data_dir)
    volumes = synthesis.feed_volumes(buyers=inputs.buyers)
    sources = synthesis.sized_sources(inputs.registry, volumes)
    return synthesis.invent_buyers(sources, DEFAULT_SEED).select(
        "source_system",
        "n",
        "buyer_id",
        "source_record_id",
        "website",
        "source_index",
        "buyer_name",
        "country",
        "country_code",
        "is_synthetic",
        "buyer_type",
        "region",
    )


def synthesize_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic opportunities for each source, matching its real feed's row count."""
    inputs = Inputs(spark, data_dir)
    volumes = synthesis.feed_volumes(
        buyers=inputs.buyers, opportunities=inputs.opportunities
    )
    sources = synthesis.sized_sources(inputs.registry, volumes)
    return synthesis.invent_opportunities(sources, DEFAULT_SEED).select(
        "source_system",
        "n",
        "opportunity_id",
        "official_source_url",
        "duplicate_group_hint",
        "buyer_number",
        "buyer_id",
        "title",
    )


def masked_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load masked copies of the pending batches into a test area and return the records."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark)
    feeds = masked_feeds(inputs.buyers, inputs.opportunities, DEFAULT_SEED)
    ingest_backlog(area, feeds, inputs.registry)
    return area.records.read().drop("_ingested_at_utc")


def draw_uniform_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a masked type and region for every buyer under two independent seeds."""
    seeds = explode(lit([DEFAULT_SEED, DEFAULT_SEED + 1]))
    buyers = record_keys(Inputs(spark, data_dir).buyers).withColumn("seed", seeds)
    return mask(buyers, synthesis.draw_buyer_traits, col("seed"))


def draw_weighted_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a masked status per delivery, consistent across deliveries of an opportunity."""
    feed = with_id(Inputs(spark, data_dir).opportunities)
    deliveries = feed.select("delivery_id", *SOURCE_RECORD_KEY).distinct()
    return mask(deliveries, synthesis.draw_status, DEFAULT_SEED)


def draw_dates_and_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate masked dates and a masked amount for every opportunity."""
    opportunities = record_keys(Inputs(spark, data_dir).opportunities)
    return mask(opportunities, synthesis.draw_terms, DEFAULT_SEED)


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set some categories and values to null to test how consumers handle missing data."""
    feed = Inputs(spark, data_dir).opportunities
    deliveries = feed.select("delivery_id", *synthesis.NULL_RATES).distinct()
    return blank_out(
        deliveries, synthesis.NULL_RATES, DEFAULT_SEED, ["delivery_id"]
    ).select(
        "delivery_id",
        col("category_raw_dropped").alias("category_dropped"),
        col("estimated_value_dropped").alias("value_dropped"),
        *synthesis.NULL_RATES,
    )
