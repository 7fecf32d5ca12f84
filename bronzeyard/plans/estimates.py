"""Approximate queries with known error bounds, using sketches much smaller than the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from bronzeyard.operators import sketches
from bronzeyard.operators.deliveries import with_id
from bronzeyard.operators.enrichment import BUYER_KEY
from bronzeyard.operators.envelope import wrap_in_envelope
from bronzeyard.operators.payloads import get_buyer_references
from bronzeyard.schemas import RECORD_KEY
from bronzeyard.sources.inputs import Inputs
from bronzeyard.sources.tables import Workspace


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct records across deliveries from stored monthly sketches."""
    monthly_sketches = sketches.monthly_record_sketches(Inputs(spark, data_dir).records)
    stored_sketches = Workspace.scratch(spark).store(
        "monthly_record_sketches", monthly_sketches
    )
    return sketches.estimate_distinct_records(stored_sketches)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate opportunity value quantiles per source and currency to help spot outliers."""
    return sketches.estimate_value_quantiles(Inputs(spark, data_dir).opportunities)


def approx_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyers that account for 0.2% or more of the stored opportunity records."""
    buyer_refs = get_buyer_references(Inputs(spark, data_dir).records)
    return sketches.find_heavy_hitters(buyer_refs, BUYER_KEY, min_share=0.002)


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming keys against a Bloom filter of the history so most new keys need no lookup."""
    inputs = Inputs(spark, data_dir)
    bloom_filter = sketches.build_bloom_filter(inputs.records, RECORD_KEY)
    stored_filter = Workspace.scratch(spark).store("record_key_filter", bloom_filter)
    keys = (
        with_id(wrap_in_envelope(inputs.feeds))
        .groupBy(*RECORD_KEY)
        .agg(count("*").alias("feed_rows"))
    )
    return sketches.probe_bloom_filter(keys, RECORD_KEY, stored_filter)
