"""Streaming jobs for opportunities: version deduplication, current state and buyer joins."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bronzeyard import schemas
from bronzeyard.core.skew import find_hot_keys
from bronzeyard.functions.scalars import digest
from bronzeyard.functions.times import to_zoned_timestamp, interval
from bronzeyard.operators.current_state import StateTable
from bronzeyard.operators.deliveries import with_id
from bronzeyard.operators.enrichment import BUYER_KEY
from bronzeyard.schemas import SOURCE_RECORD_KEY
from bronzeyard.streaming.queries import apply_micro_batches
from bronzeyard.streaming.repeats import deduplicate_within_arrow_batches

# Default number of salt buckets used to spread a buyer's opportunities across tasks.
SALT_BUCKETS = 8

_STATE_FIELDS = ["title", "status_raw", "closing_date", "estimated_value"]
CURRENT_STATE = StructType(
    [
        schemas.OPPORTUNITY_FEED[name]
        for name in [
            *SOURCE_RECORD_KEY,
            "delivery_id",
            "extracted_at_utc",
            *_STATE_FIELDS,
        ]
    ]
)


def new_versions(opportunities: DataFrame) -> DataFrame:
    """Emit the first occurrence of each distinct payload.

    Duplicates can arrive arbitrarily late, so state (one digest per version) is never evicted.
    """
    payloads_df = with_id(opportunities).select(*schemas.OPPORTUNITY_PAYLOAD.names)
    # Adding zero normalizes -0.0 to 0.0; they compare equal but serialize differently.
    normalized_payload = struct("*").withField(
        "estimated_value", col("estimated_value") + 0.0
    )
    versioned_df = payloads_df.withColumn(
        "version", digest(to_json(normalized_payload))
    )
    return (
        deduplicate_within_arrow_batches(versioned_df, ["version"])
        .dropDuplicates(["version"])
        .drop("version")
    )


def track_current_state(
    table: StateTable, opportunities: DataFrame, *, checkpoint: str
) -> StreamingQuery:
    """Upsert each opportunity's latest delivery into a table with the ``CURRENT_STATE`` schema.

    The table handles late and duplicate rows, so the query is stateless.
    """
    deliveries_df = with_id(opportunities).select(*CURRENT_STATE.names)
    return apply_micro_batches(
        deliveries_df, lambda df, _: table.upsert(df), checkpoint
    )


def salt_buckets_by_buyer(
    past_opportunities: DataFrame, at_least: int = SALT_BUCKETS
) -> Column:
    """Return a salt bucket count proportional to each buyer's share of a historical feed.

    Any buyer can become a hot key after the query starts, so ``at_least`` sets a minimum for all
    buyers. Each bucket adds one copy of the buyer's rows to the join state.
    """
    num_buckets = find_hot_keys(past_opportunities, BUYER_KEY).pieces_of(BUYER_KEY)
    return greatest(num_buckets, lit(at_least))


def pair_with_buyers(
    opportunities: DataFrame,
    buyers: DataFrame,
    within: timedelta = timedelta(hours=24),
    disorder: timedelta = timedelta(hours=1),
    lanes: int | Column = SALT_BUCKETS,
) -> DataFrame:
    """Join deliveries received at most ``within`` apart on batch, source and buyer.

    ``disorder`` is the watermark delay; rows are evicted from state once they can no longer match.
    To avoid skew, opportunities are salted into ``lanes`` buckets and buyer rows are replicated
    to each bucket. ``lanes`` must not change when resuming from a checkpoint.
    Rows behind the watermark are dropped, and ``queries.await_query`` reports them.
    """
    join_keys = ["batch_id", "source_system", "buyer_id"]

    def prepare_deliveries(feed: DataFrame, *columns: str) -> DataFrame:
        received_at = to_zoned_timestamp(col("received_at_utc")).alias("received")
        valid_df = feed.dropna(subset="buyer_id").select(
            "delivery_id", received_at, *join_keys, *columns
        )
        return (
            deduplicate_within_arrow_batches(valid_df, ["delivery_id"])
            .withWatermark("received", f"{disorder // timedelta(seconds=1)} seconds")
            .dropDuplicates(["delivery_id", "received"])
        )

    salt = pmod(F.hash("delivery_id"), lit(lanes))
    all_salts = explode(sequence(lit(0), lit(lanes) - 1))
    left_df = (
        prepare_deliveries(opportunities).withColumn("lane", salt).alias("opportunity")
    )
    right_df = prepare_deliveries(buyers, "buyer_name", "buyer_type").withColumn(
        "lane", all_salts
    )
    received_at = col("opportunity.received")
    tolerance = interval(within)
    conditions = [
        col(f"opportunity.{name}") == col(f"buyer.{name}")
        for name in [*join_keys, "lane"]
    ]
    conditions.append(
        col("buyer.received").between(received_at - tolerance, received_at + tolerance)
    )
    return left_df.join(right_df.alias("buyer"), conditions).select(
        col("opportunity.delivery_id").alias("opportunity_delivery_id"),
        col("buyer.delivery_id").alias("buyer_delivery_id"),
        "buyer.source_system",
        "buyer.buyer_id",
        "buyer_name",
        "buyer_type",
    )
