"""Entity resolution across sources for duplicate tender listings and buyers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    to_json,
    when,
)

from bronzeyard.core.components import connected_components
from bronzeyard.core.scratch import held_briefly, materialize
from bronzeyard.core.skew import look_up
from bronzeyard.functions.scalars import null_if_empty
from bronzeyard.operators.deliveries import RECENCY_ORDER, get_latest_rows
from bronzeyard.schemas import SOURCE_RECORD_KEY

HINT_COLUMN = "duplicate_group_hint"


def hinted_groups(opportunities: DataFrame) -> DataFrame:
    """Return duplicate hints shared by multiple sources, with distinct title and status counts."""
    listings = get_latest_rows(
        opportunities, [HINT_COLUMN, "title", "status_raw"]
    ).where(col(HINT_COLUMN) != "")
    earliest_listing = F.min(struct(*RECENCY_ORDER, *SOURCE_RECORD_KEY))
    return (
        listings.groupBy(HINT_COLUMN)
        .agg(
            count("*").alias("listings"),
            count_distinct("source_system").alias("source_count"),
            earliest_listing.source_system.alias("lead_source_system"),
            earliest_listing.source_record_id.alias("lead_record_id"),
            count_distinct("title").alias("distinct_titles"),
            count_distinct("status_raw").alias("distinct_statuses"),
        )
        .where(col("source_count") > 1)
    )


def group_by_shared_tokens(node_tokens: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that shares a ``token`` with another.

    Each node is linked only to its token's minimum node, so n nodes need n edges, not n squared.
    """
    node_tokens = node_tokens.where(col("token").isNotNull())
    hubs = node_tokens.groupBy("token").agg(F.min("node").alias("hub"))
    return connected_components(
        look_up(node_tokens, hubs, ["token"], "inner").select("node", "hub")
    )


def tender_clusters(opportunities: DataFrame) -> DataFrame:
    """Cluster opportunities that are transitively linked by shared hints or tender numbers.

    Tender numbers with no digits are treated as placeholders and ignored.
    """
    tender_number = col("external_reference")
    tokens = array(
        concat(lit("hint "), null_if_empty(col(HINT_COLUMN))),
        concat(lit("number "), when(tender_number.rlike("[0-9]"), tender_number)),
    )
    latest_listings = get_latest_rows(
        opportunities, [HINT_COLUMN, "external_reference"]
    ).select(
        *SOURCE_RECORD_KEY, col("delivery_id").alias("node"), tokens.alias("tokens")
    )
    with held_briefly(latest_listings) as listings:
        components = group_by_shared_tokens(
            listings.select("node", explode("tokens").alias("token"))
        )
        members = materialize(_with_component(listings.drop("tokens"), components))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_distinct("source_system").alias("source_count"),
    )
    return look_up(members, clusters, ["component"]).drop("component", "node")


def buyer_organisations(opportunities: DataFrame) -> DataFrame:
    """Group buyers into organisations, linked transitively by listings of the same tenders."""
    buyer_hint_counts = (
        get_latest_rows(opportunities, [HINT_COLUMN, "buyer_id"])
        .where(col("buyer_id").isNotNull())
        .groupBy(
            struct("source_system", "buyer_id").alias("buyer"),
            null_if_empty(col(HINT_COLUMN)).alias("token"),
        )
        .count()
        .withColumn("node", to_json("buyer"))
    )
    with held_briefly(buyer_hint_counts) as listings:
        buyers = listings.groupBy("node", "buyer").agg(
            F.sum("count").alias("own_listings")
        )
        members = materialize(_with_component(buyers, group_by_shared_tokens(listings)))
    organisations = members.groupBy("component").agg(
        F.min("buyer").source_system.alias("lead_source_system"),
        F.min("buyer").buyer_id.alias("lead_buyer_id"),
        count("*").alias("member_count"),
        F.sum("own_listings").alias("listings"),
    )
    return look_up(members, organisations, ["component"]).select(
        "buyer.*", *organisations.columns[1:]
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``, treating isolated nodes as singleton components."""
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
