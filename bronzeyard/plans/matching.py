"""Entity resolution jobs that match tenders and buyers across sources."""

from pyspark.sql import DataFrame, SparkSession

from bronzeyard.operators import duplicates
from bronzeyard.operators.deliveries import get_latest_rows
from bronzeyard.operators.similarity import find_similar_listings
from bronzeyard.plans import sql_fragments as sql
from bronzeyard.sources.inputs import Inputs


def cross_source_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings that share a duplicate hint across sources and report their consistency."""
    return duplicates.hinted_groups(Inputs(spark, data_dir).opportunities)


HINTED_GROUPS_SQL = f"""
WITH {sql.CURRENT_OPPORTUNITIES}
SELECT duplicate_group_hint, count(*) AS listings, count(DISTINCT source_system) AS source_count,
    first(source_system ORDER BY extracted_at_utc, delivery_id) AS lead_source_system,
    first(source_record_id ORDER BY extracted_at_utc, delivery_id) AS lead_record_id,
    count(DISTINCT title) AS distinct_titles, count(DISTINCT status_raw) AS distinct_statuses
FROM listings WHERE duplicate_group_hint <> '' GROUP BY ALL HAVING source_count > 1
"""


def duplicate_opportunity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings that are transitively linked by duplicate hints or external references."""
    return duplicates.tender_clusters(Inputs(spark, data_dir).opportunities)


TENDER_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.CURRENT_OPPORTUNITIES},
links AS (
    SELECT a.delivery_id AS here, b.delivery_id AS there
    FROM listings a JOIN listings b USING (duplicate_group_hint) WHERE duplicate_group_hint <> ''
    UNION
    SELECT a.delivery_id, b.delivery_id FROM listings a JOIN listings b USING (external_reference)
    WHERE regexp_matches(external_reference, '[0-9]')
),
reach AS (
    SELECT delivery_id, delivery_id AS reached FROM listings
    UNION SELECT delivery_id, there FROM reach JOIN links ON reached = here
),
clustered AS (SELECT delivery_id, min(reached) AS cluster_id FROM reach GROUP BY ALL)
SELECT source_system, source_record_id, cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(DISTINCT source_system) OVER (PARTITION BY cluster_id) AS source_count
FROM listings JOIN clustered USING (delivery_id)
"""


def buyer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyer ids into organisations based on the tenders they share."""
    return duplicates.buyer_organisations(Inputs(spark, data_dir).opportunities)


BUYER_ORGANISATIONS_SQL = f"""
WITH RECURSIVE {sql.CURRENT_OPPORTUNITIES},
buyers AS (
    SELECT source_system, buyer_id, count(*) AS own,
        row_number() OVER (ORDER BY source_system, buyer_id) AS id
    FROM listings WHERE buyer_id IS NOT NULL GROUP BY source_system, buyer_id
),
hints AS (
    SELECT DISTINCT id, duplicate_group_hint
    FROM listings JOIN buyers USING (source_system, buyer_id) WHERE duplicate_group_hint <> ''
),
links AS (
    SELECT DISTINCT a.id AS here, b.id AS there
    FROM hints a JOIN hints b USING (duplicate_group_hint)
),
reach AS (
    SELECT id, id AS reached FROM buyers
    UNION SELECT id, there FROM reach JOIN links ON reached = here
),
led AS (SELECT id, min(reached) AS lead_id FROM reach GROUP BY ALL)
SELECT b.source_system, b.buyer_id, l.source_system AS lead_source_system,
    l.buyer_id AS lead_buyer_id, count(*) OVER (PARTITION BY lead_id) AS member_count,
    sum(b.own) OVER (PARTITION BY lead_id)::BIGINT AS listings
FROM buyers b JOIN led ON b.id = led.id JOIN buyers l ON l.id = lead_id
"""


def near_duplicate_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of current listings from different sources with at least 70% text similarity."""
    listings = get_latest_rows(
        Inputs(spark, data_dir).opportunities, ["title", "description"]
    )
    return find_similar_listings(listings, threshold=0.7)
