"""Deduplication of feeds that contain duplicate rows and multiple versions of a record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from bronzeyard.schemas import SOURCE_RECORD_KEY

# Columns that order a record's deliveries by recency. Arrival time does not indicate recency.
RECENCY_ORDER = ["extracted_at_utc", "delivery_id"]


def with_id(feed: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``source_record_id``."""
    return feed.where(col("source_record_id").isNotNull())


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate by hash aggregation, since rows sharing a ``delivery_id`` are identical.

    ``dropDuplicates`` on the id would sort all rows in order to keep their string columns.
    """
    return feed.distinct()


def record_keys(feed: DataFrame) -> DataFrame:
    """Return the distinct record keys."""
    return with_id(feed).select(*SOURCE_RECORD_KEY).distinct()


def get_latest_rows(
    feed: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = tuple(SOURCE_RECORD_KEY),
) -> DataFrame:
    """Return ``columns`` from the latest delivery per key, with its extraction time and id.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    latest = max_by(struct(*RECENCY_ORDER, *columns), struct(*RECENCY_ORDER)).alias(
        "newest"
    )
    return (
        feed.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "newest.*")
    )
