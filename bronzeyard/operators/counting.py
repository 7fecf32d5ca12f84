"""Per-key aggregates for reconciling multiple tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from bronzeyard.core.frames import union_all


def count_rows_by_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key, with one column named after each table (0 where the key is absent).

    Uses a union instead of joins, so any number of tables needs only one pre-aggregated shuffle.
    """
    unioned = union_all(
        df.select(*keys, lit(i).alias("_side")) for i, df in enumerate(tables.values())
    )
    counts = [count_if(col("_side") == i).alias(name) for i, name in enumerate(tables)]
    return unioned.groupBy(*keys).agg(*counts)


def batch_totals(records: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the record count, audit row count and max audited count per batch in either table."""
    record_counts = records.groupBy(
        col("_ingestion_batch_id").alias("ingestion_batch_id")
    ).agg(count("*").alias("stored_records"))
    return with_audit_totals(record_counts, audit, "full").fillna(0, "stored_records")


def with_audit_totals(
    batches: DataFrame, audit: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``audit_rows`` and ``audited_records`` to a table with one row per batch."""
    audit_totals = audit.groupBy("ingestion_batch_id").agg(
        count("*").alias("audit_rows"),
        F.max("raw_record_count").cast("long").alias("audited_records"),
    )
    return batches.join(audit_totals, "ingestion_batch_id", how).fillna(0, "audit_rows")
