"""Row counts for post-load validation. None of these queries reads payloads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from bronzeyard.core.ordering import rank_descending


def count_by(
    records: DataFrame, column: str, count_name: str = "row_count"
) -> DataFrame:
    """Count records for each value of a column, sorted by value in ascending order."""
    return records.groupBy(column).agg(count("*").alias(count_name)).orderBy(column)


def count_manifest_rows(manifest: DataFrame) -> DataFrame:
    """Count manifest rows, including disabled ones."""
    return manifest.agg(count("*").alias("manifest_rows"))


def validation_counts(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count records by entity type and by source, plus manifest rows, scanning each table once."""
    section_cols = ["entity_type", "source_system"]
    section_counts = (
        records.groupBy(*section_cols)
        .count()
        .unpivot("count", section_cols, "section", "group_value")
        .groupBy("section", "group_value")
        .agg(F.sum("count").alias("row_count"))
    )
    position = row_number().over(Window.partitionBy("section").orderBy("group_value"))
    manifest_count = count_manifest_rows(manifest).select(
        lit("manifest_rows").alias("section"),
        lit("").alias("group_value"),
        col("manifest_rows").alias("row_count"),
        lit(1).alias("position"),
    )
    return section_counts.withColumn("position", position).unionByName(manifest_count)


def recent_runs(audit: DataFrame) -> DataFrame:
    """Return audited runs, latest first. Runs with the same end time share a ``recency_rank``."""
    end_time_col = "completed_at_utc"
    output_cols = [
        "ingestion_batch_id",
        "source_environment",
        "raw_record_count",
        "status",
    ]
    ranked = rank_descending(
        audit.select(*output_cols, "started_at_utc", end_time_col),
        end_time_col,
        "recency_rank",
    )
    return ranked.orderBy(desc(end_time_col), "ingestion_batch_id")
