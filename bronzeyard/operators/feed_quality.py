"""Data profiling and quality checks for incoming feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, trim, when

from bronzeyard import schemas
from bronzeyard.core.skew import look_up
from bronzeyard.entities import Feed
from bronzeyard.functions.scalars import (
    digest,
    is_positive_amount,
    null_if_empty,
    parse_iso_date,
)
from bronzeyard.operators.deliveries import deduplicate_deliveries
from bronzeyard.sources.tables import Workspace

# Longer values are hashed to reduce shuffle size.
_MAX_PLAIN_VALUE_LENGTH = 64


def profile_text_fields(feed: Feed) -> DataFrame:
    """Compute null, blank and distinct counts and the max length of each text field, per source."""
    text_columns = [
        f.name for f in feed.entity.payload_schema if f.dataType == schemas.STRING
    ]
    value, row_count = col("value"), col("count")
    length = F.length(value)
    value_key = when(length <= _MAX_PLAIN_VALUE_LENGTH, value.cast("binary")).otherwise(
        digest(value)
    )
    source = col("source_system").alias("source")
    value_counts = (
        feed.rows.unpivot(source, text_columns, "field_name", "value")
        .groupBy(
            col("source").alias("source_system"),
            "field_name",
            value_key.alias("identity"),
            length.alias("length"),
            (trim(value) == "").alias("is_blank"),
        )
        .count()
    )
    entity_type = lit(feed.entity.name).alias("entity_type")
    return value_counts.groupBy(entity_type, "source_system", "field_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(col("identity").isNull(), row_count).otherwise(0)).alias(
            "null_count"
        ),
        F.sum(when(col("is_blank"), row_count).otherwise(0)).alias("blank_count"),
        count("identity").alias("distinct_count"),
        F.max("length").alias("max_length"),
    )


def check_opportunities(opportunities: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``failed_rules``, a comma-separated list of the validation rules each row fails."""
    published_date = parse_iso_date(col("published_date"))
    closing_date = parse_iso_date(col("closing_date"))
    rules = {
        "no_id": null_if_empty(col("source_record_id")).isNull(),
        "id_mismatch": ~col("opportunity_id").eqNullSafe(col("source_record_id")),
        "unknown_source": col("_registered").isNull(),
        "no_buyer": null_if_empty(col("buyer_id")).isNull(),
        "bad_date": published_date.isNull() | closing_date.isNull(),
        "closes_too_early": closing_date <= published_date,
        "bad_value": ~is_positive_amount(col("estimated_value")),
    }
    failed_rules = concat_ws(
        ",", *[when(is_violated, rule) for rule, is_violated in rules.items()]
    )
    registered_sources = registry.select(
        "source_system", lit(True).alias("_registered")
    )
    return look_up(opportunities, registered_sources, ["source_system"]).select(
        *opportunities.columns, failed_rules.alias("failed_rules")
    )


def split_opportunities(
    opportunities: DataFrame, registry: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate, validate and store deliveries; return the valid and the quarantined rows."""
    checked = check_opportunities(deduplicate_deliveries(opportunities), registry)
    return workspace.store_with_quarantine(
        "checked_opportunities",
        checked,
        is_sound=col("failed_rules") == "",
        columns=opportunities.columns,
        quarantine_columns=checked.columns,
    )
