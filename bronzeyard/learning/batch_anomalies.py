"""Batch anomaly detection against baselines learned from each source's past deliveries.

A baseline consists of a median and a spread derived from the interquartile range. Both are robust
to outliers, so faulty historical batches don't distort it. Deviations that a single outlier record
could explain are discounted; otherwise small deliveries would constantly trigger false alerts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    greatest,
    is_variant_null,
    lit,
    log1p,
    map_keys,
    map_values,
    octet_length,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from bronzeyard import schemas
from bronzeyard.core.skew import look_up
from bronzeyard.functions.json_values import parse_all_fields
from bronzeyard.functions.times import seconds_between
from bronzeyard.schemas import FEED_KEY

# Minimum spread per metric, so that a very stable source doesn't alert on every small change.
# Sizes and durations use a log scale, making their spreads relative; rates use a linear scale.
MIN_LOG_SPREAD = {"records": 0.1, "payload_bytes": 0.05, "run_seconds": 0.25}
MIN_RATE_SPREAD = {"null_rate": 0.03, "unreadable_rate": 0.05}
# Tolerated effect of one record on an average's numerator: 1 for rates, a factor of 55 for sizes.
SINGLE_RECORD_INFLUENCE = {
    "null_rate": 1.0,
    "unreadable_rate": 1.0,
    "payload_bytes": 4.0,
}
ANOMALY_THRESHOLD = 6.0
MIN_DELIVERIES = 3

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_delivery_metrics(records: DataFrame, audit: DataFrame) -> DataFrame:
    """Compute metrics on stored records, with one row per batch, source, entity type and metric."""
    fields = col("fields")
    nulls = F.filter(
        map_values(fields), lambda value: value.isNull() | is_variant_null(value)
    )
    payload_size = when(fields.isNotNull(), octet_length("raw_payload_json"))
    record_stats = (
        records.withColumn("fields", parse_all_fields("raw_payload_json"))
        .groupBy(col("_ingestion_batch_id").alias("ingestion_batch_id"), *FEED_KEY)
        .agg(
            count("*").cast("double").alias("records"),
            expm1(avg(log1p(payload_size))).alias("payload_bytes"),
            try_divide(
                F.sum(array_size(nulls)), F.sum(array_size(map_keys(fields)))
            ).alias("null_rate"),
            avg(fields.isNull().cast("int")).alias("unreadable_rate"),
        )
    )
    seconds = seconds_between(col("started_at_utc"), col("completed_at_utc"))
    durations = (
        audit.where(col("status") == schemas.SUCCEEDED)
        .groupBy("ingestion_batch_id")
        .agg(F.max(greatest(seconds, lit(0.0))).alias("run_seconds"))
    )
    metric_columns = [*MIN_LOG_SPREAD, *MIN_RATE_SPREAD]
    id_columns = [
        "ingestion_batch_id",
        *FEED_KEY,
        col("records").alias("delivery_size"),
    ]
    return (
        record_stats.join(durations, "ingestion_batch_id", "left")
        .unpivot(id_columns, metric_columns, "measure", "observed")
        .where(col("observed").isNotNull())
        .withColumn("observed", F.round("observed", 4))
    )


def _scale_metric(column: str) -> Column:
    return when(col("measure").isin(*MIN_LOG_SPREAD), log1p(column)).otherwise(
        col(column)
    )


def _lookup_metric_constant(constants: dict[str, float]) -> Column:
    cases = [
        when(col("measure") == metric, value) for metric, value in constants.items()
    ]
    return coalesce(*cases, lit(0.0))


def learn_baselines(metrics: DataFrame) -> DataFrame:
    """Compute each metric's median (``usual``) and ``spread`` for feeds with enough history."""
    min_spread = _lookup_metric_constant(MIN_LOG_SPREAD | MIN_RATE_SPREAD)
    quartiles = percentile_approx("observed", [0.25, 0.5, 0.75])
    spread = (_scale_metric("high") - _scale_metric("low")) / _NORMAL_IQR
    return (
        metrics.groupBy(*FEED_KEY, "measure")
        .agg(
            count("*").alias("deliveries"),
            *[
                quartiles[i].alias(name)
                for i, name in enumerate(["low", "usual", "high"])
            ],
        )
        .where(col("deliveries") >= MIN_DELIVERIES)
        .withColumn("spread", greatest(spread, min_spread))
        .drop("low", "high")
    )


def score_batches(metrics: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each batch's highest robust z-score, with the feed and metric that produced it.

    A batch scores 0 if none of its feeds has a baseline.
    """
    deviation = F.abs(_scale_metric("observed") - _scale_metric("usual"))
    tolerance = _lookup_metric_constant(SINGLE_RECORD_INFLUENCE) / col("delivery_size")
    z_score = greatest((deviation - tolerance) / col("spread"), lit(0.0))
    score = col("anomaly_score")
    worst = F.max(struct(score, *FEED_KEY, "measure", "observed", "usual"))
    return (
        look_up(metrics, baselines, [*FEED_KEY, "measure"])
        .withColumn("anomaly_score", F.round(z_score, 3))
        .groupBy("ingestion_batch_id")
        .agg(
            worst.alias("worst"),
            count_if(score >= ANOMALY_THRESHOLD).alias("unusual_measures"),
        )
        .select("ingestion_batch_id", "worst.*", "unusual_measures")
        .withColumn("is_anomalous", col("unusual_measures") > 0)
    )
