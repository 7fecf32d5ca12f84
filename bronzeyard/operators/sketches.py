"""Approximate aggregations using mergeable sketches, for queries too expensive to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    date_format,
    from_json,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from bronzeyard.functions.scalars import is_finite
from bronzeyard.schemas import RECORD_KEY

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LOG_BUCKETS = 14
# Maximum quantile rank error, as a fraction of the group's row count.
QUANTILE_RANK_ERROR = 0.001
# Maximum number of frequent-items sketches in the final merge.
SKETCH_FAN_IN = 256
# Four keys per 64-bit word and six bits per key give a false positive rate of about 0.4%.
KEYS_PER_WORD, BITS_PER_KEY = 4, 6


def monthly_record_sketches(records: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of record keys per source and month."""
    month = date_format(col("_ingested_at_utc").cast("date"), "yyyy-MM").alias(
        "ingest_month"
    )
    return records.groupBy("source_system", month).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(*RECORD_KEY), HLL_LOG_BUCKETS).alias("sketch"),
    )


def estimate_distinct_records(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches to estimate distinct records per month, per source and overall."""
    rollup_cols = ["source_system", "ingest_month"]
    level = get(lit(["month", "source", "total"]), bit_count(grouping_id()))
    return (
        sketches.rollup(*rollup_cols)
        .agg(
            level.alias("level"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_records"),
        )
        .fillna("", rollup_cols)
        .select("level", *rollup_cols, "row_count", "approx_records")
    )


def estimate_value_quantiles(
    opportunities: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the min, max and approximate percentiles of finite values per source and currency."""
    group_cols = ["source_system", "currency_code"]
    value = col("estimated_value")
    valid_df = opportunities.where(col("currency_code").isNotNull() & is_finite(value))
    quantiles = percentile_approx(
        value,
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / QUANTILE_RANK_ERROR),
    )
    return (
        valid_df.select("delivery_id", *group_cols, value)
        .distinct()
        .groupBy(*group_cols)
        .agg(
            count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return all keys with at least ``min_share`` of the rows, and none below half that share.

    Builds a frequent-items sketch in one pass. Its size depends only on ``min_share``, and its
    error is below a fifth of that share, so three quarters of the share is a safe threshold.
    Partial sketches are merged in two stages so that no single task receives all of them.
    """
    threshold = 0.75 * min_share
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    item = to_json(struct(*keys))
    merge_bucket = spark_partition_id() % SKETCH_FAN_IN
    partial_sketch = call_function(
        "approx_top_k_accumulate", item, lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", "sketch", lit(max_items_tracked)
    )
    top_k = call_function("approx_top_k_estimate", "sketch", lit(k))
    return (
        df.withColumn("lane", merge_bucket)
        .groupBy("lane")
        .agg(partial_sketch.alias("sketch"), count("*").alias("rows"))
        # Merging zero sketches fails, so group by a constant to return no rows on empty input.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_records"))
        .select(inline(top_k), "total_records")
        .where(col("count") >= threshold * col("total_records"))
        .withColumn("key", from_json("item", df.select(*keys).schema))
        .select("key.*", col("count").alias("approx_records"), "total_records")
    )


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter as a table of 64-bit words, using about three bytes per key.

    All bits for a key fall in one word, so the filter is built with an aggregation and probed
    with a join. It never has to fit on one machine.
    """
    distinct_count = df.agg(approx_count_distinct(xxhash64(*keys))).first()[0]
    num_words = lit(max(1, math.ceil(distinct_count / KEYS_PER_WORD))).cast("long")
    return df.groupBy(
        num_words.alias("filter_words"),
        _bloom_word_index(keys, num_words).alias("word"),
    ).agg(bit_or(_bloom_bit_mask(keys)).alias("bits"))


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Add ``maybe_stored`` to rows with distinct keys. False means the key is definitely new."""
    first_row = bloom_filter.first()
    num_words = lit(first_row.filter_words if first_row else 1)
    mask = _bloom_bit_mask(keys)
    return (
        df.withColumn("word", _bloom_word_index(keys, num_words))
        .join(bloom_filter, "word", "left")
        .select(
            *df.columns,
            col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_stored"),
        )
    )


def _bloom_word_index(keys: Sequence[str], num_words: Column) -> Column:
    return pmod(xxhash64(lit("word"), *keys), num_words)


def _bloom_bit_mask(keys: Sequence[str]) -> Column:
    key_hash = xxhash64(lit("bits"), *keys)
    one = lit(1).cast("long")
    mask = lit(0)
    for i in range(BITS_PER_KEY):
        bit_position = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_position))
    return mask
