"""Hot key detection and salted joins for skewed data."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from bronzeyard.core.frames import (
    fits_broadcast,
    has_small_inputs,
    get_shuffle_partitions,
)

# Keys with fewer rows are not worth splitting, regardless of their share of the data.
MIN_HOT_ROWS = 20_000
PROBE_FRACTION = 0.01
# Salt buckets are hash-partitioned, so load only balances with several buckets per task.
SALT_BUCKETS_PER_SHARE = 8

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Bucket count for each hot key, indexed by key hash. Affects performance, never results."""

    pieces: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def contain(self, keys: Sequence[str]) -> Column:
        return _key_hash(keys).isin(list(self.pieces))

    def pieces_of(self, keys: Sequence[str]) -> Column:
        """Return the key's bucket count, or 1. Counts are powers of two, so few checks are needed."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, num_buckets in self.pieces.items():
            hashes_by_bucket_count[num_buckets].append(key_hash)
        cases = [
            when(_key_hash(keys).isin(hashes), n)
            for n, hashes in hashes_by_bucket_count.items()
        ]
        return coalesce(*cases, lit(1))


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample the key columns to estimate which keys exceed the average shuffle partition size.

    There can't be more hot keys than partitions. Small files are sampled too, because rows that
    share a hot key compress extremely well.
    """
    if rows.isStreaming:
        return HotKeys({})
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    sample = rows.select(_key_hash(keys).alias("key")).sample(PROBE_FRACTION, seed=0)
    counts = (
        sample.rollup("key")
        .count()
        .where(col("count") >= MIN_HOT_ROWS * PROBE_FRACTION)
    )
    top_counts = dict(counts.orderBy(desc("count")).limit(num_partitions + 1).collect())
    avg_partition_rows = top_counts.pop(None, 0) / num_partitions
    return HotKeys(
        {
            key_hash: 2
            ** math.ceil(math.log2(SALT_BUCKETS_PER_SHARE * count / avg_partition_rows))
            for key_hash, count in top_counts.items()
            if count > avg_partition_rows
        }
    )


def look_up(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a dimension table with one row per join key.

    The dimension is broadcast if its measured size is small enough. Otherwise hot keys are salted
    by source partition ID, which also spreads identical rows, and only their dimension rows are
    replicated. AQE skew join handling is not sufficient because it skips joins against an
    aggregate. ``skewed_like`` is a DataFrame on which hot keys are cheaper to detect.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would repeat the copied dimension rows")
    if has_small_inputs(dimension):
        if fits_broadcast(dimension):
            return rows.join(broadcast(dimension), list(keys), how)
        # Force a sort-merge join, or Spark would auto-broadcast based on the small file size.
        dimension = dimension.hint("merge")
    hot_keys = find_hot_keys(rows if skewed_like is None else skewed_like, keys)
    if not hot_keys:
        return rows.join(dimension, list(keys), how)
    num_buckets = hot_keys.pieces_of(keys)
    salted_df = rows.withColumn(_SALT, spark_partition_id() % num_buckets)
    replicated_df = dimension.withColumn(
        _SALT, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)
