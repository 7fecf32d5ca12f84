"""Assign consecutive row numbers within groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, row_number, struct, xxhash64


def number_rows_by_key(
    df: DataFrame,
    key_col: str,
    group_sizes: Sequence[int],
    row_id: Column,
    output_col: str,
) -> DataFrame:
    """Number the rows in each ``key_col`` group from 0, in a pseudorandom order based on ``row_id``.

    Keys are zero-based integers, and ``group_sizes`` holds the row count for each. A group of n rows
    is split into sqrt(n) hash buckets whose cumulative counts give each bucket's offset, so neither
    sort handles much more than sqrt(n) rows. ``df`` is read twice, so it should be materialized.
    """
    bucket_keys = ["key", "bucket"]
    num_buckets = expr(
        f"array({', '.join(str(math.isqrt(size) + 1) for size in group_sizes)})"
    )
    bucketed = df.select(
        struct("*").alias("row"),
        col(key_col).alias("key"),
        row_id.alias("identity"),
        pmod(xxhash64(row_id), num_buckets[col(key_col)]).alias("bucket"),
    )
    running_count = F.sum("count").over(Window.partitionBy("key").orderBy("bucket"))
    offsets = (
        bucketed.groupBy(bucket_keys)
        .count()
        .select(*bucket_keys, (running_count - col("count")).alias("base"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy(bucket_keys).orderBy("identity")) - 1
    )
    other_cols = [
        col("row")[column].alias(column) for column in df.drop(output_col).columns
    ]
    return bucketed.join(offsets, bucket_keys).select(
        *other_cols, (col("base") + rank_in_bucket).alias(output_col)
    )
