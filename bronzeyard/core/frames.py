"""Helpers for building DataFrames and running Spark actions."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull
from pyspark.sql.types import StructType

# Maximum input file size of a broadcast candidate. Matches Spark's default broadcast threshold.
SMALL_BYTES = 10 * 2**20
# Hard limits on broadcast size.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 16 * 2**20


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so reading it needs no Python worker."""
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)


def has_small_inputs(rows: DataFrame) -> bool:
    """Return whether the DataFrame's total input size is known to be at most ``SMALL_BYTES``.

    Uses file size statistics and reads no data. Inputs of unknown size are treated as large.
    """
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(inputs.apply(i).stats().sizeInBytes())) for i in range(inputs.size())
    ]
    return sum(sizes) <= SMALL_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame fits within ``BROADCAST_ROWS`` and ``BROADCAST_BYTES``.

    Small files can hold any number of rows, so this evaluates up to ``BROADCAST_ROWS + 1`` rows.
    """
    column_sizes = [
        octet_length(rows[i].cast("string")) for i in range(len(rows.columns))
    ]
    row_sizes = rows.select(sum(map(zeroifnull, column_sizes)).alias("bytes")).coalesce(
        1
    )
    count, size = (
        row_sizes.limit(BROADCAST_ROWS + 1)
        .agg(F.count("*"), F.sum("bytes"))
        .collect()[0]
    )
    return count <= BROADCAST_ROWS and (size or 0) <= BROADCAST_BYTES


def load_into_memory(config_df: DataFrame) -> DataFrame:
    """Collect a config table of at most ``BROADCAST_ROWS`` rows, truncating its lineage."""
    table = config_df.coalesce(1).limit(BROADCAST_ROWS + 1).toArrow()
    if len(table) > BROADCAST_ROWS:
        raise ValueError(f"a table of settings has more than {BROADCAST_ROWS} rows")
    return config_df.sparkSession.createDataFrame(table, config_df.schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small jobs use executors that a large job leaves idle. Waits for all actions to
    finish before returning or raising.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
