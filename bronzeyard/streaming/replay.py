"""Replay stored tables through a streaming job, for backfills and test runs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from bronzeyard.core.folders import Folder
from bronzeyard.core.frames import union_all
from bronzeyard.core.scratch import new_scratch_path
from bronzeyard.streaming.queries import await_query

DEFAULT_MICRO_BATCHES = 3


def replay(
    job: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    order_by: Column,
    num_batches: int = DEFAULT_MICRO_BATCHES,
    state_partitions: int | None = None,
) -> None:
    """Replay the tables' rows unchanged, in micro-batches of ascending numeric ``order_by``.

    ``job`` is called with one stream per table and a ``checkpoint`` location. It starts and stops
    once per micro-batch, so every run after the first resumes from the checkpoint.
    All ``state_partitions`` (one per core by default) are checkpointed after every micro-batch.
    """
    spark = tables[0].sparkSession
    spark = _session_with_partitions(
        spark, state_partitions or spark.sparkContext.defaultParallelism
    )
    root = Folder(spark, new_scratch_path(spark, "replay"))
    batch_id_col = _micro_batch_number(tables, order_by, num_batches)
    staging_dirs = [root / f"waiting-{index}" for index in range(len(tables))]
    input_dirs = [root / f"inbox-{index}" for index in range(len(tables))]
    streams = []
    for df, staging_dir, input_dir in zip(tables, staging_dirs, input_dirs):
        df.withColumn("increment", batch_id_col).write.partitionBy("increment").parquet(
            staging_dir.path
        )
        input_dir.create()
        reader = spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", "true"
        )
        streams.append(reader.parquet(input_dir.path))

    for batch_id in range(num_batches):
        for staging_dir, input_dir in zip(staging_dirs, input_dirs):
            partition_dir = staging_dir / f"increment={batch_id}"
            if partition_dir.exists():
                partition_dir.move_to(input_dir / str(batch_id))
        await_query(job(*streams, checkpoint=f"{root.path}/checkpoint"))


def _session_with_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a session whose shuffle partition count sets a query's number of state partitions."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | {"spark.sql.shuffle.partitions": num_partitions}
    ).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _micro_batch_number(
    tables: Sequence[DataFrame], order_by: Column, num_batches: int
) -> Column:
    """Bucket rows by quantile so micro-batches are similar in size and ties stay together."""
    arrivals_df = union_all(df.select(order_by.alias("arrival")) for df in tables)
    quantiles = [step / num_batches for step in range(1, num_batches + 1)]
    bounds = (
        arrivals_df.agg(percentile_approx("arrival", quantiles, 100)).first()[0] or []
    )
    return sum(((order_by > bound).cast("int") for bound in bounds[:-1]), lit(0))
