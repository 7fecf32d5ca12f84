"""Helpers for ``availableNow`` streaming queries, which process all available data and stop.

Restarting a query with the same checkpoint location resumes it, so streams can run on any
schedule without keeping a cluster busy between runs.
"""

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bronzeyard.core.scratch import held_briefly
from bronzeyard.sources.batch_tables import micro_batch_load_id


def _start(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def await_query(query: StreamingQuery) -> None:
    """Wait for the query to terminate and warn if a watermark dropped any late rows."""
    query.awaitTermination()
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    if num_dropped := sum(op.numRowsDroppedByWatermark for op in state_operators):
        warnings.warn(
            f"{num_dropped} rows came too far out of order and were dropped",
            stacklevel=2,
        )


def append_to_folder(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append the stream to a Parquet table. Spark's file sink writes each row exactly once."""
    return _start(stream.writeStream.format("parquet").option("path", path), checkpoint)


def apply_micro_batches(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch and its unique ID. A restart may replay both.

    Each micro-batch is temporarily materialized so repeated reads don't rerun stateful operators.
    It is read back in the caller's session because AQE is disabled in the query's session.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with held_briefly(batch_df, reader=spark) as materialized_df:
            batch_fn(materialized_df, micro_batch_load_id(query_id, batch_id))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start(writer, checkpoint)
