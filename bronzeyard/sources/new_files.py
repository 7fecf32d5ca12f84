"""Streaming reader for new files arriving in a directory."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Maximum input size per micro-batch, which also bounds the work lost to an interruption.
MAX_BYTES_PER_TRIGGER = 256 * 2**30


def new_files_reader(
    spark: SparkSession, max_bytes_per_trigger: int
) -> DataStreamReader:
    """Return a stream reader that accepts week-old files, which Spark would skip by default."""
    return spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_trigger, maxFileAge="36500d"
    )
