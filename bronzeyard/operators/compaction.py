"""Compaction of many small raw files into a few large Parquet archives."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    count_distinct,
    octet_length,
    pmod,
    xxhash64,
)

from bronzeyard import schemas
from bronzeyard.core.frames import get_shuffle_partitions
from bronzeyard.core.scratch import materialize
from bronzeyard.core.skew import look_up
from bronzeyard.schemas import FEED_KEY
from bronzeyard.sources.raw_files import FOLDER_KEY

TEXT_BYTES_PER_FILE = 512 * 2**20

_VERIFICATION_COLUMNS = ["line_count", "text_bytes", "checksum"]


def compact_lines(
    lines: DataFrame, archive_path: str, text_bytes_per_file: int = TEXT_BYTES_PER_FILE
) -> DataFrame:
    """Write the lines and their lineage to a new archive, verify it, and return summary statistics.

    Each source and entity type is distributed evenly over a number of files based on its size. The
    original files are left in place, and an existing archive is never overwritten.
    """
    spark = lines.sparkSession
    lines = lines.select(*schemas.FILE_LINES.names, *FOLDER_KEY)
    expected = materialize(lines.groupBy(*FEED_KEY).agg(*_verification_aggregates()))
    total_bytes = expected.agg(F.sum("text_bytes")).first()[0] or 0

    file_counts = expected.select(
        *FEED_KEY, ceil(col("text_bytes") / text_bytes_per_file).alias("n")
    )
    # Give a directory's files consecutive partition ids, so no task merges two of them into one.
    base_partition = F.abs(F.hash(*FEED_KEY) % 2**30)
    partition_id = (
        base_partition + pmod(xxhash64("file_path", "line_no"), col("n"))
    ).cast("int")
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(total_bytes / text_bytes_per_file)
    )
    (
        look_up(lines, file_counts, FEED_KEY, "inner")
        .repartitionById(num_partitions, partition_id)
        .drop("n")
        .sortWithinPartitions(*FEED_KEY, "file_path", "line_no")
        .write.partitionBy(*FEED_KEY)
        .parquet(archive_path, compression="zstd")
    )

    archived = spark.read.schema(lines.schema).parquet(archive_path)
    actual = materialize(_describe(archived))
    join_keys = [*FEED_KEY, *_VERIFICATION_COLUMNS]
    mismatch = expected.join(actual, join_keys, "anti").first()
    if mismatch:
        raise RuntimeError(
            f"the archive at {archive_path} doesn't match its input: {mismatch}"
        )
    return actual.drop("checksum")


def _verification_aggregates() -> list[Column]:
    return [
        count("*").alias("line_count"),
        F.sum(octet_length("line_text")).alias("text_bytes"),
        bit_xor(xxhash64(*schemas.FILE_LINES.names)).alias("checksum"),
    ]


def _describe(archived: DataFrame) -> DataFrame:
    archive_file = col("_metadata.file_name").alias("archive_file")
    file_stats = archived.groupBy(*FOLDER_KEY, "file_path", archive_file).agg(
        *_verification_aggregates()
    )
    return file_stats.groupBy(*FEED_KEY).agg(
        count_distinct("batch_id").alias("batches"),
        count_distinct("file_path").alias("files_before"),
        F.sum("line_count").alias("line_count"),
        F.sum("text_bytes").alias("text_bytes"),
        count_distinct("archive_file").alias("files_after"),
        bit_xor("checksum").alias("checksum"),
    )
