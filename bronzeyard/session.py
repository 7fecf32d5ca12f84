"""Default SparkSession setup. The library also works with any existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Runs and micro-batches reuse more distinct plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
_CLUSTER_CONFIG = {
    # Streaming state has one entry per record or version, which outgrows executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOCAL_CONFIG = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    # Directory creation dominates local write time, so even small writes should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
    # Avoid the checksum file that Hadoop's default local file system writes for every file.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(
    local_cores: int | str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the ``spark-submit`` cluster, or locally if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("bronzeyard").config(map=_COMMON_CONFIG)
    if local_cores is None:
        builder = builder.config(map=_CLUSTER_CONFIG)
    else:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_CONFIG)
    return builder.config(map=dict(settings or {})).getOrCreate()
