"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from bronzeyard.core.folders import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="bronzeyard-"))
    return context.getCheckpointDir()


def _get_app_scratch_dir(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/bronzeyard/{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, grouped by application for cleanup after it ends."""
    return f"{_get_app_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate the DataFrame once, write it to shared scratch storage and read it back.

    The result is unaffected by executor loss or later changes to its inputs. Spark also gets
    accurate size statistics, so it broadcasts the result in joins exactly when it is small enough.
    """
    return _write_and_read_back(
        rows, new_scratch_path(rows.sparkSession, "rows"), rows.sparkSession
    )


@contextmanager
def held_briefly(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit so streaming jobs don't accumulate them.

    ``reader`` is the session used to read the data back. It defaults to the DataFrame's session.
    """
    spark = reader or rows.sparkSession
    with Folder(spark, _get_app_scratch_dir(spark)).temporary_child(
        "rows-"
    ) as temp_dir:
        yield _write_and_read_back(rows, temp_dir.path, spark)


@dataclass(frozen=True)
class ScratchSpace:
    """Storage for the intermediate results of one computation. See ``workspace``."""

    _folder: Folder

    def store(self, rows: DataFrame) -> DataFrame:
        return _write_and_read_back(
            rows, (self._folder / uuid4().hex).path, rows.sparkSession
        )

    def store_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        observation = Observation()
        stored_df = self.store(rows.observe(observation, count("*").alias("rows")))
        return stored_df, observation.get["rows"]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield scratch space that is deleted on exit. ``materialize`` the result before exiting.

    Enables shuffle file cleanup, since a step's shuffle files are never read once it is stored.
    """
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Folder(spark, _get_app_scratch_dir(spark)).temporary_child(
            "steps-"
        ) as temp_dir:
            yield ScratchSpace(temp_dir)
    finally:
        if original_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)


def _write_and_read_back(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)
