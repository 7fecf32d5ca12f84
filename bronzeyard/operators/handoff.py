"""Exactly-once handoff of completed batches to the downstream layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bronzeyard.core.scratch import materialize, workspace
from bronzeyard.core.skew import look_up
from bronzeyard.sources.batch_tables import BatchTable

_BATCH_ID_COLUMN = "_ingestion_batch_id"


def copy_completed_batches(
    target: BatchTable, records: DataFrame, audit: DataFrame
) -> DataFrame:
    """Copy completed batches missing from the target, regardless of age, and return their ids.

    A batch is complete when its record count equals the highest count in its audit rows. Progress
    is read from the target alone and batches are appended atomically, so an interrupted copy is
    safe to retry. Copies into the same target must not run concurrently.
    """
    audit_by_batch = audit.groupBy(col("ingestion_batch_id").alias(_BATCH_ID_COLUMN))
    copied_ids = target.read().select(_BATCH_ID_COLUMN).distinct()
    with workspace(target.spark) as scratch:
        pending_batches = scratch.store(
            audit_by_batch.agg(F.max("raw_record_count").alias("claimed")).join(
                copied_ids, _BATCH_ID_COLUMN, "anti"
            )
        )
        batch_counts = (
            look_up(records, pending_batches, [_BATCH_ID_COLUMN], "inner")
            .groupBy(_BATCH_ID_COLUMN, "claimed")
            .count()
        )
        completed_ids = materialize(
            batch_counts.where("count = claimed").select(_BATCH_ID_COLUMN)
        )
    target.append(look_up(records, completed_ids, [_BATCH_ID_COLUMN], "semi"))
    return completed_ids
