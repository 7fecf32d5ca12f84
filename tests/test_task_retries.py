"""Tests that retries after a mid-task failure (e.g. executor loss) never drop or duplicate rows."""

from pyspark import TaskContext
from pyspark.sql.functions import lit

from bronzeyard import BUYERS, Feed, ingest, schemas
from bronzeyard.core.ordering import group_ordered, running_sum
from tests.support import make_delivery, make_df, registry, collect_tuples


def fail_first_attempt(df):
    """Return the rows unchanged, but fail each task's first attempt after half an Arrow batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a failure made up for the test")
            yield batch.slice(len(batch) // 2)

    return df.mapInArrow(inject_failure, df.schema)


def test_ingest_writes_each_row_once_after_task_retry(spark, area):
    rows = [make_delivery(i, f"{i:03d}" if i % 10 else None) for i in range(200)]
    feed = Feed(
        BUYERS, fail_first_attempt(make_df(spark, schemas.BUYER_FEED, rows).coalesce(2))
    )
    run = ingest(area, [feed], registry(spark, "north"))
    expected_ids = [
        (row["source_record_id"],) for row in rows if row["source_record_id"]
    ]
    assert collect_tuples(area.records.read(), "source_record_id") == expected_ids
    assert (
        collect_tuples(area.raw_files.read(BUYERS), "payload.source_record_id")
        == expected_ids
    )
    assert (run.raw_record_count, area.rejects.read().count()) == (180, 20)


def test_skewed_window_numbers_each_row_once_after_task_retry(spark, as_if_large):
    df = spark.range(1000, numPartitions=2).withColumn("key", lit("hot"))
    numbered_df = (
        group_ordered(fail_first_attempt(df), ["key"], ["id"])
        .scan(n=running_sum(lit(1)))
        .rows
    )
    assert collect_tuples(numbered_df, "id", "n") == [(i, i + 1) for i in range(1000)]
