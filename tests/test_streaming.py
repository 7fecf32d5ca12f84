"""Tests for streaming jobs with out-of-order data and micro-batches replayed after a crash."""

import os
import time
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.sql.functions import col, when

from bronzeyard import BUYERS, BronzeArea, Feed, ingest, schemas
from bronzeyard.operators.current_state import StateTable
from bronzeyard.operators.lifecycle import compact_small_files
from bronzeyard.operators.reconciliation import reconcile_audit_with_records
from bronzeyard.sources.batch_tables import BatchTable
from bronzeyard.streaming import landing, monitors, opportunities
from bronzeyard.streaming.queries import append_to_folder, await_query
from bronzeyard.streaming.repeats import deduplicate_within_arrow_batches
from bronzeyard.streaming.replay import replay
from tests.support import (
    SimulatedCrash,
    at,
    audit_row,
    crashing,
    make_delivery,
    make_df,
    make_record,
    registry,
    collect_tuples,
)


class FileStreamSource:
    """A Parquet directory that tests append rows to, with a streaming DataFrame that reads it."""

    def __init__(self, spark, path, schema):
        path.mkdir()
        self._spark = spark
        self._path = str(path)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._path)

    def deliver(self, *rows):
        make_df(self._spark, self._schema, rows).coalesce(1).write.parquet(
            self._path, "append"
        )


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@contextmanager
def crashing_after_the_audit():
    upsert = BatchTable.replace_batches

    def upsert_then_crash(*args):
        upsert(*args)
        raise SimulatedCrash("audited")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="audited"
    ):
        patch.setattr(BatchTable, "replace_batches", upsert_then_crash)
        yield


@pytest.mark.parametrize(
    "crash",
    [partial(crashing, BatchTable, "replace_batches"), crashing_after_the_audit],
    ids=["before the audit", "after the audit"],
)
def test_micro_batch_replay_is_idempotent(spark, area, tmp_path, checkpoint, crash):
    source = FileStreamSource(spark, tmp_path / "in", schemas.BUYER_FEED)
    feeds = [Feed(BUYERS, source.stream)]
    start_query = partial(
        landing.land_feeds, area, feeds, registry(spark, "north"), checkpoint=checkpoint
    )
    source.deliver(make_delivery(0, "z"))
    start_query().awaitTermination()
    source.deliver(make_delivery(1, "a"), make_delivery(1, "a"), make_delivery(2, None))
    with crash():
        start_query().awaitTermination()
    compact_small_files(area)
    source.deliver(make_delivery(3, "b"))
    start_query().awaitTermination()

    assert collect_tuples(area.records.read(), "source_record_id") == [
        ("a",),
        ("a",),
        ("b",),
        ("z",),
    ]
    assert (area.raw_files.lines().count(), area.rejects.read().count()) == (4, 1)
    reconciliation_df = reconcile_audit_with_records(
        area.audit.read(), area.records.read()
    )
    assert collect_tuples(reconciliation_df) == [("b1", 4, 1, 4, 1, "ok")]


def test_stream_appends_to_batches_started_by_other_runs(
    spark, area, tmp_path, checkpoint
):
    batches = ["audited late", "unaudited"]
    area.import_history(
        make_df(
            spark, schemas.RECORDS, [make_record("a", batch=batch) for batch in batches]
        ),
        make_df(spark, schemas.AUDIT, [audit_row("audited late", start=at(hours=1))]),
    )
    source = FileStreamSource(spark, tmp_path / "in", schemas.BUYER_FEED)
    feeds = [Feed(BUYERS, source.stream)]
    registry_df = registry(spark, "north")
    for delivery_id in (1, 2):
        source.deliver(
            *[make_delivery(delivery_id, "b", batch=batch) for batch in batches]
        )
        landing.land_feeds(
            area, feeds, registry_df, checkpoint=checkpoint
        ).awaitTermination()
    reconciliation_df = reconcile_audit_with_records(
        area.audit.read(), area.records.read()
    )
    assert collect_tuples(reconciliation_df) == [
        (batch, 3, 1, 3, 1, "ok") for batch in batches
    ]


def test_streams_and_batch_runs_load_different_batches_concurrently(
    spark, area, tmp_path
):
    batches = ["held", "left", "right"]
    registry_df = registry(spark, "north")
    # All three batches share one audit table partition, which both streams have to rewrite.
    area.import_history(
        make_df(
            spark, schemas.RECORDS, [make_record("a", batch=batch) for batch in batches]
        ),
        make_df(spark, schemas.AUDIT, [*map(audit_row, batches)]),
    )

    def start_query(batch: str):
        source = FileStreamSource(spark, tmp_path / batch, schemas.BUYER_FEED)
        source.deliver(make_delivery(1, "b", batch=batch))
        feeds = [Feed(BUYERS, source.stream)]
        return landing.land_feeds(
            area, feeds, registry_df, checkpoint=f"{tmp_path}/{batch}-progress"
        )

    with area.exclusive("held"):
        queries = [start_query("left"), start_query("right")]
        buyers_df = make_df(spark, schemas.BUYER_FEED, [make_delivery(1, "c")])
        ingest(area, [Feed(BUYERS, buyers_df)], registry_df, batch_id="whole")
        assert all(query.awaitTermination(120) for query in queries)
    reconciliation_df = reconcile_audit_with_records(
        area.audit.read(), area.records.read()
    )
    batch_sizes = {"held": 1, "left": 2, "right": 2, "whole": 1}
    assert collect_tuples(reconciliation_df) == [
        (batch, n, 1, n, 1, "ok") for batch, n in batch_sizes.items()
    ]


def test_split_and_old_files_are_ingested_exactly_once(spark, tmp_path, checkpoint):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    area = BronzeArea(small_split_session, str(tmp_path / "area"))
    batch_dir = tmp_path / "in/Files/raw/north/buyers/batch_id=007"
    batch_dir.mkdir(parents=True)

    def write_and_ingest(name, mtime):
        # Synthetic test data in which every tenth line is malformed.
        lines = [
            f'{{"source_record_id":"{name}{n}"}}' if n % 10 else "{"
            for n in range(1, 41)
        ]
        (batch_dir / f"{name}.json").write_text("\n".join(lines))
        os.utime(batch_dir / f"{name}.json", (mtime, mtime))
        landing.ingest_raw_files(
            area, str(tmp_path / "in"), checkpoint=checkpoint
        ).awaitTermination()

    write_and_ingest("new", time.time())
    write_and_ingest("old", time.time() - 400 * 24 * 3600)

    load_counts_df = (
        area.records.read().groupBy("_ingestion_batch_id", "_ingested_at_utc").count()
    )
    assert collect_tuples(load_counts_df, "_ingestion_batch_id", "count") == [
        ("007", 72)
    ]
    assert collect_tuples(area.quarantined_lines.read(), "line_no") == [
        (line_no,) for line_no in (10, 20, 30, 40) for _ in range(2)
    ]


def test_late_row_does_not_overwrite_newer_state(spark, area, tmp_path, checkpoint):
    source = FileStreamSource(spark, tmp_path / "in", schemas.OPPORTUNITY_FEED)
    table = StateTable(area, "current", opportunities.CURRENT_STATE)
    for rows in [
        [make_delivery(5, "a", title="new"), make_delivery(1, "b", title="old")],
        [
            make_delivery(2, "a", title="old"),
            make_delivery(6, "b"),
            make_delivery(7, None),
        ],
    ]:
        source.deliver(*rows)
        query = opportunities.track_current_state(
            table, source.stream, checkpoint=checkpoint
        )
        query.awaitTermination()
    assert collect_tuples(table.read(), "source_record_id", "title") == [
        ("a", "new"),
        ("b", None),
    ]


def test_activity_gap_opens_and_closes(spark, area, tmp_path, checkpoint):
    source = FileStreamSource(spark, tmp_path / "in", schemas.OPPORTUNITY_FEED)
    table = monitors.activity_sessions_table(area)

    def get_gaps_after(*events):
        source.deliver(
            *[
                make_delivery(1, "a", system, received_at_utc=at(hours=h))
                for system, h in events
            ]
        )
        monitors.track_silences(
            table, source.stream, checkpoint=checkpoint
        ).awaitTermination()
        return collect_tuples(monitors.find_activity_gaps(table.read()))

    assert get_gaps_after(("north", 0), ("south", 1), ("south", 7)) == [
        ("north", at(hours=0), None)
    ]
    assert get_gaps_after(("north", 9)) == [("north", at(hours=0), at(hours=9))]


def test_stream_stream_join_evicts_expired_state(spark, tmp_path, checkpoint):
    opportunity_source = FileStreamSource(
        spark, tmp_path / "tenders", schemas.OPPORTUNITY_FEED
    )
    buyer_source = FileStreamSource(spark, tmp_path / "buyers", schemas.BUYER_FEED)

    def make_event(delivery_id, hours):
        return make_delivery(
            delivery_id, "r", buyer_id="b", received_at_utc=at(hours=hours)
        )

    opportunity_source.deliver(
        make_event(1, 0),
        make_event(1, 0),
        make_event(2, 48),
        make_event(3, 49),
        make_event(4, 500),
    )
    buyer_source.deliver(make_event(1, 24), make_event(2, 900))
    pairs_df = opportunities.pair_with_buyers(
        opportunity_source.stream, buyer_source.stream, lanes=2
    )
    query = append_to_folder(pairs_df, str(tmp_path / "pairs"), checkpoint)
    query.awaitTermination()

    result_df = spark.read.parquet(str(tmp_path / "pairs"))
    assert collect_tuples(
        result_df, "opportunity_delivery_id", "buyer_delivery_id"
    ) == [(1, 1), (2, 1)]
    (join_state,) = [
        op for op in query.lastProgress.stateOperators if "Join" in op.operatorName
    ]
    assert join_state.numRowsTotal == 3

    opportunity_source.deliver(make_event(5, 24))
    with pytest.warns(UserWarning, match="1 rows came too far out of order"):
        await_query(append_to_folder(pairs_df, str(tmp_path / "pairs"), checkpoint))


def test_replay_uses_configured_state_partition_count(spark, tmp_path):
    session, queries = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    table = monitors.hourly_arrivals_table(BronzeArea(session, str(tmp_path)))
    feed_df = make_df(
        session, schemas.OPPORTUNITY_FEED, [make_delivery(i, "a") for i in range(90)]
    )

    def start_query(stream, checkpoint):
        queries.append(
            monitors.track_hourly_arrivals(table, stream, checkpoint=checkpoint)
        )
        return queries[-1]

    replay(start_query, [feed_df], feed_df.delivery_id, state_partitions=3)
    assert [query.lastProgress.numInputRows for query in queries] == [30, 30, 30]
    (state_operator,) = queries[-1].lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 3
    assert collect_tuples(table.read(), "on_time_rows") == [(30,), (60,)]


def test_deduplicates_within_arrow_batches_before_shuffle(spark):
    key = when(col("id") % 3 > 0, col("id") % 5).alias("key")
    deduplicated_df = deduplicate_within_arrow_batches(
        spark.range(9_000, numPartitions=2).select(key), ["key"]
    )
    assert collect_tuples(deduplicated_df.groupBy("key").count()) == [
        (key, 2) for key in (None, 0, 1, 2, 3, 4)
    ]


def test_unseen_buyer_gets_minimum_salt_buckets(spark, as_if_large):
    def make_opportunities_df(*buyer_ids):
        rows = [
            make_delivery(n, "o", buyer_id=buyer_id)
            for n, buyer_id in enumerate(buyer_ids)
        ]
        return make_df(spark, schemas.OPPORTUNITY_FEED, rows)

    salt_buckets = opportunities.salt_buckets_by_buyer(
        make_opportunities_df(*["dominant"] * 30, "rare"), at_least=4
    )
    result_df = make_opportunities_df("dominant", "new", "rare").select(
        "buyer_id", salt_buckets.alias("lanes")
    )
    assert collect_tuples(result_df) == [("dominant", 64), ("new", 4), ("rare", 4)]
