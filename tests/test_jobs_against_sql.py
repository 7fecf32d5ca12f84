"""Compare every job expressible in SQL against DuckDB, using tables with edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from bronzeyard.plans import (
    ingestion,
    maintenance,
    matching,
    quality,
    records,
    reports,
    streams,
)
from tests.support import small_counts_as_large

# These jobs use different code paths on large tables: salted joins, chunked windows, or multiple
# passes or directories.
SIZE_DEPENDENT = [
    streams.stream_bronze_landing,
    streams.stream_opportunity_buyer_join,
    ingestion.bronze_triggered_runs,
    maintenance.repair_double_appends,
    maintenance.reload_preview,
    maintenance.reload_batches,
    maintenance.rollback_environment,
    maintenance.retention_purge,
    matching.duplicate_opportunity_clusters,
    matching.buyer_identity_clusters,
    reports.run_history,
    reports.source_freshness,
    reports.run_health_daily,
    quality.repeated_record_keys,
    quality.orphan_buyer_references,
    quality.record_number_gaps,
    records.record_version_history,
    records.batch_change_summary,
    records.opportunity_buyer_denormalize,
    records.opportunity_buyer_as_of,
]


def run_selected(request, spark, data_dir):
    """Run the jobs for a class's selected tests concurrently, since each is mostly waiting."""
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    jobs = [item.callspec.params["job"] for item in selected_tests]
    run_job = inheritable_thread_target(spark)(
        lambda job: job(spark, data_dir).toArrow()
    )
    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


def test_reports_sort_runs_by_recency_and_batches_by_id(spark, odd_dir):
    ranks = reports.run_history(spark, odd_dir).toArrow()["recency_rank"].to_pylist()
    batch_ids = (
        reports.records_by_batch(spark, odd_dir)
        .toArrow()["_ingestion_batch_id"]
        .to_pylist()
    )
    assert ranks == sorted(ranks)
    assert batch_ids == sorted(batch_ids)
