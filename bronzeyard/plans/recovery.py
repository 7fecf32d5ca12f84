"""Checks on real data that retries, restarts and concurrent runs never duplicate or lose rows."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import astuple
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from bronzeyard import schemas
from bronzeyard.core.frames import create_literal_df, run_concurrently
from bronzeyard.operators.counting import count_rows_by_key
from bronzeyard.operators.ingest import RunSummary, Step, ingest
from bronzeyard.plans import sql_fragments as sql
from bronzeyard.schemas import FEED_KEY, INT, LONG, STRING
from bronzeyard.sources.area import BronzeArea
from bronzeyard.sources.inputs import Inputs


class InjectedFailure(Exception):
    """Raised to simulate a crash at a chosen step of a run."""


def run_until(last_step: Step, run: Callable[..., object]) -> None:
    """Call ``run`` with an ``on_step`` hook that aborts it once ``last_step`` is committed."""

    def inject_failure(step: Step) -> None:
        if step is last_step:
            raise InjectedFailure(step.value)

    with suppress(InjectedFailure):
        run(on_step=inject_failure)


def _run_attempt(
    inputs: Inputs, area: BronzeArea, batch_id: str, **options
) -> RunSummary:
    """Run ingestion with a new ``BronzeArea`` instance so that it sees only persisted state."""
    reopened_area = BronzeArea(inputs.spark, area.root.path, area.database)
    return ingest(
        reopened_area, inputs.feeds, inputs.registry, batch_id=batch_id, **options
    )


def _crash_and_restart(step: Step, inputs: Inputs) -> BronzeArea:
    area = BronzeArea.scratch(inputs.spark)
    attempt = partial(_run_attempt, inputs, area, "run-001")
    run_until(step, attempt)
    attempt()
    return area


def _row_count_subquery(df: DataFrame, name: str) -> Column:
    return df.agg(count("*")).scalar().alias(name)


def count_area_rows(area: BronzeArea) -> DataFrame:
    """Return a single row with the area's record, raw line and audit row counts."""
    return count_rows_by_key(
        [],
        stored_records=area.records.read(),
        raw_lines=area.raw_files.lines(),
        audit_rows=area.audit.read(),
    )


def bronze_ingest_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a batch, retry it with a space-padded ID, load another; count rows after each run."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark)
    rows = []
    for run_number, batch_id in enumerate(["run-001", " run-001 ", "run-002"], start=1):
        run = _run_attempt(inputs, area, batch_id)
        row_counts = count_area_rows(area).first()
        reported_counts = (run.manifest_row_count, run.raw_record_count)
        rows.append(
            (
                run_number,
                run.ingestion_batch_id,
                run.status,
                *reported_counts,
                *row_counts,
            )
        )
    schema = schemas.columns(
        run_number=INT,
        ingestion_batch_id=STRING,
        status=STRING,
        manifest_row_count=LONG,
        raw_record_count=LONG,
        stored_records=LONG,
        raw_lines=LONG,
        audit_rows=LONG,
    )
    return create_literal_df(spark, rows, schema)


ROW_COUNTS_AFTER_EACH_RUN_SQL = f"""
WITH {sql.FEED_ROWS}
SELECT run_number, ingestion_batch_id,
    if(run_number = 2 AND n > 0, 'SkippedAlreadyLoaded', 'Succeeded') AS status,
    (SELECT 2 * count(*) FROM source_registry) AS manifest_row_count, n AS raw_record_count,
    n * batches AS stored_records, n * batches AS raw_lines, batches::BIGINT AS audit_rows
FROM (
    SELECT *, (SELECT count(*) FROM feed_rows WHERE accepted) AS n
    FROM (VALUES (1, 'run-001', 1), (2, 'run-001', 1), (3, 'run-002', 2))
        AS runs(run_number, ingestion_batch_id, batches)
)
"""


def bronze_restart_after_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a run that crashed after writing only raw files; count lines and records per feed."""
    area = _crash_and_restart(Step.RAW_FILES, Inputs(spark, data_dir))
    audit = area.audit.read()
    return count_rows_by_key(
        FEED_KEY, raw_lines=area.raw_files.lines(), stored_records=area.records.read()
    ).select(
        "*",
        audit.agg(F.min("status")).scalar().alias("status"),
        _row_count_subquery(audit, "audit_rows"),
    )


FEED_COUNTS_AFTER_RESTART_SQL = f"""
WITH {sql.FEED_ROWS}
SELECT source_system, entity_type, count(*) AS raw_lines, count(*) AS stored_records,
    'Succeeded' AS status, 1::BIGINT AS audit_rows
FROM feed_rows WHERE accepted GROUP BY source_system, entity_type
"""


def bronze_restart_before_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a run that crashed before its audit write; return audit rows with stored counts."""
    area = _crash_and_restart(Step.RECORDS, Inputs(spark, data_dir))
    return area.audit.read().select(
        "ingestion_batch_id",
        "source_environment",
        col("manifest_row_count").cast("long"),
        "raw_record_count",
        "status",
        "is_synthetic",
        _row_count_subquery(area.records.read(), "stored_records"),
        _row_count_subquery(area.raw_files.lines(), "raw_lines"),
    )


AUDIT_AFTER_RESTART_SQL = f"""
WITH {sql.FEED_ROWS}
SELECT 'run-001' AS ingestion_batch_id, 'synthetic' AS source_environment,
    (SELECT 2 * count(*) FROM source_registry) AS manifest_row_count,
    count(*) AS raw_record_count, if(count(*) > 0, 'SkippedAlreadyLoaded', 'Succeeded') AS status,
    true AS is_synthetic, count(*) AS stored_records, count(*) AS raw_lines
FROM feed_rows WHERE accepted
"""


def concurrent_batch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concurrently ingest one batch twice and another once; return run and row counts per batch."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark)
    attempts = [
        partial(_run_attempt, inputs, area, batch_id)
        for batch_id in ("run-001", "run-001", "run-002")
    ]
    runs = create_literal_df(
        spark, list(map(astuple, run_concurrently(spark, *attempts))), schemas.AUDIT
    )
    batch_col = "ingestion_batch_id"
    counts = count_rows_by_key(
        [batch_col],
        runs_succeeded=runs.where(col("status") == schemas.SUCCEEDED),
        runs_skipped=runs.where(col("status") == schemas.SKIPPED),
        stored_records=area.records.read().withColumnRenamed(
            "_ingestion_batch_id", batch_col
        ),
        raw_lines=area.raw_files.lines().withColumnRenamed("batch_id", batch_col),
        audit_rows=area.audit.read(),
    )
    return counts.withColumns(
        {c: col(c).cast("int") for c in ("runs_succeeded", "runs_skipped")}
    )


BATCHES_AFTER_CONCURRENT_RUNS_SQL = f"""
WITH {sql.FEED_ROWS}
SELECT ingestion_batch_id, if(n > 0, 1, runs) AS runs_succeeded,
    runs - runs_succeeded AS runs_skipped, n AS stored_records, n AS raw_lines,
    1::BIGINT AS audit_rows
FROM (
    SELECT *, (SELECT count(*) FROM feed_rows WHERE accepted) AS n
    FROM (VALUES ('run-001', 2), ('run-002', 1)) AS batches(ingestion_batch_id, runs)
)
"""
