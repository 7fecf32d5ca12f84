"""Command-line interface for scheduled ingestion and maintenance of a Bronze area."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from bronzeyard import plans
from bronzeyard.operators import lifecycle, reconciliation, repair, validation
from bronzeyard.operators.backlog import ingest_backlog, serve_requests
from bronzeyard.operators.ingest import RunSummary, ingest
from bronzeyard.operators.manifest import build_manifest
from bronzeyard.operators.synthetic_load import load_synthetic
from bronzeyard.session import build_session
from bronzeyard.sources.area import BronzeArea
from bronzeyard.sources.inputs import Inputs
from bronzeyard.sources.tables import TABLE_FORMATS
from bronzeyard.streaming import landing

MAX_DISPLAY_ROWS = 50

Job = Callable[[SparkSession, str], DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all functions in ``plans`` that take ``(spark, data_dir)``, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_bronze_area(spark: SparkSession, args: argparse.Namespace) -> BronzeArea:
    return BronzeArea(spark, args.area, args.database, args.table_format)


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _print_summary(summary: RunSummary) -> None:
    print(json.dumps(asdict(summary), default=str))


def _load_registry(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return None if args.keep_manifest else Inputs(spark, args.data).registry


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest both feeds as a single batch. Retries with the same batch ID are idempotent."""
    feeds = Inputs(spark, args.data).feeds
    registry = _load_registry(spark, args)
    run_options = {"batch_id": args.batch_id, "environment": args.environment}
    _print_summary(
        ingest(_get_bronze_area(spark, args), feeds, registry, **run_options)
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each pending batch in the feeds under its own ID, skipping those already loaded."""
    feeds = Inputs(spark, args.data).feeds
    registry = _load_registry(spark, args)
    runs = ingest_backlog(
        _get_bronze_area(spark, args), feeds, registry, environment=args.environment
    )
    _show("Batches", runs)


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each batch listed in the run requests table once."""
    inputs = Inputs(spark, args.data)
    registry = _load_registry(spark, args)
    results = serve_requests(
        _get_bronze_area(spark, args), inputs.run_requests, inputs.feeds, registry
    )
    _show("Requests", results)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally ingest feed files added since the last run with this checkpoint."""
    feeds = Inputs(spark, args.data).watch_feeds()
    registry = _load_registry(spark, args)
    run_options = {"checkpoint": args.checkpoint, "environment": args.environment}
    landing.land_feeds(
        _get_bronze_area(spark, args), feeds, registry, **run_options
    ).awaitTermination()


def _pick_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally ingest raw JSON files added since the last run with this checkpoint."""
    run_options = {"checkpoint": args.checkpoint, "environment": args.environment}
    landing.ingest_raw_files(
        _get_bronze_area(spark, args), args.files, **run_options
    ).awaitTermination()


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite stored batches that the feeds have redelivered."""
    area = _get_bronze_area(spark, args)
    feeds = Inputs(spark, args.data).feeds
    registry = _load_registry(spark, args)
    if args.preview:
        manifest = (
            area.manifest.read() if registry is None else build_manifest(registry)
        )
        _show(
            "Record keys",
            lifecycle.preview_reload(feeds, manifest, area.records.read()),
        )
    else:
        _show(
            "Reloaded",
            lifecycle.reload_stored_batches(area, feeds, registry, args.environment),
        )


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the records and audit rows of every batch written by an environment."""
    batches = lifecycle.roll_back(_get_bronze_area(spark, args), args.environment)
    _show("Rolled back", batches.where("rolled_back"))


def _synthesize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one synthetic batch, using three sample sources unless --data provides a registry."""
    summary = load_synthetic(
        _get_bronze_area(spark, args),
        Inputs(spark, args.data).registry if args.data else None,
        batch_id=args.batch_id,
        environment=args.environment,
        seed=args.seed,
        keep_manifest=args.keep_manifest,
    )
    _print_summary(summary)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show record counts, recent runs and batches that fail reconciliation with the audit log."""
    area = _get_bronze_area(spark, args)
    records = area.records.read()
    audit = area.audit.read()
    _show("Counts", validation.validation_counts(records, area.manifest.read()))
    _show("Runs", validation.recent_runs(audit))
    _show(
        "Batches",
        validation.count_by(records, "_ingestion_batch_id", "raw_record_count"),
    )
    results = reconciliation.reconcile_audit_with_records(audit, area.all_records())
    _show("Faults", results.where("verdict != 'ok'"))


def _tidy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair concurrent or failed loads, optionally archive old records and compact small files."""
    area = _get_bronze_area(spark, args)
    _show("Loaded twice", repair.remove_duplicate_loads(area).where("loads_before > 1"))
    _show("Audit rows added", repair.add_missing_audit_rows(area))
    if args.keep_days is not None:
        lifecycle.archive_superseded(area, timedelta(days=args.keep_days))
    lifecycle.compact_small_files(area)


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined job on a directory of input tables and show or write the result."""
    result = find_jobs()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(args.name, result)


_OPTIONS = {
    "area": {"required": True, "help": "root folder of the Bronze area"},
    "database": {"help": "catalog database that lists the area's tables"},
    "table-format": {"default": "parquet", "choices": TABLE_FORMATS},
    "data": {"required": True, "help": "folder of the input tables"},
    "files": {
        "required": True,
        "help": "folder whose Files/raw the collectors write to",
    },
    "keep-manifest": {"action": "store_true", "help": "obey the stored manifest"},
    "environment": {"help": "stamped on every record; default: synthetic"},
    "batch-id": {"help": "the scheduler's run id; default: a new UUID"},
    "seed": {"help": "equal seeds give equal payloads; default: 42"},
    "checkpoint": {"required": True, "help": "shared folder for the stream's progress"},
    "preview": {
        "action": "store_true",
        "help": "only show what would be gained and lost",
    },
    "keep-days": {"type": int, "help": "archive superseded deliveries this old"},
    "output": {"help": "a new folder for the result, as Parquet"},
}
_AREA_OPTIONS = ["area", "database", "table-format"]
_FEED_OPTIONS = [*_AREA_OPTIONS, "data", "keep-manifest"]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bronzeyard", description=__doc__)
    parser.add_argument(
        "--local", metavar="CORES", help="run on this machine, not on a cluster"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command("ingest", _ingest, *_FEED_OPTIONS, "environment", "batch-id")
    add_command("catch-up", _catch_up, *_FEED_OPTIONS, "environment")
    add_command("serve", _serve, *_FEED_OPTIONS)
    add_command("land", _land, *_FEED_OPTIONS, "environment", "checkpoint")
    add_command(
        "pick-up", _pick_up, *_AREA_OPTIONS, "files", "environment", "checkpoint"
    )
    add_command("reload", _reload, *_FEED_OPTIONS, "environment", "preview")
    rollback_parser = add_command("roll-back", _roll_back, *_AREA_OPTIONS)
    rollback_parser.add_argument(
        "environment", help="the environment whose batches are to go"
    )
    synthesize_parser = add_command(
        "synthesize",
        _synthesize,
        *_AREA_OPTIONS,
        "keep-manifest",
        "environment",
        "batch-id",
        "seed",
    )
    synthesize_parser.add_argument(
        "--data", help="folder that holds the source registry"
    )
    add_command("validate", _validate, *_AREA_OPTIONS)
    add_command("tidy", _tidy, *_AREA_OPTIONS, "keep-days")
    job_parser = add_command("job", _job, "data", "output")
    job_parser.add_argument(
        "name", choices=sorted(find_jobs()), metavar="NAME", help="one of %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _parser().parse_args(argv)
    args.run(spark or build_session(args.local), args)
