"""A Bronze area: the manifest, raw files, record table and audit table of one landing zone."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bronzeyard import schemas
from bronzeyard.core.frames import run_concurrently, union_all
from bronzeyard.sources.batch_tables import BatchTable
from bronzeyard.sources.locks import hold_lock
from bronzeyard.sources.raw_files import RawFiles
from bronzeyard.sources.tables import Table, Workspace


class BronzeArea(Workspace):
    """A stateless handle to the tables and files shared by all runs on one root."""

    @cached_property
    def manifest(self) -> Table:
        return self.table("bronze_ingestion_manifest", schemas.MANIFEST)

    @cached_property
    def raw_files(self) -> RawFiles:
        return RawFiles(self.root)

    @cached_property
    def records(self) -> BatchTable:
        return BatchTable(
            self, "bronze_raw_records", schemas.RECORDS, "_ingestion_batch_id"
        )

    @cached_property
    def audit(self) -> BatchTable:
        return BatchTable(
            self, "bronze_ingestion_runs", schemas.AUDIT, "ingestion_batch_id"
        )

    @cached_property
    def rejects(self) -> BatchTable:
        """Feed rows rejected during ingestion, each with its reject reason."""
        return BatchTable(
            self, "bronze_rejected_rows", schemas.REJECTS, "_ingestion_batch_id"
        )

    @cached_property
    def quarantined_lines(self) -> BatchTable:
        """Raw lines that could not be ingested, with their source location and text."""
        return BatchTable(
            self, "bronze_quarantined_lines", schemas.QUARANTINED_LINES, "batch_id"
        )

    @cached_property
    def picked_up_files(self) -> BatchTable:
        """Raw files ingested by a stream, with one row per file and micro-batch that read it."""
        return BatchTable(
            self, "bronze_picked_up_files", schemas.INGESTED_FILES, "batch_id"
        )

    @cached_property
    def archive(self) -> BatchTable:
        """Old deliveries superseded by later ones."""
        return BatchTable(
            self, "bronze_archived_records", schemas.RECORDS, "_ingestion_batch_id"
        )

    @property
    def batch_tables(self) -> list[BatchTable]:
        file_tables = [self.quarantined_lines, self.picked_up_files]
        return [self.records, self.rejects, self.archive, self.audit, *file_tables]

    @contextmanager
    def exclusive(
        self, batch_ids: str | Collection[str] | None = None
    ) -> Iterator[None]:
        """Hold an exclusive lock on the given batches, or on the whole area if none are given."""
        with hold_lock(self.root / "_locks/batches", batch_ids):
            for table in self.batch_tables:
                table.rediscover()
            yield

    def all_records(self) -> DataFrame:
        """Return all active and archived records. The audit table's counts cover both."""
        return self.records.read().unionByName(self.archive.read())

    def records_of(self, batch_ids: DataFrame) -> DataFrame:
        """Return the active and archived records of the given batches."""
        tables = (self.records, self.archive)
        return union_all(table.read_batches(batch_ids) for table in tables)

    def has_records(self, batch_id: str) -> bool:
        """Return whether the batch has any active or archived records."""
        return self.records.has_batch(batch_id) or self.archive.has_batch(batch_id)

    def has_raw_files_or_rejects(self, batch_id: str) -> bool:
        return self.raw_files.has_folders(batch_id) or self.rejects.has_batch(batch_id)

    def has_audit_row(self, batch_id: str) -> bool:
        return self.audit.has_batch(batch_id)

    def import_history(
        self,
        records: DataFrame | None = None,
        audit: DataFrame | None = None,
        manifest: DataFrame | None = None,
    ) -> Self:
        """Copy the tables of another Bronze layer into this one without changing their values."""
        if audit is not None:
            audit = audit.withColumn(
                "raw_record_count", col("raw_record_count").cast("long")
            )
        imports = [
            (self.records, records),
            (self.audit, audit),
            (self.manifest, manifest),
        ]
        copy_tasks = [
            partial(table.append, df) for table, df in imports if df is not None
        ]
        with self.exclusive():
            run_concurrently(self.spark, *copy_tasks)
        return self
