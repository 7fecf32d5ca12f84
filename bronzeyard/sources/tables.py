"""Catalog tables with a declared schema, and idempotent write operations for them."""

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import batched
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from bronzeyard.core.folders import Folder
from bronzeyard.core.frames import load_into_memory, create_literal_df
from bronzeyard.core.scratch import new_scratch_path
from bronzeyard.sources.locks import hold_lock
from bronzeyard.sources.schema_guard import check_columns, check_not_null

DELTA = "delta"
TABLE_FORMATS = ("parquet", "orc", DELTA)

_DROPPING = "_DROPPING"
_READY = "_READY"
_INSTALLED = "_INSTALLED"
_WITH_SCHEMA = "_WITH_SCHEMA"
_PARTITIONS_PER_STATEMENT = 500


class Workspace:
    """A catalog database whose tables are stored under ``root/Tables``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        table_format: str = "parquet",
    ):
        if table_format not in TABLE_FORMATS:
            raise ValueError(f"the table format must be one of {TABLE_FORMATS}")
        extensions = spark.conf.get("spark.sql.extensions", None) or ""
        if table_format == DELTA and "DeltaSparkSessionExtension" not in extensions:
            raise ValueError(
                "the format delta needs a session in which Delta Lake is set up"
            )
        self.spark = spark
        self.root = Folder(spark, root)
        path_hash = hashlib.sha256(self.root.path.encode()).hexdigest()[:16]
        self.database = _identifier(database or f"bronze_{path_hash}")
        self.table_format = table_format
        location = f"{self.root.path}/Tables"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION ?", [location]
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty workspace in the cluster's shared scratch directory."""
        return cls(
            spark, new_scratch_path(spark, "workspace"), f"scratch_{uuid4().hex}"
        )

    def table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> "Table":
        """Declare a table. It is created by the first write."""
        table_cls = DeltaTable if self.table_format == DELTA else Table
        return table_cls(self, name, schema, partition_by)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table with ``df`` and read it back."""
        table = self.table(name, df.schema)
        table.overwrite(df)
        return table.read()

    def store_with_quarantine(
        self,
        name: str,
        df: DataFrame,
        is_sound: Column,
        columns: Sequence[str],
        quarantine_columns: Sequence[str],
    ) -> tuple[DataFrame, DataFrame]:
        """Overwrite a derived table and ``<name>_quarantine``, and read both back.

        One job writes both as sibling partition directories, so ``df`` is computed only once.
        Delta workspaces use Parquet here, since a Delta partition can't be a table of its own.
        """
        file_format = "parquet" if self.table_format == DELTA else self.table_format
        table_dir, is_sound = (
            self.root / f"Tables/{_identifier(name)}",
            is_sound.eqNullSafe(True),
        )
        shared_cols = [
            col(column) for column in columns if column in quarantine_columns
        ]
        exclusive_cols = [
            when(is_sound == (column in columns), col(column)).alias(column)
            for column in sorted(set(columns) ^ set(quarantine_columns))
        ]
        writer = df.select(
            *shared_cols, *exclusive_cols, is_sound.alias("sound")
        ).write.partitionBy("sound")
        writer.save(
            table_dir.path, file_format, "overwrite", partitionOverwriteMode="static"
        )

        def register_table(
            table_name: str, location: Folder, cols: Sequence[str]
        ) -> DataFrame:
            location.create()
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
            schema = df.select(*cols).schema.toNullable()
            return self.spark.catalog.createTable(
                table_name, location.path, file_format, schema
            )

        table_name = f"{self.database}.{name}"
        return (
            register_table(table_name, table_dir / "sound=true", columns),
            register_table(
                f"{table_name}_quarantine",
                table_dir / "sound=false",
                quarantine_columns,
            ),
        )

    def new_path(self, folder: str) -> str:
        """Return a unique path under a workspace directory for non-table data."""
        return f"{self.root.path}/{folder}/{uuid4().hex}"


class Table:
    """A table in a workspace. Reading a missing table returns an empty DataFrame.

    Partition values, if any, must be simple strings that need no escaping in a path.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: StructType,
        partition_by: str | None,
    ):
        self.spark = workspace.spark
        self.name = f"{workspace.database}.{_identifier(name)}"
        self.schema = schema
        self._partition_by = partition_by and _identifier(partition_by)
        self._format = workspace.table_format
        self._folder = workspace.root / f"Tables/{name}"
        self._staging = workspace.root / f"_staging/{name}"
        self._locks = workspace.root / "_locks/tables"

    def exists(self) -> bool:
        """Return whether the table has been created, in this session or an earlier one."""
        is_registered = self._is_registered()
        if (
            not is_registered and self._folder.exists()
        ) or self._interrupted_rewrites():
            with self._writing():
                return self._is_registered()
        return is_registered

    def read(self) -> DataFrame:
        """Read the table. Materialize the result if it must stay valid after a later write."""
        if not self.exists():
            return create_literal_df(self.spark, [], self.schema)
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def rediscover(self) -> None:
        """Recover partitions added by other sessions when using an in-memory catalog."""
        is_in_memory = (
            self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        if is_in_memory and self._is_registered():
            with self._writing():
                self.spark.catalog.recoverPartitions(self.name)

    def partitions(self) -> list[str]:
        """Return the partition values using only catalog metadata."""
        if not self.exists():
            return []
        partition_specs = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [spec.partition("=")[2] for (spec,) in partition_specs]

    def read_partitions(self, values: Sequence[str]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        return self.read().where(col(self._partition_by).isin(list(values)))

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so small partitions get one file and large ones get several."""
        return df.hint("rebalance", self._partition_by) if self._partition_by else df

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. Any schema violation rejects the whole write."""
        check_columns(df, self.schema)
        check_not_null(df, self.schema)
        with self._writing():
            self._create()
            self._insert(df, overwrite=False)

    def overwrite(self, df: DataFrame, keeping: Column | None = None) -> None:
        """Overwrite the data and schema with ``df``, retaining existing rows matching ``keeping``.

        This is all or nothing, like ``rewrite``. A null in a non-nullable column fails the write
        and leaves the table unchanged.
        """
        if self._partition_by:
            raise ValueError(
                f"{self.name} is partitioned; replace its partitions instead"
            )
        check_not_null(df, self.schema)
        with self._writing():
            if not self._is_registered():
                self._replace_whole(df)
                return
            if keeping is not None:
                retained_df = self.read().where(keeping)
                df = df.unionByName(retained_df, allowMissingColumns=True).select(
                    *df.columns
                )
            self._stage_and_install(df, with_schema=True)

    def snapshot(self) -> DataFrame:
        """Load a config table into memory, isolated from in-progress and later writes."""
        with self._writing():
            return load_into_memory(self.read())

    def replace_partitions(self, df: DataFrame, regroup: bool = True) -> int:
        """Overwrite the partitions present in ``df`` and return the number of rows written.

        The write is idempotent, each new partition appears atomically, and different partitions
        can be written concurrently. Pass ``regroup=False`` to avoid a shuffle when the rows are
        already clustered by partition.
        """
        if not self._partition_by:
            raise ValueError(f"{self.name} has no partitions")
        check_columns(df, self.schema)
        with self._writing():
            self._prepare_overwrite()
        observation = Observation()
        df = self.regrouped(df) if regroup else df
        self._insert(df.observe(observation, count("*").alias("rows")), overwrite=True)
        return observation.get["rows"]

    def rewrite(
        self, df: DataFrame, dropping: Sequence[str] = (), regroup: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop those listed in ``dropping``.

        An unpartitioned table is overwritten entirely. ``df`` may derive from this table, as it is
        fully staged first. If the run fails after staging, the next access completes the rewrite.
        """
        check_columns(df, self.schema)
        with self._writing():
            self._stage_and_install(self.regrouped(df) if regroup else df, dropping)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``, rewriting only the affected partitions.

        Keys must be unique in ``df`` and determine the partition. ``df`` is evaluated repeatedly.
        """
        check_columns(df, self.schema)
        with self._writing():
            affected_partitions = df.select(self._partition_by).distinct().collect()
            existing_df = self.read_partitions(
                [value for (value,) in affected_partitions]
            )
            merged_df = existing_df.join(df, list(keys), "anti").unionByName(df)
            self._stage_and_install(self.regrouped(merged_df))

    @contextmanager
    def _writing(self) -> Iterator[None]:
        """Hold the write lock, first registering existing files and finishing pending rewrites."""
        with hold_lock(self._locks, self._folder.name):
            if self._is_unregistered():
                self._register_existing_files()
            for staging_dir in self._interrupted_rewrites():
                self._create()
                self._install(staging_dir)
                staging_dir.write_note(_INSTALLED)
            yield

    def _is_registered(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _is_unregistered(self) -> bool:
        """Return whether files remain from an earlier session whose catalog wasn't persisted."""
        return not self._is_registered() and self._folder.exists()

    def _definition(self) -> str:
        partition_clause = (
            f"PARTITIONED BY ({self._partition_by})" if self._partition_by else ""
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toNullable().toDDL()}) "
            f"USING {self._format} OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause}"
        )

    def _create(self) -> None:
        if not self._is_registered():
            self.spark.sql(self._definition())

    def _register_existing_files(self) -> None:
        self.spark.sql(f"{self._definition()} LOCATION ?", [self._folder.path])
        if self._partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def _describe(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )

    def _prepare_overwrite(self) -> None:
        """Create the table, or verify that a partition overwrite won't erase other partitions."""
        if self._partition_by and self._is_registered():
            metadata = self._describe()
            if metadata.get("partition_columns") != [self._partition_by]:
                raise ValueError(
                    f"{self.name} is not partitioned by {self._partition_by}"
                )
            if (
                metadata.get("storage_properties", {}).get("partitionOverwriteMode")
                != "dynamic"
            ):
                raise ValueError(
                    f"{self.name} lacks the option partitionOverwriteMode 'dynamic'"
                )
        self._create()

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        df.select(*self.spark.table(self.name).columns).write.insertInto(
            self.name, overwrite
        )

    def _replace_whole(self, df: DataFrame) -> None:
        df.write.saveAsTable(
            self.name, self._format, "overwrite", path=self._folder.path
        )

    def _drop_partitions(self, values: Sequence[str]) -> None:
        partition_spec = f"PARTITION ({self._partition_by} = ?)"
        if values and self._describe()["type"] != "MANAGED":
            # External tables keep dropped partitions' files, so re-registering would restore them.
            empty_df = create_literal_df(self.spark, [], self.schema).drop(
                self._partition_by
            )
            truncate_sql = f"INSERT OVERWRITE {self.name} {partition_spec} SELECT * FROM {{nothing}}"
            for value in values:
                self.spark.sql(truncate_sql, [value], nothing=empty_df)
        for group in batched(values, _PARTITIONS_PER_STATEMENT):
            partition_specs = ", ".join([partition_spec] * len(group))
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {partition_specs}", list(group)
            )

    def _stage_and_install(
        self, df: DataFrame, dropping: Sequence[str] = (), with_schema: bool = False
    ) -> None:
        if not with_schema:
            self._prepare_overwrite()
        with self._staging.temporary_child(keep_on_error=True) as staging_dir:
            df.write.parquet(staging_dir.path)
            if with_schema:
                staging_dir.write_note(_WITH_SCHEMA, df.schema.toDDL())
            else:
                staging_dir.write_note(_DROPPING, json.dumps(list(dropping)))
            with staging_dir.temporary_child(_READY, keep_on_error=True) as marker:
                staging_dir.write_note(marker.name)
                self._install(staging_dir)

    def _install(self, staging_dir: Folder) -> None:
        if (staging_dir / _WITH_SCHEMA).exists():
            schema_ddl = staging_dir.read_note(_WITH_SCHEMA)
            self._replace_whole(
                self.spark.read.schema(schema_ddl).parquet(staging_dir.path)
            )
            return
        self._insert(
            self.spark.read.schema(self.schema).parquet(staging_dir.path),
            overwrite=True,
        )
        self._drop_partitions(json.loads(staging_dir.read_note(_DROPPING)))

    def _interrupted_rewrites(self) -> list[Folder]:
        def is_pending(staging_dir: Folder) -> bool:
            names = staging_dir.children()
            return _INSTALLED not in names and any(
                name.startswith(_READY) for name in names
            )

        return list(
            filter(is_pending, (self._staging / n for n in self._staging.children()))
        )


class DeltaTable(Table):
    """A Delta Lake table, whose partitions are tracked by the transaction log, not the catalog."""

    def rediscover(self) -> None:
        """Do nothing, since every read gets its partitions from the transaction log."""

    def partitions(self) -> list[str]:
        return [
            value
            for (value,) in self.read().select(self._partition_by).distinct().collect()
        ]

    def _register_existing_files(self) -> None:
        self.spark.catalog.createTable(self.name, self._folder.path, DELTA)

    def _prepare_overwrite(self) -> None:
        self._create()
        partition_cols = (
            self.spark.sql(f"DESCRIBE DETAIL {self.name}").first().partitionColumns
        )
        if self._partition_by and partition_cols != [self._partition_by]:
            raise ValueError(f"{self.name} is not partitioned by {self._partition_by}")

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        writer = df.select(*self.spark.table(self.name).columns).writeTo(self.name)
        if not overwrite:
            writer.append()
        elif self._partition_by:
            writer.overwritePartitions()
        else:
            writer.overwrite(lit(True))

    def _replace_whole(self, df: DataFrame) -> None:
        df.write.saveAsTable(self.name, DELTA, "overwrite", overwriteSchema=True)

    def _drop_partitions(self, values: Sequence[str]) -> None:
        for group in batched(values, _PARTITIONS_PER_STATEMENT):
            predicate = f"{self._partition_by} IN ({', '.join('?' * len(group))})"
            self.spark.sql(f"DELETE FROM {self.name} WHERE {predicate}", list(group))


def _identifier(name: str) -> str:
    if not re.fullmatch("[a-z_][a-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain lower-case SQL name")
    return name
