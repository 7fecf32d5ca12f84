"""Tables whose rows are loaded, looked up and deleted by batch.

One partition per batch suits large batches, but many small batches cause a small-files problem.
Partitions are therefore named by a prefix of the hashed batch id. A large batch uses the full hash
and gets its own partition; small batches written together share a prefix just long enough to stay
near the target partition size. Either way, a lookup by batch id can prune to a few partitions.

The partition name ends with the load id, so retrying a load overwrites its earlier output.
"""

import hashlib
import math
from collections.abc import Collection, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    every,
    explode,
    isnull,
    left,
    lit,
    sha2,
    some,
    when,
)
from pyspark.sql.types import StructType

from bronzeyard import schemas
from bronzeyard.core.scratch import held_briefly
from bronzeyard.core.skew import look_up
from bronzeyard.sources.locks import hold_lock
from bronzeyard.sources.marking import (
    MATCHES,
    POSITION_COLUMNS,
    MarkedRows,
    mark_by_key,
    marked_in_parquet,
    with_position,
)
from bronzeyard.sources.schema_guard import (
    check_columns,
    check_not_null,
    required_timestamp_columns,
)
from bronzeyard.sources.tables import Workspace

FOLDER = "_folder"
ROWS_PER_FOLDER = 2_000_000
_HASH_DIGITS = 32
# A shared prefix of up to six hex digits is enough for 3e13 rows in one load.
_PREFIX_LENGTHS = (*range(7), _HASH_DIGITS)
_WHOLE_BATCH = "whole"


def micro_batch_load_id(stream_id: str, number: int) -> str:
    """Return the load id for a stream's micro-batch. The ids sort in micro-batch order."""
    return f"{stream_id}_{number:012d}"


def get_stream_id(load_id: str) -> str:
    """Return the load's stream id, or an empty string if the load is not a micro-batch."""
    return load_id.rpartition("_")[0]


@dataclass(frozen=True)
class Selection:
    """Marked rows of some partitions, with materialized counts by batch, partition and flag."""

    folders: list[str]
    marked: MarkedRows
    tally: DataFrame


class BatchTable:
    """A catalog table with the declared columns, partitioned by an internal ``_folder`` column."""

    def __init__(
        self, workspace: Workspace, name: str, schema: StructType, batch_column: str
    ):
        storage_schema = schemas.concat_schemas(
            schema, schemas.columns(**{FOLDER: schemas.STRING})
        )
        self._table = workspace.table(name, storage_schema, FOLDER)
        self._batch = batch_column
        self._locks = workspace.root / f"_locks/rewrites/{name}"
        self.spark, self.name, self.schema = workspace.spark, self._table.name, schema
        self._is_parquet = workspace.table_format == "parquet"
        self._times = required_timestamp_columns(schema)

    def exists(self) -> bool:
        return self._table.exists()

    def rediscover(self) -> None:
        self._table.rediscover()

    def undisturbed(self) -> AbstractContextManager[None]:
        """Lock out deletes, which rewrite partitions that other runs' batches may share."""
        return hold_lock(self._locks)

    def read(self) -> DataFrame:
        """Read all rows. Materialize the result if it is needed after a later table write."""
        return self._table.read().drop(FOLDER)

    def read_located(self) -> DataFrame:
        """Like ``read``, but add ``POSITION_COLUMNS`` for Parquet. A rewrite invalidates them."""
        if self._is_parquet and self.exists():
            return with_position(self._table.read()).drop(FOLDER)
        return self.read()

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read one batch, scanning only the partitions that can contain it."""
        # Literal prefix filters can be pushed down to the metastore for partition pruning.
        digest = hashlib.sha256(batch_id.encode()).hexdigest()
        folder = col(FOLDER)
        has_prefix = reduce(
            or_, [folder.startswith(f"{digest[:n]}-") for n in _PREFIX_LENGTHS]
        )
        return (
            self._table.read()
            .where(has_prefix & (col(self._batch) == batch_id))
            .drop(FOLDER)
        )

    def has_batch(self, batch_id: str) -> bool:
        """Return whether the batch has any rows. The scan stops at the first match."""
        if not self.exists():
            return False
        with self.undisturbed():
            return not self.read_batch(batch_id).isEmpty()

    def read_batches(
        self, batch_ids: DataFrame, exclude_loads: Collection[str] = ()
    ) -> DataFrame:
        """Read the given batches. ``batch_ids`` is one column of distinct ids, evaluated twice."""
        batch_ids = batch_ids.toDF(self._batch)
        df = self._table.read_partitions(
            self._folders_in_reach(batch_ids, exclude_loads)
        )
        return look_up(df, batch_ids, [self._batch], "semi").select(*self.schema.names)

    def folders(self) -> list[str]:
        """Return the table's partition names."""
        return self._table.partitions()

    def loads(self) -> set[str]:
        """Return the ids of the loads that have rows in the table, without scanning data."""
        return set(map(_get_folder_load_id, self.folders()))

    def put(self, df: DataFrame, is_one_batch: bool = False) -> int:
        """Write complete batches, overwriting one partition per batch, and return the row count."""
        folder = concat(_hash_batch_id(col(self._batch)), lit(f"-{_WHOLE_BATCH}"))
        output_df = df.withColumn(FOLDER, folder)
        return self._table.replace_partitions(output_df, regroup=not is_one_batch)

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows from any batches. A schema violation rejects the entire write.

        Appending the same rows under the same ``load_id`` is idempotent.
        """
        check_columns(df, self.schema)
        self._append(df, self._tally(df), load_id)

    def _append(
        self,
        df: DataFrame,
        counts: DataFrame,
        load_id: str | None = None,
        grouped_digits: int = 0,
    ) -> None:
        """Append rows already clustered by the first ``grouped_digits`` batch hash digits."""
        sizes = self._sizes(counts)
        null_counts = {name: sum(size[name] for size in sizes) for name in self._times}
        check_not_null(df, self.schema, counted=null_counts)
        folder, prefix_length = self._choose_folders(sizes, load_id)
        output_df = df.withColumn(FOLDER, folder)
        self._table.replace_partitions(
            output_df, regroup=prefix_length > grouped_digits
        )

    @contextmanager
    def selected(self, keys: DataFrame) -> Iterator[Selection]:
        """Mark and count the matching rows once, for reuse by ``copy_to`` and then ``delete``.

        Other deletes are blocked until the context exits.
        """
        with self.undisturbed():
            folders = self._folders_in_reach(keys)
            with self._marked(folders, keys) as marked:
                with held_briefly(self._tally(marked.rows, FOLDER, MATCHES)) as counts:
                    yield Selection(folders, marked, counts)

    def copy_to(self, target: "BatchTable", selection: Selection) -> None:
        """Append the ``selected`` rows to another table with the same schema and batch column."""
        marked = selection.marked
        is_match = col(MATCHES)
        prefix_lengths = (
            [len(_get_folder_prefix(folder)) for folder in selection.folders]
            if marked.by_file
            else []
        )
        matched_df = marked.rows.where(is_match).select(*self.schema.names)
        counts = self._sum_by_batch(
            selection.tally.where(is_match).drop(FOLDER, MATCHES)
        )
        target._append(
            matched_df, counts, grouped_digits=min(prefix_lengths, default=0)
        )

    def delete(
        self, keys: DataFrame | Selection, replacement: DataFrame | None = None
    ) -> None:
        """Delete matching rows and insert any replacement rows in one crash-safe operation.

        Unless it is a ``Selection``, ``keys`` must include the batch column and have no duplicate
        rows, and is evaluated several times. Fully matched partitions are dropped, partially
        matched partitions are rewritten, and the rest are left untouched.
        """
        if isinstance(keys, Selection):
            self._delete(keys.marked, keys.tally, replacement)
        elif replacement is not None or self.exists():
            with self.undisturbed():
                with self._marked(self._folders_in_reach(keys), keys) as marked:
                    self._delete(marked, marked.rows, replacement)

    def _marked(
        self, folders: list[str], keys: DataFrame
    ) -> AbstractContextManager[MarkedRows]:
        stored_df = self._table.read_partitions(folders)
        if folders and self._is_parquet:
            return marked_in_parquet(stored_df, keys)
        return nullcontext(mark_by_key(stored_df, keys.drop(*POSITION_COLUMNS)))

    def _delete(
        self, marked: MarkedRows, flags: DataFrame, replacement: DataFrame | None
    ) -> None:
        """Delete matched rows. ``flags`` holds the ``MATCHES`` values found in each partition."""
        stored_df, is_match = marked.rows, col(MATCHES)
        affected = flags.groupBy(FOLDER).agg(
            some(is_match).alias("some"), every(is_match).alias("all")
        )
        affected = affected.where("some").collect()
        if not affected and replacement is None:
            return
        needs_rewrite = col(FOLDER).isin(
            [row[FOLDER] for row in affected if not row.all]
        )
        df = stored_df.where(needs_rewrite & ~is_match).drop(MATCHES)
        if replacement is not None:
            folder, _ = self._choose_folders(
                self._sizes(replacement.groupBy(self._batch).count())
            )
            df = df.unionByName(replacement.withColumn(FOLDER, folder))
        to_drop = [row[FOLDER] for row in affected if row.all]
        self._table.rewrite(
            df, to_drop, regroup=replacement is not None or not marked.by_file
        )

    def replace_batches(self, df: DataFrame) -> None:
        """Overwrite every batch present in ``df``, which is evaluated several times."""
        self.delete(df.select(self._batch).distinct(), df)

    def pack(self, whole_batches: bool = False) -> None:
        """Compact small partitions, except those that a retry may still need to overwrite.

        This skips each stream's latest micro-batch and, unless ``whole_batches``, ``put`` output.
        """
        latest_loads = {
            get_stream_id(load): load
            for load in sorted(self.loads())
            if get_stream_id(load)
        }
        exclude_loads = {*latest_loads.values()} | (
            set() if whole_batches else {_WHOLE_BATCH}
        )
        candidates = [
            folder
            for folder in self.folders()
            if _get_folder_load_id(folder) not in exclude_loads
        ]
        sizes = (
            self._table.read_partitions(candidates).groupBy(FOLDER).count().collect()
        )
        small_folders = [
            folder for folder, size in sizes if size < ROWS_PER_FOLDER / 32
        ]
        if len(small_folders) > 1:
            df = self._table.read_partitions(small_folders)
            folder, _ = self._choose_folders(
                self._sizes(df.groupBy(self._batch).count())
            )
            self._table.rewrite(df.withColumn(FOLDER, folder), dropping=small_folders)

    def _folders_in_reach(
        self, batches: DataFrame, exclude_loads: Collection[str] = ()
    ) -> list[str]:
        """Return the partitions whose prefix matches the hash of any of the given batch ids."""
        folders = [
            folder
            for folder in self.folders()
            if _get_folder_load_id(folder) not in exclude_loads
        ]
        prefix_by_folder = {folder: _get_folder_prefix(folder) for folder in folders}
        candidates, matched_prefixes = list(set(prefix_by_folder.values()) - {""}), {""}
        if candidates:
            batch_hash = _hash_batch_id(self._batch)
            prefixes = [
                left(batch_hash, lit(length)) for length in set(map(len, candidates))
            ]
            prefixes_df = batches.select(explode(array(*prefixes)).alias("prefix"))
            matches = (
                prefixes_df.where(col("prefix").isin(candidates)).distinct().collect()
            )
            matched_prefixes |= {prefix for (prefix,) in matches}
        return [
            folder for folder in folders if prefix_by_folder[folder] in matched_prefixes
        ]

    def _tally(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Count each batch's rows and its nulls in each of the ``required_timestamp_columns``."""
        null_counts = [count_if(isnull(name)).alias(name) for name in self._times]
        return df.groupBy(self._batch, *extra_keys).agg(
            count("*").alias("count"), *null_counts
        )

    def _sum_by_batch(self, counts: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in counts.columns if name != self._batch
        ]
        return counts.groupBy(self._batch).agg(*sums)

    def _sizes(self, counts: DataFrame) -> list[Row]:
        """Collect the counts of each large batch, with all other batches summed under a null id."""
        large_batch_id = when(col("count") >= ROWS_PER_FOLDER, col(self._batch))
        return self._sum_by_batch(
            counts.withColumn(self._batch, large_batch_id)
        ).collect()

    def _choose_folders(
        self, sizes: list[Row], load_id: str | None = None
    ) -> tuple[Column, int]:
        """Return the partition expression and the maximum hash prefix length it uses."""
        load_suffix = lit(f"-{load_id or uuid4().hex}")
        large_batches = {size[self._batch]: size["count"] for size in sizes}
        num_shared_folders = max(1, large_batches.pop(None, 0) / ROWS_PER_FOLDER)
        shared_digits = math.ceil(math.log(num_shared_folders, 16))
        digits = when(
            col(self._batch).isin(list(large_batches)), _HASH_DIGITS
        ).otherwise(shared_digits)
        if not large_batches and not shared_digits:
            return load_suffix, 0
        max_digits = _HASH_DIGITS if large_batches else shared_digits
        return (
            concat(left(_hash_batch_id(self._batch), digits), load_suffix),
            max_digits,
        )


def _get_folder_prefix(folder: str) -> str:
    return folder.partition("-")[0]


def _get_folder_load_id(folder: str) -> str:
    return folder.partition("-")[2]


def _hash_batch_id(batch_id: Column | str) -> Column:
    return left(sha2(batch_id, 256), lit(_HASH_DIGITS))
