"""Merge-on-read keyed tables, where upsert cost scales with the update size, not the table size.

Changes are appended as numbered loads, and reads resolve the latest row per key. Every eighth
load compacts the last eight, every 64th the last 64, and so on. Both the partition count and
write amplification therefore grow logarithmically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from bronzeyard import schemas
from bronzeyard.sources.locks import hold_lock
from bronzeyard.sources.tables import Workspace

LOADS_PER_MERGE = 8

_LOAD = "_load"


class ChangeLog:
    """A table that resolves the latest row per key by the ``recency`` columns, then load order."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: StructType,
        key: Sequence[str],
        recency: Sequence[str] = (),
    ):
        storage_schema = schemas.concat_schemas(
            schema, schemas.columns(**{_LOAD: schemas.STRING})
        )
        self._table = workspace.table(name, storage_schema, _LOAD)
        self._locks = workspace.root / "_locks/logs"
        self._name = name
        self._columns = schema.names
        self._key = key
        self._recency = recency

    def read(self) -> DataFrame:
        return self._newest(self._table.read())

    def upsert(self, df: DataFrame) -> None:
        """Write the rows as the next load. Repeating the upsert does not change read results."""
        with hold_lock(self._locks, self._name):
            loads = self._table.partitions()
            load_number, merge_span = max(map(int, loads), default=0) + 1, 1
            while load_number % (merge_span * LOADS_PER_MERGE) == 0:
                merge_span *= LOADS_PER_MERGE
            load_id = lit(f"{load_number:012d}")
            df = df.withColumn(_LOAD, load_id)
            if to_merge := [
                load for load in loads if int(load) > load_number - merge_span
            ]:
                df = df.unionByName(self._table.read_partitions(to_merge))
                self._table.rewrite(
                    self._newest(df).withColumn(_LOAD, load_id), to_merge, False
                )
            else:
                self._table.replace_partitions(
                    self._newest(df).withColumn(_LOAD, load_id), False
                )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self._columns if name not in self._key]
        latest = max_by(struct(*value_columns), struct(*self._recency, _LOAD)).alias(
            "newest"
        )
        latest_df = df.groupBy(*self._key).agg(latest).select(*self._key, "newest.*")
        return latest_df.select(*self._columns)
