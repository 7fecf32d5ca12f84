"""Size-balanced sharding using longest-processing-time scheduling (Graham, 1969).

Groups of rows that must be co-located are assigned, largest first, to the least-loaded shard,
tracked with a min-heap. To avoid sending all groups to one task, they are hash-partitioned into
lanes that are scheduled independently. Groups too large to balance within a lane are scheduled
first, recursively, and each lane starts with its share of the resulting shard loads.
"""

import heapq
import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from bronzeyard.core.scratch import ScratchSpace, materialize, workspace
from bronzeyard.core.skew import look_up
from bronzeyard.llm.batches import Batches, map_batches, iter_groups
from bronzeyard.llm.numbering import number_rows_by_key

# A group is too large for a lane if it exceeds this fraction of the lane's average load per shard.
LANE_GRANULARITY = 1 / 4


def assign_shards(
    df: DataFrame, num_shards: int, group: str, size: str, lane_groups: int = 100_000
) -> DataFrame:
    """Add a zero-based ``shard`` and a zero-based ``slot``, the row number within that shard.

    Rows with the same value in column ``group``, including null, share a shard. Column ``size``
    holds integers; null and negative values count as 0. Ties between equally loaded shards are
    broken by fewest groups, then lowest shard number. Slots are ordered by a hash of ``doc_id``,
    and duplicate rows each get their own. Results are deterministic regardless of partitioning.

    A group larger than the average shard is never split; the remaining groups are balanced across
    the other shards. The input is read twice.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = df.drop("shard", "slot").select(
        struct("*").alias("row"),
        xxhash64(group).alias("key"),
        greatest(col(size).cast("long"), lit(0)).alias("size"),
    )
    # This minimum lane size ensures that at most half of the groups are too large for a lane.
    lane_groups = max(lane_groups, math.ceil(4 * num_shards / LANE_GRANULARITY))
    with workspace(df.sparkSession) as scratch:
        groups = scratch.store(keyed.groupBy("key").agg(F.sum("size").alias("size")))
        schedule = _schedule_groups(scratch, groups, num_shards, lane_groups).select(
            "key", "shard"
        )
        assigned = materialize(
            look_up(keyed, schedule, ["key"], "inner").select("row.*", "shard")
        )
    counts_by_shard = dict(assigned.groupBy("shard").count().collect())
    row_counts = [counts_by_shard.get(shard, 0) for shard in range(num_shards)]
    return number_rows_by_key(
        assigned, "shard", row_counts, struct("doc_id", xxhash64(group)), "slot"
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, so reading files in name order yields slot order."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _schedule_groups(
    scratch: ScratchSpace, groups: DataFrame, num_shards: int, lane_groups: int
) -> DataFrame:
    num_groups, total_size = groups.agg(count("*"), F.sum("size")).first()
    num_lanes = max(math.ceil(num_groups / lane_groups), 1)
    large_schedule, loads = None, {}
    if num_lanes > 1:
        is_large = col("size") > LANE_GRANULARITY * total_size / (
            num_lanes * num_shards
        )
        large_schedule = _schedule_groups(
            scratch, groups.where(is_large), num_shards, lane_groups
        )
        groups, loads = groups.where(~is_large), dict(
            large_schedule.groupBy("shard").sum("size").collect()
        )
    small_schedule = scratch.store(
        map_batches(
            groups.withColumn("lane", pmod("key", num_lanes))
            .repartition("lane")
            .sortWithinPartitions("lane", desc("size"), "key"),
            partial(
                _balance_lanes,
                loads=[loads.get(n, 0) // num_lanes for n in range(num_shards)],
            ),
            "key long, size long, shard int",
        )
    )
    return (
        small_schedule
        if large_schedule is None
        else small_schedule.union(large_schedule)
    )


def _balance_lanes(batches: Batches, loads: list[int]) -> Batches:
    for _, lane_batches in iter_groups(batches, "lane"):
        heap = sorted((load, 0, shard) for shard, load in enumerate(loads))
        for batch in lane_batches:
            shard_ids = []
            for size in batch["size"].to_pylist():
                load, num_groups, shard = heap[0]
                heapq.heapreplace(heap, (load + size, num_groups + 1, shard))
                shard_ids.append(shard)
            yield batch.select(["key", "size"]).append_column(
                "shard", pa.array(shard_ids, pa.int32())
            )
