"""Exact top-k inner product search, using best-first traversal of one M-tree per shard."""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from bronzeyard.core.frames import get_shuffle_partitions
from bronzeyard.llm.batches import Batches, map_batches, iter_groups
from bronzeyard.llm.m_tree import MTree
from bronzeyard.llm.vectors import as_matrix, is_finite

# Number of queries batched into one tree traversal.
QUERY_BLOCK_SIZE = 2048

_CANDIDATE, _QUERY = 0, 1


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, quantizing each component x to a long, floor(scale * x).

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_rows = embeddings.where(is_finite(col("embedding")))
    return valid_rows.select("vec_id", quantized.alias("embedding"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    page_size: int = 128,
    shard_size: int = 50_000,
    lane_size: int = 50_000,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs hold integer vectors, as produced by ``quantize``. Candidates are hash-partitioned
    into shards of about ``shard_size`` rows and queries into lanes of about ``lane_size`` rows,
    which bounds task memory and runtime for any vector distribution. A task loads one shard's tree
    and streams one lane through it, and only ``k`` rows per query and task are shuffled afterwards.

    Ties are broken by ascending id, and all candidates are returned if there are fewer than ``k``.
    A query never matches its own id. Rows with a null id, vector or component are dropped.
    Queries are deduplicated, while duplicate candidates count separately. Shorter vectors are
    zero-padded. Scores that overflow a long are ranked exactly and clamped in the output.
    """
    if k < 1 or page_size < 2:
        raise ValueError(
            "k must be at least 1, and a page must hold at least two entries"
        )
    spark = candidates.sparkSession
    queries = _prepare_vectors(queries).distinct()
    candidates = _prepare_vectors(candidates)
    num_lanes = math.ceil(max(queries.count(), 1) / lane_size)
    num_shards = max(
        math.ceil(candidates.count() / shard_size),
        math.ceil(spark.sparkContext.defaultParallelism / num_lanes),
    )

    def bucket_and_replicate(
        df: DataFrame,
        role: int,
        bucket_dim: tuple[str, int],
        replica_dim: tuple[str, int],
    ):
        return df.select(
            "*",
            lit(role).alias("role"),
            pmod("identity", bucket_dim[1]).alias(bucket_dim[0]),
            explode(sequence(lit(0), lit(replica_dim[1] - 1))).alias(replica_dim[0]),
        )

    # Keep at most k copies of a row: the rest can't reach the top k and would skew their shard.
    copy_numbers = sequence(lit(1), least("count", lit(k)))
    candidates = (
        candidates.groupBy(candidates.columns)
        .count()
        .withColumn("n", explode(copy_numbers))
    )
    tiles = (
        bucket_and_replicate(
            candidates.drop("count", "n"),
            _CANDIDATE,
            ("shard", num_shards),
            ("lane", num_lanes),
        )
        .unionByName(
            bucket_and_replicate(
                queries, _QUERY, ("lane", num_lanes), ("shard", num_shards)
            )
        )
        .withColumn("tile", col("shard") * num_lanes + col("lane"))
    )
    num_partitions = min(num_shards * num_lanes, get_shuffle_partitions(spark))
    local_top_k = map_batches(
        tiles.repartitionById(
            num_partitions, (col("tile") % num_partitions).cast("int")
        )
        .sortWithinPartitions("tile", "role")
        .drop("shard", "lane"),
        partial(_search_tiles, k=k, page_size=page_size),
        "query_id long, identity long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id", "identity").orderBy(
        desc("score"), "vec_id"
    )
    ranked = local_top_k.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_rows = df.where(col("vec_id").isNotNull() & is_finite(col("embedding")))
    typed = valid_rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<long>")
    )
    return typed.withColumn("identity", xxhash64("vec_id", "embedding"))


def _search_tiles(batches: Batches, k: int, page_size: int) -> Batches:
    loaded_tile = tree = None
    for (tile, role), group in iter_groups(batches, "tile", "role"):
        if role == _CANDIDATE:
            shard = pa.concat_batches(list(group))
            tree = MTree(
                shard["vec_id"].to_numpy(), as_matrix(shard["embedding"]), page_size
            )
            loaded_tile = tile
        elif tile == loaded_tile:
            for batch in group:
                for start in range(0, len(batch), QUERY_BLOCK_SIZE):
                    yield _search_block(tree, batch.slice(start, QUERY_BLOCK_SIZE), k)


def _search_block(tree: MTree, block: pa.RecordBatch, k: int) -> pa.RecordBatch:
    vectors = as_matrix(block["embedding"], tree.vectors.shape[1])
    query_idx, ids, scores = tree.search(block["vec_id"].to_numpy(), vectors, k)
    columns = [
        block["vec_id"].take(query_idx),
        block["identity"].take(query_idx),
        ids,
        scores,
    ]
    return pa.record_batch(columns, ["query_id", "identity", "vec_id", "score"])
