"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using per-segment bit counts.

Each fingerprint is split into segments whose popcounts form the coordinates of a point. The
Manhattan distance between two points never exceeds the Hamming distance between their
fingerprints, so a range join on the points has no false negatives. Points within distance d differ
on at most d axes. The axes are therefore grouped into bands, with one grid for each way of
excluding d bands, so nearby points share a cell in at least one grid. Within a cell, candidate
pairs are filtered by Manhattan distance and then verified by Hamming distance.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from bronzeyard.core.scratch import ScratchSpace, materialize, workspace
from bronzeyard.core.skew import look_up
from bronzeyard.llm.batches import (
    Batches,
    map_batches,
    make_text_udf,
    run_bounds,
    rebatch_by_group,
)
from bronzeyard.llm.linking import find_local_roots, with_component_ids

BITS, HASH_SEED = 64, 42
# Shuffling a point to one more grid costs about as much as this many comparisons.
COMPARISONS_PER_ROW = 100
# Cell sizes are estimated from a sample of about this many points per full block.
SAMPLED_PER_BLOCK = 32


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    segment_bits: int = 2,
    block_size: int = 1024,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` (a long) and ``component_id`` of every input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in more than half of the XXH64 hashes of the text's shingles, so a tie gives 0. Text shorter
    than ``shingle_words`` forms one shingle; null or blank text has fingerprint zero and is matched
    like any other. Fingerprints within a Hamming distance of ``max_distance`` are linked, and
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.

    Identical fingerprints are deduplicated before the join. Cells with more than ``block_size``
    points are split into blocks, which are compared pairwise in separate tasks. Duplicate input
    rows are preserved.
    """
    if (
        segment_bits not in (2, 4, 8, 16)
        or not 0 <= max_distance < BITS // segment_bits
    ):
        raise ValueError(
            "segments have 2, 4, 8 or 16 bits and must outnumber the distance"
        )
    spark = documents.sparkSession
    simhash_udf = make_text_udf(
        spark, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    with workspace(spark) as scratch:
        fingerprints = scratch.store(
            documents.select("doc_id", simhash_udf("text").alias("node"))
        )
        nodes, num_nodes = scratch.store_counted(
            fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
        )
        points = nodes.select("node", _bit_counts("node", segment_bits).alias("point"))
        tiles = _tiles(
            scratch,
            points,
            grid_masks(num_nodes, max_distance, segment_bits),
            block_size,
        )
        edges = map_batches(
            tiles.repartition("tile").sortWithinPartitions("tile"),
            partial(_link_tiles, max_distance=max_distance),
            "node long, root long",
        )
        clusters = scratch.store(
            with_component_ids(nodes, edges).select("node", "component_id")
        )
        clustered_docs = look_up(fingerprints, clusters, ["node"], "inner")
        return materialize(
            clustered_docs.select(
                "doc_id", col("node").alias("fingerprint"), "component_id"
            )
        )


def keep_representatives(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` cluster.

    All columns are preserved and duplicate rows are removed. Rows with a null id cannot represent
    a cluster and are dropped.
    """
    representative_ids = (
        clusters.where(col("doc_id") == col("component_id")).select("doc_id").distinct()
    )
    keyed = documents.select(
        "doc_id", F.hash("text").alias("version"), struct("*").alias("row")
    )
    deduplicated = keyed.join(representative_ids, "doc_id", "semi").dropDuplicates(
        ["doc_id", "version"]
    )
    return deduplicated.select("row.*")


def grid_masks(num_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return a bitmask selecting each grid's axes. Larger inputs get more and finer grids."""
    num_axes = BITS // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(num_bands: int) -> float:
        cell_size = num_points * collision_prob ** (
            num_axes * (1 - max_distance / num_bands)
        )
        return math.comb(num_bands, max_distance) * (
            COMPARISONS_PER_ROW + cell_size / 2
        )

    num_bands = min(range(max_distance + 1, num_axes + 1), key=estimate_cost)
    band_by_bit = np.arange(BITS) // segment_bits % num_bands
    return [
        _bits_to_long(~np.isin(band_by_bit, excluded_bands))
        for excluded_bands in combinations(range(num_bands), max_distance)
    ]


def _bits_to_long(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little", signed=True)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        return _bits_to_long(bits.sum(axis=0, dtype=np.int32) > len(hashes) // 2)

    return pa.array([*map(compute_simhash, texts.to_pylist())], pa.int64())


def _bit_counts(fingerprint_column: str, segment_bits: int) -> Column:
    """Encode each segment's popcount in unary at that segment's bit offset.

    The Manhattan distance between two points equals the Hamming distance between their encodings.
    """
    counts = {
        offset: f"bit_count(shiftright({fingerprint_column}, {offset}) & {2**segment_bits - 1})"
        for offset in range(0, BITS, segment_bits)
    }
    unary = [
        f"shiftleft(shiftleft(1L, {count}) - 1, {offset})"
        for offset, count in counts.items()
    ]
    return expr(" | ".join(unary))


def _tiles(
    scratch: ScratchSpace, points: DataFrame, masks: list[int], block_size: int
) -> DataFrame:
    """Return one row per point and ``tile``: a whole cell, or a block pair of an oversized cell."""
    cells = [xxhash64(lit(mask), col("point").bitwiseAND(mask)) for mask in masks]
    point_cells = points.withColumn("cell", explode(array(*cells)))
    stride = max(block_size // SAMPLED_PER_BLOCK, 1)
    oversized_cells = scratch.store(
        point_cells.where(F.hash("node", "cell") % stride == 0)
        .groupBy("cell")
        .agg(ceil(F.count("*") * stride / block_size).alias("blocks"))
        .where("blocks > 1")
    )
    num_blocks = coalesce("blocks", lit(1))
    block_pair = pmod(xxhash64("node"), num_blocks), col("partner")
    return (
        look_up(point_cells, oversized_cells, ["cell"])
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("tile", xxhash64("cell", least(*block_pair), greatest(*block_pair)))
        .select("tile", "node", "point")
    )


def _link_tiles(batches: Batches, max_distance: int) -> Batches:
    """Compare all pairs within each tile, vectorised across tiles, and yield node-to-root edges."""
    for batch in rebatch_by_group(batches, "tile"):
        tiles, fingerprints, points = (
            batch[name].to_numpy() for name in ("tile", "node", "point")
        )
        bounds = run_bounds(tiles)
        remaining_in_tile = (
            np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(batch)) - 1
        )
        left = np.arange(len(batch))
        pairs = [np.empty((2, 0), np.int64)]
        for offset in range(1, remaining_in_tile.max() + 1):
            candidates = left = left[remaining_in_tile[left] >= offset]
            for values in (points, fingerprints):
                diff_bits = (values[candidates] ^ values[candidates + offset]).view(
                    np.uint64
                )
                candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
            pairs.append(np.stack([candidates, candidates + offset]))
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = nodes[find_local_roots(len(nodes), *node_indices[np.hstack(pairs)])]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
