"""Embedding near-duplicate detection: inverted multi-index candidates with exact verification."""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    some,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from bronzeyard.core.scratch import ScratchSpace, materialize, workspace
from bronzeyard.core.skew import look_up
from bronzeyard.llm.batches import (
    Batches,
    sizes_to_offsets,
    map_batches,
    run_bounds,
    rebatch_by_group,
)
from bronzeyard.llm.crowds import NO_CLUSTER, Crowds
from bronzeyard.llm.linking import find_local_roots, with_component_ids
from bronzeyard.llm.multi_index import MultiIndex, l2_normalize, rescale_vectors
from bronzeyard.llm.vectors import as_matrix, is_finite

# Codebooks grow with the table to maintain the target cell size, limited by the training sample.
VECTORS_PER_CELL = 128
MIN_CODEWORDS = 8
SAMPLED_PER_CODEWORD = 8
# Number of vectors per batched index search.
SEARCH_BLOCK_SIZE = 1024


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    target_recall: float = 0.999,
    sample_size: int = 16_384,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` (the minimum connected id) for each row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine`` and,
    when ``within`` names a column, they have the same non-null value in it. There are no false
    positives. Recall is about ``target_recall`` at the threshold and higher for more similar pairs.
    The index is fitted on at most ``sample_size`` vectors, then all vectors are indexed and searched.

    Identical vectors are deduplicated before the search and are always linked; duplicate rows count
    as separate rows. Large cells are verified in ``block_size`` by ``block_size`` tiles, which emit
    link counts and a spanning forest instead of pairs. Links within a dense cluster of near
    duplicates are verified against its centre in linear time; see ``crowds``.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. A row with a null id is linked as usual but
    never supplies the component id. Empty input returns no rows.
    """
    vector = col("embedding")
    scope = lit(0) if within is None else col(within)
    is_valid = scope.isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    digest = struct(*[xxhash64(lit(salt), scope, vector).alias(salt) for salt in "ab"])
    hashed = embeddings.select(
        "vec_id",
        "embedding",
        xxhash64(scope, size(vector)).alias("scope"),
        when(is_valid, digest).alias("digest"),
    )
    with workspace(embeddings.sparkSession) as space:
        nodes, num_nodes = space.store_counted(
            hashed.where("digest IS NOT NULL")
            .groupBy("digest", "scope", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", monotonically_increasing_id())
        )
        index, crowds = _fit(nodes, num_nodes, min_cosine, target_recall, sample_size)
        vectors = nodes.select("node", "scope", "copies", "embedding")
        searched = space.store(
            map_batches(
                vectors,
                partial(_search, index=index, crowds=crowds),
                f"{vectors.schema.toDDL()}, cells array<long>, crowd long",
            )
        )
        tiles = _tiles(space, searched, block_size)
        tile_links = map_batches(
            tiles.repartition("tile").sortWithinPartitions("tile", "node"),
            partial(_verify_tiles, min_cosine=min_cosine),
            "node long, root long, links long",
        )
        edges = space.store(
            tile_links.unionByName(_link_within_clusters(space, searched))
        )
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = zeroifnull("links") + col("copies") - 1
        components = space.store(
            with_component_ids(nodes, edges.select("node", "root"))
            .join(link_counts, "node", "left")
            .select("digest", n_links.alias("n_links"), "component_id")
        )
        return materialize(
            look_up(hashed.select("vec_id", "digest"), components, ["digest"]).select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                coalesce("component_id", "vec_id").alias("component_id"),
            )
        )


def _fit(
    nodes: DataFrame,
    num_nodes: int,
    min_cosine: float,
    target_recall: float,
    sample_size: int,
) -> tuple[MultiIndex, Crowds]:
    candidates = nodes.where(col("digest.a") % max(num_nodes // sample_size, 1) == 0)
    sample = (
        candidates.orderBy("digest.b").limit(sample_size).select("embedding").toArrow()
    )
    vectors = sample["embedding"].combine_chunks()
    if not len(vectors):
        return MultiIndex(np.zeros((1, 1)), np.zeros((1, 1))), Crowds(
            np.zeros((0, 2)), rim=1.0
        )
    median_dim = int(np.median(vectors.value_lengths()))
    num_codewords = min(
        math.isqrt(num_nodes // VECTORS_PER_CELL), sample_size // SAMPLED_PER_CODEWORD
    )
    unit_vectors = l2_normalize(as_matrix(vectors, median_dim))
    index = MultiIndex.fit(
        unit_vectors, max(num_codewords, MIN_CODEWORDS), min_cosine, target_recall
    )
    return index, Crowds.fit(unit_vectors, min_cosine)


def _link_within_clusters(space: ScratchSpace, searched: DataFrame) -> DataFrame:
    """Link each cluster member to all rows of the other members in the same scope."""
    members = searched.where(col("crowd") != NO_CLUSTER)
    cluster_keys = ["scope", "crowd"]
    totals = space.store(
        members.groupBy(cluster_keys).agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
    )
    link_count = (col("total") - col("copies")).alias("links")
    return look_up(members, totals, cluster_keys, "inner").select(
        "node", "root", link_count
    )


def _tiles(space: ScratchSpace, searched: DataFrame, block_size: int) -> DataFrame:
    """Assign each vector to tiles as an indexed vector (``resides``), a query (``visits``) or both.

    In each pair, the vector with the lower home (nearest) cell id is the query, so the pair is
    counted once and probes of lower cells can be skipped. A cell's queries are grouped by cluster,
    with one more group for unclustered vectors. A cluster's group is compared only with indexed
    vectors outside that cluster.
    """
    probes = (
        searched.withColumn("home", col("cells")[0])
        .withColumn("cell", explode("cells"))
        .where("cell >= home")
        .withColumn("is_home", col("cell") == col("home"))
        .drop("cells")
    )
    split_cells = space.store(_find_split_cells(probes, block_size))
    groups = coalesce(
        "parties", array(_cell_group_struct(lit(NO_CLUSTER), lit(1), lit(1)))
    )
    is_query = col("crowd") == col("party")
    is_indexed = col("is_home") & (~is_query | (col("party") == NO_CLUSTER))

    num_rows = col("resident_blocks")
    num_cols = col("visitor_blocks")
    tile_row, tile_col = (
        pmod(xxhash64("node"), num_blocks) for num_blocks in (num_rows, num_cols)
    )
    query_tiles = when(is_query, sequence(tile_col, num_rows * num_cols - 1, num_cols))
    indexed_tiles = when(
        is_indexed, sequence(tile_row * num_cols, (tile_row + 1) * num_cols - 1)
    )
    tile_positions = array_union(
        query_tiles.otherwise(array()), indexed_tiles.otherwise(array())
    )
    return (
        look_up(probes, split_cells, ["scope", "cell"])
        .select(*probes.columns, inline(groups))
        .withColumn("square", explode(tile_positions))
        .select(
            xxhash64("scope", "cell", "party", "square").alias("tile"),
            (is_indexed & (floor(col("square") / num_cols) == tile_row)).alias(
                "resides"
            ),
            (is_query & (col("square") % num_cols == tile_col)).alias("visits"),
            *("node", "home", "copies", "embedding"),
        )
    )


def _find_split_cells(probes: DataFrame, block_size: int) -> DataFrame:
    """Return cells that need splitting, with the query groups (``parties``) that have candidates."""
    cell_keys = ["scope", "cell"]
    is_clustered = col("crowd") != NO_CLUSTER
    num_indexed = F.sum("residents").over(Window.partitionBy(cell_keys))
    num_candidates = num_indexed - when(is_clustered, col("residents")).otherwise(0)
    block_counts = [ceil(col(side) / block_size) for side in ("hosts", "guests")]
    group = when(col("hosts") > 0, _cell_group_struct(col("crowd"), *block_counts))
    return (
        probes.groupBy(*cell_keys, "crowd")
        .agg(count_if("is_home").alias("residents"), count("*").alias("guests"))
        .withColumn("hosts", num_candidates)
        .groupBy(cell_keys)
        .agg(
            collect_list(group).alias("parties"),
            some(is_clustered | (col("guests") > block_size)).alias("is_divided"),
        )
        .where("is_divided")
        .drop("is_divided")
    )


def _cell_group_struct(
    cluster_id: Column, indexed_blocks: Column, query_blocks: Column
) -> Column:
    return struct(
        cluster_id.alias("party"),
        indexed_blocks.alias("resident_blocks"),
        query_blocks.alias("visitor_blocks"),
    )


def _search(batches: Batches, index: MultiIndex, crowds: Crowds) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), SEARCH_BLOCK_SIZE):
            block = batch.slice(start, SEARCH_BLOCK_SIZE)
            unit_vectors = l2_normalize(as_matrix(block["embedding"], index.width))
            cells, counts = index.visit(unit_vectors)
            # Truncating a vector to the index dimension can change its direction.
            is_untruncated = (
                block["embedding"].value_lengths().to_numpy() <= index.width
            )
            block = block.append_column(
                "cells", pa.ListArray.from_arrays(sizes_to_offsets(counts), cells)
            )
            yield block.append_column(
                "crowd", np.where(is_untruncated, crowds.of(unit_vectors), NO_CLUSTER)
            )


def _verify_tiles(batches: Batches, min_cosine: float) -> Batches:
    for batch in rebatch_by_group(batches, "tile"):
        bounds = run_bounds(batch["tile"].to_numpy()).tolist()
        tiles = [
            batch[start:stop] for start, stop in pairwise(bounds) if stop - start > 1
        ]
        if tiles:
            yield pa.concat_batches([_verify(tile, min_cosine) for tile in tiles])


def _verify(tile: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    nodes, home_cells, copies = (
        tile[name].to_numpy() for name in ("node", "home", "copies")
    )
    query_idx, candidate_idx = (
        np.flatnonzero(tile[name]) for name in ("visits", "resides")
    )
    vectors = rescale_vectors(as_matrix(tile["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[query_idx] @ vectors[candidate_idx].T
    cosines /= np.outer(norms[query_idx], norms[candidate_idx])
    left, right = np.nonzero(cosines >= min_cosine)
    left = query_idx[left]
    right = candidate_idx[right]
    is_canonical_pair = (home_cells[left] != home_cells[right]) | (
        nodes[left] < nodes[right]
    )
    left = left[is_canonical_pair]
    right = right[is_canonical_pair]
    link_counts = np.bincount(
        np.r_[left, right], copies[np.r_[right, left]], len(tile)
    ).astype(np.int64)
    roots = nodes[find_local_roots(len(tile), left, right)]
    return pa.record_batch({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
