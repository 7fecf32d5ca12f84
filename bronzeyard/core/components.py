"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration re-ranks the nodes and merges every node into the lowest-ranked node of its
neighbourhood, until no edges remain. Random ranking shrinks any graph by a constant factor on
average, so even long chains converge in a logarithmic number of iterations, and the total cost is
a small multiple of the first iteration's. The first iteration ranks by node ID, which immediately
collapses star subgraphs centred on their smallest node.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from bronzeyard.core.scratch import materialize, workspace
from bronzeyard.core.skew import look_up

# Scales down the number of files written per iteration as the graph shrinks.
EDGES_PER_FILE = 250_000

_EDGE_COLUMNS = ["node", "neighbour"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in a two-column DataFrame of undirected edges.

    Node IDs can be numeric, string or binary. Each component is labelled with the ID of an
    arbitrary member. Nodes with only self-loops are omitted.
    """
    with workspace(edges.sparkSession) as scratch:
        edges, edge_count = scratch.store_counted(
            _normalize_edges(edges.toDF(*_EDGE_COLUMNS))
        )
        mappings: list[DataFrame] = []
        while edge_count:
            num_files = math.ceil(edge_count / EDGES_PER_FILE)
            leaders = scratch.store(
                _choose_leaders(edges, seed=len(mappings)).coalesce(num_files)
            )
            mappings.append(leaders)
            edges, edge_count = scratch.store_counted(
                _normalize_edges(_contract_edges(edges, leaders)).coalesce(num_files)
            )

        components = mappings.pop() if mappings else edges.toDF("node", "component")
        while mappings:
            members = look_up(
                mappings.pop().toDF("member", "node"), components, ["node"]
            )
            components = members.select(
                col("member").alias("node"),
                coalesce("component", "node").alias("component"),
            )
            if mappings:
                components = scratch.store(components)
        return materialize(components)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.where(col("node") != col("neighbour"))
    return (
        non_loops.select(least(*_EDGE_COLUMNS), greatest(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint: str) -> Column:
        rank = xxhash64(lit(seed), endpoint) if seed else col(endpoint)
        return struct(rank.alias("rank"), col(endpoint).alias("id"))

    min_endpoint = least(*map(rank_endpoint, _EDGE_COLUMNS))
    candidates = edges.select(
        explode(array(*_EDGE_COLUMNS)).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer.id", "offer.rank").alias("component")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their leader nodes."""
    contracted = edges
    for endpoint in _EDGE_COLUMNS:
        joined = look_up(
            contracted,
            leaders.toDF(endpoint, "leader"),
            [endpoint],
            "inner",
            skewed_like=edges,
        )
        contracted = joined.withColumn(endpoint, col("leader")).select(*_EDGE_COLUMNS)
    return contracted
