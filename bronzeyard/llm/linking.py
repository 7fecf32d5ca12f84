"""Group verified near-duplicate pairs into connected components without storing all pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from bronzeyard.core.components import connected_components
from bronzeyard.core.skew import look_up


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node index reachable from each node, using the pairs found by one task.

    The edges from each node to its root give the same connected components as the full set of pairs.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component."""
    members = connected_components(edges).join(nodes.select("node", "first_id"), "node")
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    node_components = look_up(members, min_ids, ["component"], "inner").select(
        "node", "component_id"
    )
    return nodes.join(node_components, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
