"""An M-tree (Ciaccia, Patella and Zezula, VLDB 1997) over one task's partition of integer vectors.

The inner product is not a metric, so each vector is augmented with one dimension that raises its
norm to the maximum norm M. The distance from x to a query q, whose extra dimension is zero, is then
sqrt(|q|^2 + M^2 - 2 dot(q, x)), so the nearest neighbours have the highest inner products.
"""

import heapq
import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from bronzeyard.llm.vectors import squared_distances

# Tolerance for rounding error in distance bounds, relative to the norms involved.
_MARGIN = 1e-6
# Doubles represent all integers up to this value exactly.
_MAX_EXACT_INT = 2**53
_LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class _Page:
    """A tree node whose entries each hold an object and its distance to the node's routing object.

    Internal entries also have a child page that lies within their covering radius. Leaves have none.
    """

    objects: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list["_Page"]


class MTree:
    """M-tree bulk-loaded from sampled pivots. ``comparisons`` counts inner products in searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_size: int):
        # Ties go to the higher position, so sort by descending id to prefer the lowest id.
        order = np.argsort(ids)[::-1]
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.comparisons = 0
        self._lengths = np.linalg.norm(self.vectors.astype(float), axis=1)
        self._longest = self._lengths.max()
        extra_dim = np.sqrt(np.maximum(self._longest**2 - self._lengths**2, 0))
        self._points = np.column_stack([self.vectors, extra_dim])
        self._page_size = page_size
        self._chance = np.random.default_rng(0)
        # Use the origin as the root's routing object.
        self._root = self._load(np.arange(len(ids)), np.full(len(ids), self._longest))

    def _load(self, members: np.ndarray, parent_distances: np.ndarray) -> _Page:
        if len(members) <= self._page_size:
            return _Page(members, parent_distances, np.zeros(len(members)), [])
        fanout = min(self._page_size, math.ceil(2 * len(members) / self._page_size))
        pivots = self._chance.choice(len(members), fanout, replace=False)
        points = self._points[members]
        distances = np.sqrt(squared_distances(points, points[pivots]))
        assignments = distances.argmin(axis=1)
        if np.bincount(assignments).max() > 0.9 * len(members):
            # Duplicates are equidistant from all pivots; assign round-robin to keep the tree shallow.
            assignments = np.arange(len(members)) % fanout
        used_idx = np.unique(assignments)
        partitions = [
            (members[assignments == i], distances[assignments == i, i])
            for i in used_idx
        ]
        radii = np.array([pivot_distances.max() for _, pivot_distances in partitions])
        children = [self._load(*partition) for partition in partitions]
        return _Page(
            members[pivots[used_idx]],
            parent_distances[pivots[used_idx]],
            radii,
            children,
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each query's top ``k`` matches, excluding itself.

        Pages are queued in a heap ordered by distance lower bound. Each is queued with the queries
        that have not pruned it, so one visit serves a block of queries.
        """
        size = len(self.ids)
        norms = np.linalg.norm(queries.astype(float), axis=1)
        margins = _MARGIN * (norms + self._longest)
        # A rank key packs score and position into one integer: int64 if it fits, else a Python int.
        sentinel = -2 * (int(norms.max() * self._longest) + 1) * size
        top_k = np.full(
            (len(queries), k), sentinel, np.int64 if sentinel > _LONG.min else object
        )
        search_radii = np.full(len(queries), np.inf)

        def scores_to_distances(active: np.ndarray, scores: np.ndarray) -> np.ndarray:
            squared = (norms[active] ** 2 + self._longest**2)[
                :, None
            ] - 2 * scores.astype(float)
            return np.sqrt(np.maximum(squared, 0))

        tiebreaker = count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                self._root,
                np.arange(len(queries)),
                norms,
                0 * norms,
            )
        ]
        while heap:
            _, _, page, active, parent_dists, bounds = heapq.heappop(heap)
            active, parent_dists = (
                values[bounds <= search_radii[active]]
                for values in [active, parent_dists]
            )
            entry_bounds = (
                np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
            )
            is_candidate = entry_bounds <= search_radii[active, None]
            active, entries = active[is_candidate.any(axis=1)], np.flatnonzero(
                is_candidate.any(axis=0)
            )
            if not len(active):
                continue
            objects = page.objects[entries]
            scores = self._scores(queries[active], norms[active].max(), objects)
            if page.children:
                distances = scores_to_distances(active, scores)
                for entry, entry_dists in zip(entries, distances.T):
                    bounds = entry_dists - page.radii[entry]
                    # Queue queries inside the covering radius separately so only they get priority.
                    for mask in (
                        bounds <= 0,
                        (bounds > 0) & (bounds <= search_radii[active]),
                    ):
                        if mask.any():
                            visit = (
                                page.children[entry],
                                active[mask],
                                entry_dists[mask],
                                bounds[mask],
                            )
                            heapq.heappush(
                                heap, (bounds[mask].min(), next(tiebreaker), *visit)
                            )
                continue
            rank_keys = scores.astype(top_k.dtype) * size + objects
            rank_keys[query_ids[active, None] == self.ids[objects]] = sentinel
            is_improved = rank_keys.max(axis=1) > top_k[active, 0]
            active = active[is_improved]
            top_k[active] = np.partition(
                np.hstack([top_k[active], rank_keys[is_improved]]), -k
            )[:, -k:]
            filled = active[top_k[active, 0] > sentinel]
            search_radii[filled] = (
                scores_to_distances(filled, top_k[filled, :1] // size)[:, 0]
                + margins[filled]
            )

        query_idx, _ = matches = np.nonzero(top_k > sentinel)
        scores = np.clip(top_k[matches] // size, _LONG.min, _LONG.max).astype(np.int64)
        return query_idx, self.ids[(top_k[matches] % size).astype(np.int64)], scores

    def _scores(
        self, queries: np.ndarray, max_query_norm: float, objects: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products, using doubles when no rounding can occur."""
        self.comparisons += len(queries) * len(objects)
        if max_query_norm * self._lengths[objects].max() < _MAX_EXACT_INT:
            return (queries.astype(float) @ self._points[objects, :-1].T).astype(
                np.int64
            )
        return queries.astype(object) @ self.vectors[objects].astype(object).T
