"""Clusters of near-duplicate unit vectors whose members match without pairwise comparison.

Two vectors within half the threshold angle of the same centroid are within the threshold angle of
each other. One dot product per vector therefore verifies all pairs in a cluster of any size.
Centroids are fitted on a sample and affect only performance, not results.
"""

import math
from dataclasses import dataclass

import numpy as np

NO_CLUSTER = -1
# Minimum number of sampled vectors per cluster, which bounds the number of centroids.
MIN_SAMPLED_MEMBERS = 32
# Number of sampled vectors to try as cluster seeds.
SEEDS = 1024
# Margin on the membership cutoff, so rounding errors can't push a pair below the threshold.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Crowds:
    """Unit centroids (``centres``) and the minimum cosine similarity for membership (``rim``)."""

    centres: np.ndarray
    rim: float

    @classmethod
    def fit(cls, sample: np.ndarray, min_cosine: float) -> "Crowds":
        """Find clusters in a randomly ordered sample of unit vectors."""
        cutoff = math.sqrt((1 + min_cosine) / 2) + _MARGIN
        centroids = []
        unassigned = sample
        for seed in sample[:SEEDS]:
            neighbour_sum = unassigned[unassigned @ seed >= min_cosine].sum(axis=0)
            centroid = neighbour_sum / (np.linalg.norm(neighbour_sum) or 1)
            is_member = unassigned @ centroid >= cutoff
            if np.count_nonzero(is_member) >= MIN_SAMPLED_MEMBERS:
                centroids.append(centroid)
                unassigned = unassigned[~is_member]
        return cls(np.reshape(centroids, (len(centroids), sample.shape[1])), cutoff)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's nearest cluster ID, or ``NO_CLUSTER`` if none is in range."""
        cosines = np.column_stack(
            [np.full(len(vectors), self.rim), vectors @ self.centres.T]
        )
        return cosines.argmax(axis=1) + NO_CLUSTER
