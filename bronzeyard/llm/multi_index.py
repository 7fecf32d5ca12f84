"""An inverted multi-index (Babenko and Lempitsky, CVPR 2012) over unit vectors.

Each half of a unit vector has its own codebook, and each pair of codewords defines a cell. A search
probes cells in order of increasing distance until one is more than ``slack`` farther than the
nearest. The slack is calibrated to a target recall.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from bronzeyard.llm.vectors import squared_distances

K_MEANS_ITERATIONS = 10
# Number of sample vectors searched by brute force to calibrate the slack.
CALIBRATION_QUERIES = 1024
# Number of synthetic neighbours generated at the threshold, as the sample may have no real ones.
PLACED_NEIGHBOURS = 8192
_BLOCK_SIZE = 256


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. Zero rows stay zero."""
    scaled = rescale_vectors(vectors)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to double and scale each row by a power of two so squares don't overflow or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(float), -exponents)


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray
    slack: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, codewords: int, min_cosine: float, target_recall: float
    ) -> "MultiIndex":
        """Train on unit vectors and calibrate to the target recall on real and synthetic neighbours."""
        rng = np.random.default_rng(0)
        halves = np.hsplit(sample, [sample.shape[1] // 2])
        index = cls(*[_k_means(half, codewords, rng) for half in halves])

        real_slacks, synthetic_slacks = [], []
        for start in range(0, min(len(sample), CALIBRATION_QUERIES), _BLOCK_SIZE):
            queries = sample[start : start + _BLOCK_SIZE]
            query_idx, match_idx = np.nonzero(queries @ sample.T >= min_cosine)
            is_not_self = match_idx != query_idx + start
            neighbours, inverse = np.unique(match_idx[is_not_self], return_inverse=True)
            real_slacks.append(
                index._slack_needed(
                    queries, query_idx[is_not_self], sample[neighbours], inverse
                )
            )
        for _ in range(PLACED_NEIGHBOURS // _BLOCK_SIZE):
            queries = sample[rng.integers(len(sample), size=_BLOCK_SIZE)]
            pair_idx = np.arange(_BLOCK_SIZE)
            noise = rng.normal(size=queries.shape)
            orthogonal = l2_normalize(
                noise - queries * (noise * queries).sum(axis=1, keepdims=True)
            )
            neighbours = (
                min_cosine * queries + math.sqrt(1 - min_cosine**2) * orthogonal
            )
            synthetic_slacks.append(
                index._slack_needed(queries, pair_idx, neighbours, pair_idx)
            )
        required_slacks = [
            slacks
            for slacks in map(np.concatenate, (real_slacks, synthetic_slacks))
            if len(slacks)
        ]
        slack = max(
            np.quantile(slacks, target_recall, method="higher")
            for slacks in required_slacks
        )
        return replace(index, slack=slack + 1e-9)

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def visit(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells to probe for each unit vector, nearest first, and the count per vector.

        Runs the multi-sequence algorithm, vectorised over all inputs. With both codebooks sorted
        by distance, ``frontier`` holds the distance to the nearest unvisited cell in each row of
        the grid, and each step selects the minimum.
        """
        excess_distances = self._detours(vectors)
        row_codewords, column_codewords = (
            np.argsort(excess, kind="stable") for excess in excess_distances
        )
        row_distances, column_distances = map(np.sort, excess_distances)
        column_distances = np.column_stack(
            [column_distances, np.full(len(vectors), np.inf)]
        )
        frontier = row_distances.copy()
        visited = np.zeros(row_distances.shape, np.int64)
        active = np.arange(len(vectors))
        query_idx = []
        cells = []
        while len(active):
            row = frontier[active].argmin(axis=1)
            is_within_slack = frontier[active, row] <= self.slack
            active = active[is_within_slack]
            row = row[is_within_slack]
            column = visited[active, row]
            query_idx.append(active)
            cells.append(
                row_codewords[active, row] * len(self.second)
                + column_codewords[active, column]
            )
            visited[active, row] += 1
            frontier[active, row] = (
                row_distances[active, row] + column_distances[active, column + 1]
            )
        query_idx = np.concatenate(query_idx)
        return np.concatenate(cells)[np.argsort(query_idx, kind="stable")], np.bincount(
            query_idx
        )

    def _detours(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, for each half, the squared distance to each codeword minus that to the nearest."""
        halves = np.hsplit(vectors, [self.first.shape[1]])
        distances = map(squared_distances, halves, (self.first, self.second))
        return [
            distance - distance.min(axis=1, keepdims=True) for distance in distances
        ]

    def _slack_needed(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        neighbours: np.ndarray,
        neighbour_idx: np.ndarray,
    ) -> np.ndarray:
        """Return the slack needed to probe the neighbour's cell for each query-neighbour pair."""
        halves = np.hsplit(neighbours, [self.first.shape[1]])
        codes = map(_nearest_centroids, halves, (self.first, self.second))
        return sum(
            excess[query_idx, code[neighbour_idx]]
            for excess, code in zip(self._detours(queries), codes)
        )


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, len(points) // (8 * _BLOCK_SIZE) + 1)
    return np.concatenate(
        [squared_distances(block, centres).argmin(axis=1) for block in blocks]
    )


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit at most ``k`` centroids. k-means++ seeding assigns only one to a group of duplicates."""
    seeds = [0]
    min_distances = squared_distances(points, points[:1])[:, 0]
    while len(seeds) < k and min_distances.max() > 1e-12:
        seeds.append(rng.choice(len(points), p=min_distances / min_distances.sum()))
        min_distances = np.minimum(
            min_distances, squared_distances(points, points[seeds[-1:]])[:, 0]
        )
    centres = points[seeds]
    for _ in range(K_MEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centres))
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
