"""Bin packing over a length histogram using the Gilmore-Gomory configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP chooses how often to use
each configuration to cover all items with the fewest sequences. Runtime depends only on the
capacity, so a histogram of a trillion items takes no longer than one of a million.
"""

import math
from collections import Counter, defaultdict

import numpy as np

# Item lengths in descending order.
Configuration = tuple[int, ...]

# Maximum fraction of the items of any length that a single step can cover.
STEP_SIZE = 0.25
# Covering all items of a length multiplies its price by exp(-rate). The early, coarse stages
# only warm-start the prices for the final stage.
LEARNING_RATES = (1.0, 0.3, 0.1)
# Each stage covers the histogram this many times and averages the results.
NUM_PASSES = 4


def plan_configurations(counts: np.ndarray) -> Counter[Configuration]:
    """Return how often to use each configuration to pack exactly ``counts[n]`` items of length n.

    The last index of ``counts`` is the capacity. The fractional solution is rounded in descending
    length order, capped by the remaining items. Leftover items of each length are packed with
    best-fit immediately, before shorter lengths consume the items that fit best.
    """
    remaining, plan = counts.copy(), Counter()

    def allocate(configuration: Configuration, requested: int) -> None:
        length_counts = Counter(configuration)
        if repeats := min(
            requested,
            *[int(remaining[length]) // n for length, n in length_counts.items()],
        ):
            plan[configuration] += repeats
            remaining[list(length_counts)] -= repeats * np.array(
                list(length_counts.values())
            )

    solution = solve_relaxation(counts)
    by_max_length = defaultdict(list)
    for configuration in sorted(
        solution, key=lambda lengths: (-sum(lengths), len(lengths))
    ):
        by_max_length[configuration[0]].append(configuration)
    for length in np.flatnonzero(counts)[::-1].tolist():
        for configuration in by_max_length[length]:
            allocate(configuration, round(solution[configuration]))
        while remaining[length]:
            allocate(_best_fit(length, remaining), int(remaining[length]))
    return plan


def solve_relaxation(counts: np.ndarray) -> dict[Configuration, float]:
    """Approximate the LP relaxation with multiplicative weights (Garg and Könemann, FOCS 1998).

    Each length has a dual price. Each step adds a small amount of a highest-priced configuration
    and lowers the prices of the lengths it covers, so under-covered lengths gain priority.
    """
    prices = np.where(counts > 0, np.arange(len(counts)), 0.0)
    solution = {}
    for rate in LEARNING_RATES:
        solution = defaultdict(float)
        target_cost = prices @ counts * math.exp(-rate * NUM_PASSES)
        while prices @ counts > target_cost:
            threshold, candidates = _find_max_price_configurations(
                prices, tolerance=rate * STEP_SIZE
            )
            for configuration in candidates:
                if sum(prices[length] for length in configuration) < threshold:
                    continue
                length_counts = Counter(configuration)
                amount = STEP_SIZE * min(
                    counts[length] / n for length, n in length_counts.items()
                )
                solution[configuration] += amount / NUM_PASSES
                for length, n in length_counts.items():
                    prices[length] *= math.exp(-rate * n * amount / counts[length])
    return solution


def _find_max_price_configurations(
    prices: np.ndarray, tolerance: float
) -> tuple[float, list[Configuration]]:
    """Return a near-maximum price threshold and each length's best configuration that meets it.

    All lengths share one unbounded knapsack table of the highest-priced packing for each capacity.
    """
    values = np.zeros(len(prices))
    choices = [0] * len(prices)
    for capacity in range(1, len(prices)):
        candidates = prices[1 : capacity + 1] + values[capacity - 1 :: -1]
        length = int(candidates.argmax()) + 1
        values[capacity] = candidates[length - 1]
        choices[capacity] = length if prices[length] else choices[capacity - length]

    def backtrack(length: int) -> Configuration:
        selected = [length]
        capacity = len(prices) - 1 - length
        while choices[capacity]:
            selected.append(choices[capacity])
            capacity -= choices[capacity]
        return tuple(sorted(selected, reverse=True))

    best_prices = np.where(prices > 0, prices + values[::-1], 0)
    threshold = best_prices.max() * math.exp(-tolerance)
    return threshold, [
        *map(backtrack, np.flatnonzero(best_prices >= threshold)[::-1].tolist())
    ]


def _best_fit(length: int, remaining: np.ndarray) -> Configuration:
    """Start a configuration with ``length`` and greedily add the longest items that still fit."""
    available = remaining.copy()
    selected = []
    capacity = len(remaining) - 1
    while length:
        selected.append(length)
        available[length] -= 1
        capacity -= length
        length = int(np.flatnonzero(available[: capacity + 1]).max(initial=0))
    return tuple(selected)
