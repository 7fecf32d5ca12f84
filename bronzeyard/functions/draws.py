"""Deterministic pseudorandom columns derived from a seed and a row key.

``rand(seed)`` depends on partitioning. Hashing the key does not, so values are reproducible across
task retries, cluster sizes and redeliveries of the same record.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

_FRACTION_BITS = 53


class RandomDraws:
    """Pseudorandom values for each row ``key``. Draws with different names are independent."""

    def __init__(self, seed: int | Column, *key: Column | str):
        self._seed = lit(seed).cast("long")
        self._key = key

    def fraction(self, name: str) -> Column:
        """Return a uniformly distributed value in [0, 1)."""
        bits = xxhash64(self._seed, lit(name), *self._key)
        return shiftrightunsigned(bits, 64 - _FRACTION_BITS) / float(2**_FRACTION_BITS)

    def chance(self, name: str, probability: float) -> Column:
        """Return true with the given probability."""
        if not 0 <= probability <= 1:
            raise ValueError(f"{probability} is not a probability")
        return self.fraction(name) < probability

    def integer(self, name: str, low: int | Column, high: int | Column) -> Column:
        """Return an integer between ``low`` and ``high``, inclusive."""
        return floor(self.fraction(name) * (high - low + 1)) + low

    def amount(self, name: str, low: float, high: float) -> Column:
        """Return a number between ``low`` and ``high``, rounded to two decimal places."""
        return F.round(self.fraction(name) * (high - low) + low, 2)

    def choice(self, name: str, options: Sequence) -> Column:
        """Sample one of the options uniformly."""
        if not options:
            raise ValueError("there is nothing to choose from")
        return get(
            lit(list(options)), self.integer(name, 0, len(options) - 1).cast("int")
        )

    def weighted_choice(self, name: str, weights: Mapping[str, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        total = sum(weights.values())
        if total <= 0 or min(weights.values()) < 0:
            raise ValueError("weights must not be negative, and one must be positive")
        *options, fallback = [
            option for option, weight in weights.items() if weight > 0
        ]
        sample = self.fraction(name) * total
        bounds = accumulate(weights[option] for option in options)
        cases = [when(sample < bound, option) for option, bound in zip(options, bounds)]
        return coalesce(*cases, lit(fallback))
