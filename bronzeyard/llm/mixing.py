"""Mix sources to target weights by capped water-filling, using only built-in SQL functions.

A source's target size is its weight times a shared level, capped at a maximum number of epochs.
Excess budget from capped sources is redistributed until no source exceeds its cap. Each document is
then repeated once per full epoch of its source, and once more if its seeded hash is within the
source's sampling cutoff. Applying a mix therefore needs one row per source and no text shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from bronzeyard.core.ordering import group_ordered, running_sum
from bronzeyard.core.scratch import ScratchSpace, materialize, workspace
from bronzeyard.core.skew import look_up

# Sampling hashes are bucketed by their leading RANGE_BITS bits. The bucket containing the cutoff is
# refined by RANGE_BITS more bits until it has at most SORTED_ROWS rows, which one task can sort.
RANGE_BITS, SORTED_ROWS = 10, 100_000


def word_count(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order, null last."""
    sources = documents.select("source", isnull("source").alias("is_null")).distinct()
    ranked = (
        group_ordered(sources, [], ["is_null", "source"])
        .scan(place=running_sum(lit(1)))
        .rows
    )
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(col("place") - 1) % len(cycle)].alias("weight")
    )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan that ``plan_mix`` computes for a table of documents."""

    _documents: DataFrame
    _drawn: DataFrame
    _quotas: DataFrame
    _seed: int

    def allotment(self) -> DataFrame:
        """Return each input row's repeat count, with document and source size statistics."""
        return look_up(self._drawn, self._quotas, ["key"], "inner").select(
            *("doc_id", "size", "source_size", "target"),
            (_repeat_count() * col("size")).alias("taken"),
            _repeat_count().alias("repeats"),
            "key.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset: each input row, with all columns, repeated as planned."""
        keyed = self._documents.select(
            struct("*").alias("row"), _key(), _sampling_hash(self._seed)
        )
        with_quotas = look_up(
            keyed, self._quotas, ["key"], "inner", skewed_like=self._drawn
        )
        copies = explode(array_repeat(lit(0), _repeat_count().cast("int")))
        return with_quotas.select("row", copies).select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    max_epochs: float = 3.0,
    budget_share: float = 1.0,
    size: Column | None = None,
    seed: int = 42,
) -> MixPlan:
    """Allocate ``budget_share`` of the corpus size according to ``weights`` (``source``, ``weight``).

    ``size`` is an integer per document and defaults to the word count; null counts as 0. Each
    source's sampled size is within half a document of its target. If the caps sum to less than the
    budget, every source gets its cap.

    Null is treated as a regular source. A source with no positive weight or with zero size has
    target 0 and is excluded. Rows with the same id and text have the same hash and repeat count.
    Results are deterministic for a seed, regardless of partitioning. Empty input gives an empty mix.
    """
    size = word_count() if size is None else greatest(size.cast("long"), lit(0))
    hashed = materialize(
        documents.select("doc_id", _key(), _sampling_hash(seed), size.alias("size"))
    )
    with workspace(documents.sparkSession) as space:
        buckets = space.store(
            hashed.groupBy("key", _hash_bucket(RANGE_BITS)).agg(*_size_aggregates())
        )
        source_weights = weights.groupBy(_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = space.store(
            buckets.groupBy("key")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights, "key", "left")
            .withColumn("weight", greatest("weight", lit(0.0)))
        )
        cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(
            0.0
        )
        target = _water_fill(sources, cap, budget_share)
        epochs = zeroifnull(floor(try_divide(target, col("source_size"))))
        quotas = sources.withColumns({"target": target, "epochs": epochs}).drop(
            "weight"
        )
        cutoffs = _compute_sampling_cutoffs(space, hashed, buckets, quotas)
        return MixPlan(
            documents, hashed, materialize(quotas.join(cutoffs, "key", "left")), seed
        )


def _key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("key")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")


def _hash_bucket(bits: int) -> Column:
    return shiftright("draw", 64 - bits).alias("range")


def _size_aggregates() -> list[Column]:
    return [F.sum("size").alias("size"), count("*").alias("rows")]


def _repeat_count() -> Column:
    return col("epochs") + when(col("draw") <= col("cut"), 1).otherwise(0)


def _water_fill(sources: DataFrame, cap: Column, budget_share: float) -> Column:
    """Compute source targets by iteratively clamping to caps and redistributing the remainder."""
    level, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = col("weight") * level < cap
        num_uncapped, uncapped_weight, capped_size, total_size = sources.agg(
            count_if(is_uncapped),
            F.sum(when(is_uncapped, col("weight"))),
            F.sum(when(is_uncapped, 0.0).otherwise(cap)),
            F.sum("source_size"),
        ).first()
        if not num_uncapped:
            return cap
        if num_uncapped == prev_num_uncapped:
            return least(cap, col("weight") * level)
        level = max(level, (budget_share * total_size - capped_size) / uncapped_weight)
        prev_num_uncapped = num_uncapped


def _compute_sampling_cutoffs(
    space: ScratchSpace, hashed: DataFrame, buckets: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Find the hash cutoff for each source that best approximates its fractional epoch."""

    def preceding_size(order_col: str) -> Column:
        return F.sum("size").over(Window.partitionBy("key").orderBy(order_col)) - col(
            "size"
        )

    remainder = col("target") - col("epochs") * col("source_size")
    buckets = buckets.join(quotas.select("key", remainder.alias("wanted")), "key")
    for bits in range(RANGE_BITS, 64, RANGE_BITS):
        cutoff_buckets = space.store(
            buckets.withColumn("wanted", col("wanted") - preceding_size("range"))
            .where("wanted > 0 AND wanted <= size")
            .select("key", "range", "wanted", "rows")
        )
        candidates = look_up(
            hashed.select("*", _hash_bucket(bits)),
            cutoff_buckets,
            ["key", "range"],
            "inner",
        )
        if cutoff_buckets.where(col("rows") > SORTED_ROWS).isEmpty():
            break
        buckets = candidates.groupBy(
            "key", "wanted", _hash_bucket(bits + RANGE_BITS)
        ).agg(*_size_aggregates())

    is_sampled = col("before") + col("size") / 2 <= col("wanted")
    preceding_hash = try_subtract("draw", lit(1))
    return (
        candidates.groupBy("key", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", preceding_size("draw"))
        .where("before < wanted AND wanted <= before + size")
        .select(
            "key", when(is_sampled, col("draw")).otherwise(preceding_hash).alias("cut")
        )
    )
