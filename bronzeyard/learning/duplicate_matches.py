"""Probabilistic record linkage of tender listings using the Fellegi-Sunter model (1969).

Listings that share a hint estimate how often each field agrees between true duplicates (the
m-probability), and random pairs estimate how often it agrees by chance (the u-probability). The log
of the ratio is the match weight of an agreement or disagreement. Different hints do not imply
different tenders, because a repeatedly relisted tender accumulates several hints.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    count_if,
    create_map,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    size,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from bronzeyard.core import scratch
from bronzeyard.core.skew import look_up
from bronzeyard.functions.scalars import digest, null_if_empty, parse_iso_date
from bronzeyard.functions.wording import jaccard, shingles, words
from bronzeyard.operators.duplicates import HINT_COLUMN
from bronzeyard.operators.similarity import find_similar_listings
from bronzeyard.sources.tables import Workspace

_TEXT_COLUMNS = ["title", "description", "buyer_name"]
_DATE_COLUMNS = ["published_date", "closing_date"]
_CATEGORICAL_COLUMNS = ["category_raw", "region", "currency_code"]
MATCH_INPUTS = [
    HINT_COLUMN,
    *_TEXT_COLUMNS,
    *_DATE_COLUMNS,
    *_CATEGORICAL_COLUMNS,
    "estimated_value",
]

# Minimum text similarity for a pair of listings to be scored.
CANDIDATE_SIMILARITY = 0.5
HOLDOUT_MODULUS = 5
SCORED, COPY = "scored", "copy"
_AGREEMENT_LEVELS = ["same", "close", "different"]


@dataclass(frozen=True)
class MatchResult:
    """The scored pairs, the learned match weights per field, and the holdout evaluation report."""

    pairs: DataFrame
    weights: DataFrame
    report: DataFrame


def match_listings(
    listings: DataFrame, workspace: Workspace, miss_chance: float = 0.005
) -> MatchResult:
    """Train on hinted listings and score similar pairs in which at least one side has no hint.

    A pair of long texts with similarity exactly ``CANDIDATE_SIMILARITY`` is missed with probability
    ``miss_chance``. More similar pairs are missed less often, and pairs of short texts never are.

    Listings from one source that agree on all compared fields are exact duplicates and score the
    same, so the first represents its group. A row with ``relation`` 'scored' applies to every
    pairing of the ``left_copies`` with the ``right_copies``. Rows with relation 'copy' list group
    members, with the representative on the left, a duplicate on the right, and probability 1.
    """
    profiles = scratch.materialize(
        listings.select("delivery_id", _normalized_profile().alias("profile"))
    )
    num_listings = profiles.count()
    with scratch.workspace(listings.sparkSession) as space:
        examples = space.store(_build_training_pairs(space, profiles, num_listings))
        train_df = examples.where("NOT is_held_out")
        weights = workspace.store("match_weights", _learn_weights(train_df))
        # The prior assumes that each listing has about one duplicate in the dataset.
        probability = _match_probability(weights, prior_odds=1 / max(num_listings, 1))
        is_match = probability >= 0.5
        metrics = examples.where("is_held_out").agg(
            count_if("is_duplicate").alias("hinted_pairs"),
            avg(when(col("is_duplicate"), is_match.cast("int"))).alias("recall"),
            count_if(~col("is_duplicate")).alias("random_pairs"),
            avg(when(~col("is_duplicate"), is_match.cast("int"))).alias(
                "false_match_rate"
            ),
        )
        report = workspace.store("match_model_report", metrics)

    members = _group_exact_duplicates(listings)
    copy_pairs = members.where("first != delivery_id").select(
        "first", "delivery_id", lit(COPY)
    )
    duplicate_ids = scratch.materialize(copy_pairs.select("delivery_id"))
    deduped = look_up(listings, duplicate_ids, ["delivery_id"], "anti")
    similar = find_similar_listings(
        deduped, CANDIDATE_SIMILARITY, band_rows=4, miss_chance=miss_chance
    )
    candidate_pairs = similar.drop("similarity").withColumn("relation", lit(SCORED))
    pair_ids = scratch.materialize(candidate_pairs.union(copy_pairs))

    profiles_with_counts = profiles.join(members.drop("first"), "delivery_id")
    pairs = pair_ids
    for side in ("left", "right"):
        side_profiles = profiles_with_counts.toDF(
            f"{side}_delivery_id", side, f"{side}_copies"
        )
        pairs = look_up(
            pairs, side_profiles, [f"{side}_delivery_id"], "inner", skewed_like=pair_ids
        )
    is_copy = col("relation") == COPY
    pairs = (
        pairs.where(is_copy | col("left.hint").isNull() | col("right.hint").isNull())
        .withColumn("levels", _agreement_levels(col("left"), col("right")))
        .select(
            "left_delivery_id",
            "right_delivery_id",
            col("left.source_system").alias("left_source_system"),
            col("left.source_record_id").alias("left_record_id"),
            col("right.source_system").alias("right_source_system"),
            col("right.source_record_id").alias("right_record_id"),
            when(is_copy, 1.0).otherwise(probability).alias("match_probability"),
            (is_copy | is_match).alias("is_match"),
            *("relation", "left_copies", "right_copies"),
        )
    )
    return MatchResult(pairs, weights, report)


def _group_exact_duplicates(listings: DataFrame) -> DataFrame:
    """Map each listing to its duplicate group's lowest ID (``first``) and size (``copies``)."""
    has_hint = null_if_empty(col(HINT_COLUMN)).isNotNull()
    row_hash = digest(
        to_json(struct("source_system", *MATCH_INPUTS).withField(HINT_COLUMN, has_hint))
    )
    with scratch.held_briefly(
        listings.select("delivery_id", row_hash.alias("content"))
    ) as hashes:
        groups = hashes.groupBy("content").agg(
            F.min("delivery_id").alias("first"), count("*").alias("copies")
        )
        return scratch.materialize(look_up(hashes, groups, ["content"]).drop("content"))


def _normalized_profile() -> Column:
    """Build a struct of a listing's comparison fields, with case and whitespace normalised."""
    return struct(
        "source_system",
        "source_record_id",
        null_if_empty(col(HINT_COLUMN)).alias("hint"),
        *[shingles(words(name), 1).alias(name) for name in _TEXT_COLUMNS],
        *[parse_iso_date(col(name)).alias(name) for name in _DATE_COLUMNS],
        *[
            null_if_empty(array_join(words(name), " ")).alias(name)
            for name in _CATEGORICAL_COLUMNS
        ],
        "estimated_value",
    )


def _agreement_levels(left: Column, right: Column) -> Column:
    """Map each field to its agreement level, or to null if it is missing on either side."""
    same, close, different = _AGREEMENT_LEVELS

    def to_level(
        similarity: Column, same_threshold: float, close_threshold: float
    ) -> Column:
        level = when(similarity >= same_threshold, same).when(
            similarity >= close_threshold, close
        )
        return level.when(similarity.isNotNull(), different)

    levels = {}
    for name in _TEXT_COLUMNS:
        both_non_empty = least(size(left[name]), size(right[name])) > 0
        levels[name] = when(
            both_non_empty, to_level(jaccard(left[name], right[name]), 0.95, 0.6)
        )
    for name in [*_DATE_COLUMNS, *_CATEGORICAL_COLUMNS]:
        levels[name] = to_level((left[name] == right[name]).cast("int"), 1, 1)
    values = [left.estimated_value, right.estimated_value]
    relative_diff = try_divide(
        F.abs(values[0] - values[1]), greatest(*map(F.abs, values))
    )
    levels["estimated_value"] = to_level(1 - relative_diff, 0.999, 0.9)
    return create_map(
        *[part for name, level in levels.items() for part in (lit(name), level)]
    )


def _build_training_pairs(
    space: scratch.ScratchSpace, profiles: DataFrame, num_listings: int
) -> DataFrame:
    """Build cross-source pairs: positives from hint groups and negatives from random groups."""

    def pair_within_groups(group_key: Column, is_duplicate: bool) -> DataFrame:
        grouped = profiles.withColumn("group", group_key).where("group IS NOT NULL")
        # Order sources pseudo-randomly per group. The first and last listings are the anchors
        # that the group's members are paired with.
        sort_key = struct(xxhash64("group", "profile.source_system"), "delivery_id")
        aggs = {
            "first_id": min_by("delivery_id", sort_key),
            "first": min_by("profile", sort_key),
            "last": max_by("profile", sort_key),
        }
        is_multi_source = col("first.source_system") != col("last.source_system")
        if is_duplicate:
            groups = grouped.groupBy("group").agg(
                *[agg.alias(name) for name, agg in aggs.items()]
            )
            with_anchors = look_up(
                grouped, space.store(groups.where(is_multi_source)), ["group"], "inner"
            )
        else:
            # Unlike hint groups, random groups are always small, so a single shuffle is enough.
            window = Window.partitionBy("group")
            with_anchors = grouped.withColumns(
                {name: agg.over(window) for name, agg in aggs.items()}
            )
        left = col("profile")
        right = col("partner")
        first = col("first")
        partner = when(
            left.source_system == first.source_system, col("last")
        ).otherwise(first)
        return (
            with_anchors.where(
                is_multi_source & (col("delivery_id") != col("first_id"))
            )
            .withColumn("partner", partner)
            .select(
                lit(is_duplicate).alias("is_duplicate"),
                (xxhash64("group") % HOLDOUT_MODULUS == 0).alias("is_held_out"),
                _agreement_levels(left, right).alias("levels"),
            )
        )

    bucket = pmod(xxhash64("delivery_id"), lit(max(num_listings // 3, 1)))
    return pair_within_groups(col("profile.hint"), True).unionByName(
        pair_within_groups(bucket, False)
    )


def _learn_weights(examples: DataFrame) -> DataFrame:
    """Estimate a match weight per field and agreement level. Smoothing keeps weights finite."""

    def smoothed_rate(count_column: str) -> Column:
        field_total = F.sum(count_column).over(Window.partitionBy("field"))
        return (col(count_column) + 0.5) / (field_total + 0.5 * len(_AGREEMENT_LEVELS))

    return (
        examples.select("is_duplicate", explode("levels").alias("field", "level"))
        .where(col("level").isNotNull())
        .groupBy("field", "level")
        .agg(
            count_if("is_duplicate").alias("hinted_pairs"),
            count_if(~col("is_duplicate")).alias("random_pairs"),
        )
        .withColumn(
            "weight", log(smoothed_rate("hinted_pairs") / smoothed_rate("random_pairs"))
        )
    )


def _match_probability(weights: DataFrame, prior_odds: float) -> Column:
    """Build the probability expression over ``levels``, using at most three weights per field."""
    log_odds = lit(math.log(prior_odds))
    for field, level, weight in sorted(
        weights.select("field", "level", "weight").collect()
    ):
        log_odds += when(col("levels")[field] == level, weight).otherwise(0.0)
    return 1 / (1 + exp(-log_odds))
