"""Near-duplicate detection for listings from different sources.

Texts are deduplicated within each source, then bucketed to generate candidate pairs: short texts by
prefix filtering on rare shingles, which has no false negatives, and long texts by MinHash LSH band.
Texts from different sources are paired within each bucket, and pairs that cannot reach the
threshold are pruned before any shuffle. The rest are verified with exact Jaccard similarity.

Bucket sizes are not capped. LSH buckets skewed by several sources are split by their texts' rarest
shingles, which loses no similar pair, and large buckets are processed in tiles of bounded size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bronzeyard.core.frames import get_shuffle_partitions
from bronzeyard.core.scratch import ScratchSpace, materialize, workspace
from bronzeyard.core.skew import PROBE_FRACTION, look_up
from bronzeyard.functions.scalars import fingerprint
from bronzeyard.functions.wording import (
    BITMAP_WORDS,
    jaccard,
    minhash_bands,
    parity_bitmap,
    shingles,
    words,
)

CROWDED_BUCKET = 64
TILE_SIDE = 256
# The bitmap filter stays selective as long as it has at least two bits per shingle.
SHORT_TEXT_MAX_SHINGLES = 32 * BITMAP_WORDS
# Approximate maximum number of short texts that one task pairs without tiling.
UNTILED_BUCKET = 10_000
# Approximate sample size for estimating shingle frequencies. Affects performance, never results.
SAMPLED_SHINGLES = 4_000_000

_BITMAP_COLUMNS = [f"bits_{word}" for word in range(BITMAP_WORDS)]


def find_similar_listings(
    listings: DataFrame,
    threshold: float = 0.7,
    shingle_words: int = 3,
    band_rows: int = 5,
    miss_chance: float = 0.005,
) -> DataFrame:
    """Find cross-source listing pairs whose shingle sets have Jaccard similarity >= ``threshold``.

    ``listings`` has a unique ``delivery_id``, ``source_system``, ``title`` and ``description``.
    Results are exact for texts with up to ``SHORT_TEXT_MAX_SHINGLES`` shingles. For longer ones,
    ``miss_chance`` is the false negative rate at the threshold; it falls quickly above it, to zero
    for identical sets. Raising ``band_rows`` gives fewer false candidates but needs more bands.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    bands = math.ceil(math.log(miss_chance) / math.log(1 - threshold**band_rows))
    with workspace(listings.sparkSession) as scratch:
        shingled = scratch.store(
            listings.withColumn(
                "shingles", shingles(words("title", "description"), shingle_words)
            )
            .withColumn("content", fingerprint("source_system", "shingles"))
            .select("delivery_id", "source_system", "shingles", "content")
        )
        shingled = shingled.where(F.size("shingles") > 0)
        dup_groups = scratch.store(
            shingled.groupBy("content")
            .agg(F.min("delivery_id").alias("text"), count("*").alias("copies"))
            .where(F.col("copies") > 1)
        )
        hashes = shingled.select("content", "delivery_id")
        duplicates = scratch.store(
            look_up(hashes, dup_groups, ["content"], "inner").drop("content")
        )
        redundant_ids = duplicates.where("delivery_id != text").select("delivery_id")
        texts = look_up(shingled, redundant_ids, ["delivery_id"], "anti").select(
            F.col("delivery_id").alias("text"), "source_system", "shingles"
        )
        prefix_candidates = _find_prefix_candidates(scratch, texts, threshold)
        lsh_candidates = _find_lsh_candidates(
            scratch, texts, threshold, bands, band_rows
        )
        candidates = scratch.store(prefix_candidates.union(lsh_candidates).distinct())
        return _expand_to_listing_pairs(
            _verified(candidates, texts, threshold), duplicates
        )


def _bucket_item(max_overlap: Column) -> Column:
    """Build a text's bucket entry. ``max_overlap`` bounds the overlap of pairs first seen there."""
    bits = [
        F.col("bitmap")[word].alias(name) for word, name in enumerate(_BITMAP_COLUMNS)
    ]
    return struct("text", "size", max_overlap.alias("rest"), *bits).alias("item")


def _summarize_texts(texts: DataFrame, buckets: Column) -> DataFrame:
    return texts.select(
        "text",
        "source_system",
        F.size("shingles").alias("size"),
        parity_bitmap(F.col("shingles")).alias("bitmap"),
        buckets.alias("buckets"),
    )


def _filter_candidate_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs whose upper bound on Jaccard similarity reaches the threshold."""
    left, right = F.col("left"), F.col("right")
    total_size = left["size"] + right["size"]
    hamming = sum(
        bit_count(left[name].bitwiseXOR(right[name])) for name in _BITMAP_COLUMNS
    )
    max_overlap = least(left.rest, right.rest, shiftright(total_size - hamming, 1))
    return pairs.where(max_overlap / (total_size - max_overlap) >= threshold).select(
        least(left.text, right.text).alias("left_text"),
        greatest(left.text, right.text).alias("right_text"),
    )


def _find_prefix_candidates(
    scratch: ScratchSpace, texts: DataFrame, threshold: float
) -> DataFrame:
    """Generate candidate pairs of short texts by prefix filtering, with no false negatives.

    With shingles sorted rarest first, the first one that two similar texts share starts a suffix
    long enough to reach the threshold in both. In the smaller text it also lies in the stricter
    prefix flagged by ``leads``, where the suffix is long enough to match a text of the same size.
    """
    short_texts = texts.where(F.size("shingles") <= SHORT_TEXT_MAX_SHINGLES)
    sorted_shingles = _sort_shingles_by_frequency(short_texts)

    def assign_buckets(df: DataFrame) -> DataFrame:
        size = F.col("size")
        suffix_len = F.col("size") - F.col("place")
        is_leading = suffix_len / (2 * size - suffix_len) >= threshold
        return (
            _summarize_texts(df, sorted_shingles)
            .select("*", posexplode("buckets").alias("place", "bucket"))
            .where(suffix_len / size >= threshold)
            .select(
                "bucket",
                "source_system",
                _bucket_item(suffix_len),
                is_leading.alias("leads"),
            )
        )

    sample_counts = (
        assign_buckets(short_texts.sample(PROBE_FRACTION, seed=0))
        .groupBy("bucket")
        .count()
    )
    large_buckets, num_large_buckets = scratch.store_counted(
        sample_counts.where(F.col("count") > UNTILED_BUCKET * PROBE_FRACTION).select(
            "bucket"
        )
    )
    members = assign_buckets(short_texts)
    if not num_large_buckets:
        return _filter_candidate_pairs(_pair_medium_buckets(members), threshold)
    pairs = _pair_medium_buckets(look_up(members, large_buckets, ["bucket"], "anti"))
    tiled = _pair_in_tiles(
        scratch, scratch.store(look_up(members, large_buckets, ["bucket"], "semi"))
    )
    return _filter_candidate_pairs(pairs, threshold).union(
        _filter_candidate_pairs(tiled, threshold)
    )


def _sort_shingles_by_frequency(texts: DataFrame) -> Column:
    """Sort ``shingles`` by ascending estimated frequency, using one global order for all texts."""
    total = texts.agg(F.sum(F.size("shingles"))).first()[0] or 1
    exploded = texts.select(explode("shingles").alias("shingle"))
    counts = (
        exploded.sample(min(1.0, SAMPLED_SHINGLES / total), seed=0)
        .groupBy("shingle")
        .count()
    )
    frequent = counts.where(F.col("count") > 2).toArrow().sort_by("shingle")
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        [col.to_numpy() for col in frequent]
    )

    @arrow_udf("array<bigint>")
    def sort_shingles(shingle_sets: pa.Array) -> pa.Array:
        vocab, vocab_counts = frequent_bc.value
        hashes = shingle_sets.flatten().to_numpy()
        sizes = shingle_sets.value_lengths().to_numpy()
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        frequencies = np.zeros_like(unique_hashes)
        if len(vocab):
            idx = np.searchsorted(vocab, unique_hashes).clip(max=len(vocab) - 1)
            frequencies = np.where(vocab[idx] == unique_hashes, vocab_counts[idx], 0)
        ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        row_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
        order = np.argsort(row_ids * len(unique_hashes) + ranks[inverse])
        return pa.ListArray.from_arrays(
            np.r_[0, sizes.cumsum()].astype(np.int32), hashes[order]
        )

    return sort_shingles("shingles")


def _find_lsh_candidates(
    scratch: ScratchSpace,
    texts: DataFrame,
    threshold: float,
    bands: int,
    band_rows: int,
) -> DataFrame:
    """Generate MinHash LSH candidate pairs among texts that are long or could match a long one."""
    long_texts = texts.where(F.size("shingles") >= SHORT_TEXT_MAX_SHINGLES * threshold)
    summaries = scratch.store(
        _summarize_texts(long_texts, minhash_bands(F.col("shingles"), bands, band_rows))
    )
    members = summaries.select(
        _bucket_item(F.col("size")), "source_system", explode("buckets").alias("bucket")
    )
    multi_source_members = _filter_multi_source_buckets(scratch, members)
    is_skewed = F.col("crowd") > CROWDED_BUCKET
    pairs = _pair_small_buckets(multi_source_members.where(~is_skewed))
    skewed = multi_source_members.where(is_skewed)
    if not skewed.isEmpty():
        rebucketed = _split_skewed_buckets(
            scratch, skewed, long_texts, threshold
        ).withColumn("leads", lit(True))
        pairs = pairs.unionByName(_pair_in_tiles(scratch, rebucketed))
    return _filter_candidate_pairs(pairs, threshold)


def _filter_multi_source_buckets(
    scratch: ScratchSpace, members: DataFrame
) -> DataFrame:
    multi_source_buckets = (
        members.groupBy("bucket")
        .agg(
            count("*").alias("crowd"),
            F.min(xxhash64("source_system")).alias("one_source"),
            F.max(xxhash64("source_system")).alias("other_source"),
        )
        .where(F.col("one_source") != F.col("other_source"))
        .select("bucket", "crowd")
    )
    return scratch.store(look_up(members, multi_source_buckets, ["bucket"], "inner"))


def _split_skewed_buckets(
    scratch: ScratchSpace, skewed: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Split buckets skewed by several sources. Those dominated by one already yield few pairs."""
    sizes = skewed.groupBy("bucket", "source_system").count()
    minority_counts = sizes.groupBy("bucket").agg(
        (F.sum("count") - F.max("count")).alias("outsiders")
    )
    to_split = scratch.store(minority_counts.where(F.col("outsiders") > CROWDED_BUCKET))
    if to_split.isEmpty():
        return skewed
    members = look_up(skewed, to_split, ["bucket"], "semi").withColumn(
        "text", F.col("item.text")
    )
    member_texts = texts.join(members, "text", "semi")
    prefixes = _filter_multi_source_buckets(
        scratch, _rarest_shingles(member_texts, threshold)
    )
    rebucketed = members.join(
        prefixes.select("text", F.col("bucket").alias("shingle")), "text"
    ).select("item", "source_system", xxhash64("bucket", "shingle").alias("bucket"))
    unchanged = look_up(skewed, to_split, ["bucket"], "anti")
    return unchanged.unionByName(_filter_multi_source_buckets(scratch, rebucketed))


def _rarest_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """Bucket each text by its prefix: enough of its rarest shingles that similar texts share one.

    Bucket skew comes from boilerplate, whose shingles are frequent and therefore sort last.
    """
    text_key = ["text", "source_system"]
    exploded = texts.select(*text_key, explode("shingles").alias("shingle"))
    with_counts = look_up(
        exploded, exploded.groupBy("shingle").count(), ["shingle"], "inner"
    )
    ranked = sort_array(collect_list(struct("count", "shingle")))
    min_overlap = floor(F.size(ranked) * threshold).cast("int")
    prefix = F.slice(ranked.shingle, 1, F.size(ranked) - min_overlap + 1)
    return with_counts.groupBy(*text_key).agg(explode(prefix).alias("bucket"))


def _tile_number(id_col: str, count_col: str) -> Column:
    return pmod(xxhash64(id_col), ceil(F.col(count_col) / TILE_SIDE)).alias("tile")


def _explode_tile_pairs(tile_pairs: DataFrame) -> DataFrame:
    """Explode tile pairs into item pairs, repartitioning first to distribute the work."""
    num_partitions = get_shuffle_partitions(tile_pairs.sparkSession)
    return (
        tile_pairs.repartition(num_partitions, array_min("left"), array_min("right"))
        .withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
    )


def _pair_small_buckets(members: DataFrame) -> DataFrame:
    """Generate pairs with a self-join, for buckets of at most ``CROWDED_BUCKET`` texts."""
    items = members.select("bucket", "source_system", "item")
    left, right = (
        items.toDF("bucket", f"{side}_source", side) for side in ("left", "right")
    )
    return (
        left.join(right, "bucket")
        .where("left_source < right_source")
        .select("left", "right")
    )


def _pair_medium_buckets(members: DataFrame) -> DataFrame:
    """Generate pairs with a single shuffle, for buckets of up to about ``UNTILED_BUCKET`` texts."""
    num_partitions = get_shuffle_partitions(members.sparkSession)
    item = F.col("item").withField("source", F.col("source_system"))
    return (
        members.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .agg(
            collect_list(when(F.col("leads"), item)).alias("left"),
            collect_list(item).alias("right"),
        )
        .where(F.size("right") > 1)
        .withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
        .where("left.size <= right.size AND left.source != right.source")
    )


def _pair_in_tiles(scratch: ScratchSpace, members: DataFrame) -> DataFrame:
    """Generate pairs for buckets of any size. At least one text in each pair has ``leads`` set."""
    keys = ["bucket", "source_system"]
    sizes = members.groupBy(*keys).count()
    tiles = scratch.store(
        look_up(members, sizes, keys, "inner")
        .groupBy(*keys, "leads", _tile_number("item.text", "count"))
        .agg(collect_list("item").alias("items"))
    )
    # Replicate each tile to every later-sorting source in its bucket to avoid same-source pairs.
    left = tiles.toDF("bucket", "own_source", "own_leads", "tile", "left")
    replicated = left.join(sizes, "bucket").where(
        F.col("own_source") < F.col("source_system")
    )
    tile_pairs = replicated.join(
        tiles.select(*keys, "leads", F.col("items").alias("right")), keys
    )
    return _explode_tile_pairs(
        tile_pairs.where("own_leads OR leads").select("left", "right")
    )


def _verified(candidates: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    pairs = candidates
    for side in ("left", "right"):
        shingle_sets = texts.select("text", "shingles").toDF(f"{side}_text", side)
        pairs = look_up(
            pairs, shingle_sets, [f"{side}_text"], "inner", skewed_like=candidates
        )
    similarity = jaccard(F.col("left"), F.col("right")).alias("similarity")
    scored_pairs = pairs.select("left_text", "right_text", similarity)
    return materialize(scored_pairs.where(F.col("similarity") >= threshold))


def _expand_to_listing_pairs(pairs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Expand text pairs into listing pairs. A text's ID is its listings' lowest ``delivery_id``."""
    tiles = materialize(
        duplicates.groupBy("text", _tile_number("delivery_id", "copies"))
        .agg(collect_list("delivery_id").alias("deliveries"))
        .drop("tile")
    )
    tile_pairs = pairs
    for side in ("left", "right"):
        text_col = f"{side}_text"
        joined = look_up(
            tile_pairs, tiles.toDF(text_col, side), [text_col], skewed_like=pairs
        )
        tile_pairs = joined.withColumn(side, coalesce(side, array(text_col)))
    return _explode_tile_pairs(tile_pairs).select(
        least("left", "right").alias("left_delivery_id"),
        greatest("left", "right").alias("right_delivery_id"),
        "similarity",
    )
