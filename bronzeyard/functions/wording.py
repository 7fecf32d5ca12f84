"""Tokenisation, shingling and MinHash banding. Input text is never truncated."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrow_udf,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

BITMAP_WORDS = 4


def words(*texts: Column | str) -> Column:
    """Split text columns into lowercase alphanumeric tokens. Null values yield no tokens."""
    return regexp_extract_all(lower(concat_ws(" ", *texts)), lit(r"[\p{L}\p{Nd}]+"), 0)


def shingles(tokens: Column, n: int) -> Column:
    """Return the distinct word n-grams as sorted 64-bit hashes."""

    def hash_ngrams(items: Column) -> Column:
        start_tokens = F.slice(items, 1, greatest(size(items) - (n - 1), lit(0)))
        return transform(
            start_tokens, lambda _, i: xxhash64(*[get(items, i + j) for j in range(n)])
        )

    # Passing the array as a lambda argument evaluates it once rather than once per n-gram.
    return sort_array(array_distinct(flatten(transform(array(tokens), hash_ngrams))))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets, or null if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return try_divide(intersection_size, size(left) + size(right) - intersection_size)


def parity_bitmap(hashes: Column) -> Column:
    """Build a bitmap of ``BITMAP_WORDS`` longs by toggling one bit for each hash in a set.

    Shared hashes cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """

    @arrow_udf("array<bigint>")
    def build_bitmaps(sets: pa.Array) -> pa.Array:
        word, bit = np.divmod(sets.flatten().to_numpy() % (64 * BITMAP_WORDS), 64)
        row_idx = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
        bitmaps = np.zeros(len(sets) * BITMAP_WORDS, dtype=np.int64)
        np.bitwise_xor.at(bitmaps, row_idx * BITMAP_WORDS + word, 1 << bit)
        offsets = np.arange(0, bitmaps.size + 1, BITMAP_WORDS, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, bitmaps)

    return build_bitmaps(hashes)


def minhash_bands(hashes: Column, bands: int, band_rows: int) -> Column:
    """Compute one MinHash LSH key per band for a non-empty set of hashes.

    Two sets with Jaccard similarity s collide in a given band with probability s ** band_rows.
    """
    coeffs = (
        np.random.default_rng(0).integers(
            2**64, size=(bands, band_rows), dtype=np.uint64
        )
        | 1
    )

    @arrow_udf("array<bigint>")
    def compute_band_keys(sets: pa.Array) -> pa.Array:
        elements = sets.flatten().to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        keys = np.zeros((len(sets), bands), dtype=np.uint64)
        for band, multipliers in enumerate(coeffs):
            for multiplier in multipliers:
                keys[:, band] += (
                    np.minimum.reduceat(elements * multiplier, starts) * multiplier
                )
        key_offsets = np.arange(0, keys.size + 1, bands, dtype=np.int32)
        return pa.ListArray.from_arrays(key_offsets, keys.view(np.int64).ravel())

    return compute_band_keys(hashes)
