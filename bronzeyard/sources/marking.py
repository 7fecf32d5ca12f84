"""Mark stored rows that match a DataFrame of keys, without shuffling their non-key columns."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    floor,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from bronzeyard.core.frames import fits_broadcast, has_small_inputs
from bronzeyard.core.scratch import held_briefly
from bronzeyard.core.skew import look_up

MATCHES = "_matches"
POSITION_COLUMNS = ["_file", "_row"]

_WORDS_PER_BLOCK = 16
_BLOCK = ["_file", "_block"]


@dataclass(frozen=True)
class MarkedRows:
    """Rows with the boolean ``MATCHES`` flag, and whether grouping by file is guaranteed."""

    rows: DataFrame
    by_file: bool


def with_position(stored: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMNS`` (file path and row index) to rows read directly from Parquet."""
    metadata = stored.metadataColumn("_metadata")
    return stored.withColumns({"_file": metadata.file_path, "_row": metadata.row_index})


def has_position(df: DataFrame) -> bool:
    return set(POSITION_COLUMNS) <= set(df.columns)


def mark_by_key(df: DataFrame, keys: DataFrame) -> MarkedRows:
    """Mark rows of any DataFrame by joining on all columns of ``keys``, which must be distinct."""
    return _to_marked_rows(look_up(df, _with_match_flag(keys), keys.columns))


@contextmanager
def marked_in_parquet(stored: DataFrame, keys: DataFrame) -> Iterator[MarkedRows]:
    """Mark rows read directly from Parquet. The result is valid only inside the ``with`` block.

    If the keys are too large to broadcast, only the key columns are joined, producing bitmaps of
    matching row positions per file. The full rows are then joined to these bitmaps. Above roughly
    50 million rows the bitmaps may be too large as well, and rows are shuffled in contiguous blocks.
    If the keys include ``POSITION_COLUMNS``, the bitmaps are built without a join.
    """
    if not has_position(keys) and has_small_inputs(keys) and fits_broadcast(keys):
        yield _mark_by_broadcast(stored, keys)
        return
    indexed_df = with_position(stored)
    matched_df = keys
    if not has_position(keys):
        matched_df = look_up(
            indexed_df.select(*keys.columns, *POSITION_COLUMNS),
            keys,
            keys.columns,
            "semi",
        )
    block_index = floor(col("_row") / (64 * _WORDS_PER_BLOCK))
    word_index = (shiftright("_row", 6) % _WORDS_PER_BLOCK).cast("int")
    mask = expr("shiftleft(1L, int(_row % 64))")
    words = [
        bit_or(when(word_index == i, mask).otherwise(0))
        for i in range(_WORDS_PER_BLOCK)
    ]
    blocks = matched_df.withColumn("_block", block_index).groupBy(*_BLOCK)
    with held_briefly(blocks.agg(array(*words).alias("_bits"))) as bitmaps:
        can_broadcast = fits_broadcast(bitmaps)
        if (
            not can_broadcast
            and has_position(keys)
            and fits_broadcast(keys.drop(*POSITION_COLUMNS))
        ):
            # Sparse matches need one block per row, making the bitmaps larger than the keys.
            yield _mark_by_broadcast(stored, keys.drop(*POSITION_COLUMNS).distinct())
            return
        hinted_df = bitmaps.hint("broadcast" if can_broadcast else "shuffle_hash")
        joined_df = indexed_df.withColumn("_block", block_index).join(
            hinted_df, _BLOCK, "left"
        )
        is_match = zeroifnull(col("_bits")[word_index]).bitwiseAND(mask) != 0
        yield MarkedRows(
            joined_df.select(*stored.columns, is_match.alias(MATCHES)), can_broadcast
        )


def _mark_by_broadcast(df: DataFrame, keys: DataFrame) -> MarkedRows:
    return _to_marked_rows(
        df.join(broadcast(_with_match_flag(keys)), keys.columns, "left")
    )


def _with_match_flag(keys: DataFrame) -> DataFrame:
    return keys.withColumn(MATCHES, lit(True))


def _to_marked_rows(joined_df: DataFrame) -> MarkedRows:
    return MarkedRows(
        joined_df.withColumn(MATCHES, col(MATCHES).isNotNull()), by_file=False
    )
