"""Deterministic data masking, to make feeds usable in test environments."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from bronzeyard.entities import BUYERS, OPPORTUNITIES, Feed
from bronzeyard.functions.draws import RandomDraws
from bronzeyard.operators.synthesis import (
    NULL_RATES,
    draw_buyer_traits,
    draw_status,
    draw_terms,
    is_dropped,
)
from bronzeyard.schemas import SOURCE_RECORD_KEY


def mask(
    df: DataFrame,
    generate_replacements: Callable[[RandomDraws], dict[str, Column]],
    seed: int | Column,
    key_columns: Sequence[str] = tuple(SOURCE_RECORD_KEY),
) -> DataFrame:
    """Replace columns with synthetic values seeded by key, so they match across deliveries."""
    return df.withColumns(generate_replacements(RandomDraws(seed, *key_columns)))


def blank_out(
    df: DataFrame,
    null_rates: Mapping[str, float],
    seed: int,
    key_columns: Sequence[str],
) -> DataFrame:
    """Set each listed column to null at its rate; ``<column>_dropped`` flags the affected rows."""
    draws = RandomDraws(seed, *key_columns)
    updates = {}
    for column, rate in null_rates.items():
        dropped = is_dropped(draws, column, rate)
        updates |= {column: when(~dropped, col(column)), f"{column}_dropped": dropped}
    return df.withColumns(updates)


def masked_feeds(buyers: DataFrame, opportunities: DataFrame, seed: int) -> list[Feed]:
    """Return both feeds with buyer attributes and opportunity statuses, dates and amounts masked.

    Ids, names and free text are unchanged, which preserves skew, duplicates and relationships. This
    hides commercial terms but does not anonymize the data.
    """
    masked_opportunities = mask(
        opportunities, lambda draws: draw_status(draws) | draw_terms(draws), seed
    )
    return [
        Feed(BUYERS, mask(buyers, draw_buyer_traits, seed)),
        Feed(
            OPPORTUNITIES,
            blank_out(masked_opportunities, NULL_RATES, seed, SOURCE_RECORD_KEY),
        ),
    ]
