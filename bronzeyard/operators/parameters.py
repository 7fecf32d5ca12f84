"""Resolve scheduler or user parameters into a run context."""

import re
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, md5, regexp_replace

from bronzeyard.functions.scalars import (
    INTEGER_PATTERN,
    WHITE_SPACE,
    null_if_empty,
    parse_integer,
    strip_white_space,
)
from bronzeyard.functions.times import utc_now

DEFAULT_ENVIRONMENT = "synthetic"
DEFAULT_SEED = 42


@dataclass(frozen=True)
class RunContext:
    """Lineage metadata for everything a run writes, set once when the run starts."""

    batch_id: str
    environment: str
    is_synthetic: bool
    started_at: datetime

    @classmethod
    def start(
        cls,
        batch_id: object = None,
        environment: str | None = None,
        is_synthetic: bool | None = None,
    ) -> "RunContext":
        """Create the context for a run starting now.

        A missing or blank batch id becomes a new UUID, so only runs with an explicit id can be
        retried. ``is_synthetic`` defaults to whether the environment is the synthetic one.
        """
        given_id = "" if batch_id is None else str(batch_id).strip(WHITE_SPACE)
        environment = resolve_environment(environment)
        if is_synthetic is None:
            is_synthetic = environment == DEFAULT_ENVIRONMENT
        return cls(given_id or str(uuid4()), environment, is_synthetic, utc_now())


def resolve_environment(environment: str | None) -> str:
    """Return the trimmed environment, or the default if it is None. An empty string stays empty."""
    return (
        DEFAULT_ENVIRONMENT if environment is None else environment.strip(WHITE_SPACE)
    )


def resolve_seed(seed: int | str | None) -> int:
    """Parse the seed as a 64-bit integer, or return the default if it is None."""
    if seed is None:
        return DEFAULT_SEED
    text = str(seed).strip(WHITE_SPACE)
    if not re.fullmatch(INTEGER_PATTERN, text) or not -(2**63) <= int(text) < 2**63:
        raise ValueError(f"the seed {seed!r} is not a 64-bit integer")
    return int(text)


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Resolve a DataFrame of run requests using the same rules as for a single run.

    An invalid seed sets ``is_valid`` to false for its row instead of raising.
    """
    given_id = null_if_empty(strip_white_space(col("p_ingestion_batch_id")))
    environment = strip_white_space(col("p_source_environment"))
    seed = parse_integer(
        strip_white_space(coalesce("p_random_state", lit(str(DEFAULT_SEED))))
    )
    return requests.withColumns(
        {
            "given_batch_id": given_id,
            "ingestion_batch_id": coalesce(
                given_id, _retry_safe_uuid(col("request_id"))
            ),
            "source_environment": coalesce(environment, lit(DEFAULT_ENVIRONMENT)),
            "seed": seed,
            "is_valid": seed.isNotNull(),
        }
    )


def _retry_safe_uuid(key: Column) -> Column:
    """Generate a UUID per key, new on each call but, unlike ``uuid()``, stable on task retries."""
    hex_digest = md5(concat(lit(uuid4().hex), key.cast("string")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
    )
