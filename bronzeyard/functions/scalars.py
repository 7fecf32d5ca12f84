"""Strict parsers and helpers for strings and numbers. Invalid input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
INTEGER_PATTERN = "[+-]?[0-9]+"


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def parse_integer(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and optional fractional part as a double."""
    return when(is_full_match(text, r"-?[0-9]+(\.[0-9]+)?"), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(
        is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def is_finite(number: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def is_positive_amount(number: Column) -> Column:
    """Check whether the number is finite and greater than zero."""
    return is_finite(number) & (number > 0)


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a string, for use in equality comparisons."""
    return unhex(sha2(text, 256))


def fingerprint(*values: Column | str) -> Column:
    """Return a fast 128-bit hash for equality comparisons. Values must not contain nulls."""
    return struct(
        *[xxhash64(lit(half), *values).alias(half) for half in ("high", "low")]
    )
