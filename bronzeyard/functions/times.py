"""Arithmetic on UTC TIMESTAMP_NTZ values, independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_micros

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. Timezone-aware datetimes are converted to UTC first."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of seconds from start to end, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return ((timestamp - time_literal(_EPOCH)).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def to_zoned_timestamp(timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to the same instant as TIMESTAMP_LTZ, as watermarks require."""
    return timestamp_micros(epoch_micros(timestamp))
