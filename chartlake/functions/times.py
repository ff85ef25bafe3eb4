"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit

from chartlake.functions.text import as_column


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime truncated to seconds, matching how tables store it."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal. `lit(datetime)` would be affected by the system time zone and DST transitions."""
    return lit(timestamp and timestamp.isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from `start` to `end`, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column | str) -> Column:
    return seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(epoch_seconds(timestamp) / bucket_seconds).cast("bigint")
