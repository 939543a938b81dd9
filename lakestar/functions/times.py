"""Durations, calendar buckets and time zones. All functions assume the session time zone is UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    from_utc_timestamp,
    lit,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end``, flooring both to whole seconds first."""
    return (unix_seconds(end) - unix_seconds(start)) / MINUTE


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains ``timestamp``."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the fixed-width bucket that contains ``timestamp``."""
    return timestamp_seconds(time_bucket(timestamp, bucket_seconds) * bucket_seconds)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return time_bucket_start(timestamp, HOUR)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(timestamp, "month")


def is_weekend(timestamp: Column | str) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday(timestamp) >= 5


def wall_clock_to_instant(
    local_time: Column, time_zone: str, not_before: Column | None = None
) -> Column:
    """Convert a wall-clock time in ``time_zone`` to a UTC instant.

    A nonexistent time (DST gap) uses the offset in effect before the transition. An ambiguous time (DST overlap)
    resolves to the earlier instant, unless that is before ``not_before``.
    """
    earlier_utc = to_utc_timestamp(local_time, time_zone)
    if not_before is None:
        return earlier_utc
    next_offset_utc = add_seconds(
        to_utc_timestamp(add_seconds(local_time, DAY), time_zone), -DAY
    )
    is_same_local_time = from_utc_timestamp(next_offset_utc, time_zone) == local_time
    return when(
        (earlier_utc < not_before) & is_same_local_time, next_offset_utc
    ).otherwise(earlier_utc)
