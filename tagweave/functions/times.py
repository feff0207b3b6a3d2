"""UTC date and time expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the precision of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period.total_seconds())


def period_start(period_index: Column, period: timedelta) -> Column:
    """Return the start timestamp of a period, indexed from the Unix epoch."""
    return timestamp_micros(period_index.cast("long") * to_microseconds(period))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return period_start(period_number(timestamp, HOUR), HOUR)


def exceeds_gap(earlier: Column | str, later: Column | str, gap: timedelta) -> Column:
    """Return whether ``later`` is more than ``gap`` after ``earlier``; null if either is null."""
    return unix_micros(later) - unix_micros(earlier) > to_microseconds(gap)
