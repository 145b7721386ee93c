"""Arithmetic on timezone-naive UTC timestamps, in integer microseconds.

`date_trunc`, `date_format` and `timestampdiff` convert a `timestamp_ntz` using the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These functions are independent
of the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    expr,
    lit,
    pmod,
    unix_micros,
    when,
)

from frostline.functions.columns import as_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Inclusive lower and upper bounds for date partitions.
PARTITION_DATE_RANGE = (date(2000, 1, 1), date(2099, 12, 31))

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND_INTERVAL = "INTERVAL 1 MICROSECOND"


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC `datetime` to a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current query's start time in UTC."""
    return from_micros(unix_micros(current_timestamp()))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return call_function(
        "div", as_column(end) - as_column(start), expr(_MICROSECOND_INTERVAL)
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return micros_between(start, end) / HOUR


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(expr(_EPOCH), timestamp)


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a `timestamp_ntz`."""
    return expr(_EPOCH) + expr(_MICROSECOND_INTERVAL) * as_column(micros)


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer `value` down to the nearest multiple of `step`."""
    value = as_column(value)
    return value - pmod(value, lit(step))


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return from_micros(floor_to(to_micros(timestamp), HOUR))


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def to_partition_date(timestamp: Column | str) -> Column:
    """Return the timestamp's partition date, clamped to `PARTITION_DATE_RANGE`.

    A faulty clock can report any year. Clamping bounds the partition count and listing size.
    """
    day, (min_date, max_date) = date_of(timestamp), PARTITION_DATE_RANGE
    return when(day < min_date, min_date).when(day > max_date, max_date).otherwise(day)
