"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

from adsift.functions.expressions import ColumnOrName

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of 86,400-second days from ``start`` to ``end``."""
    return micros_between(start, end) / to_micros(DAY)


def is_in_time_range(timestamp_col: str, start_micros: int, end_micros: int) -> Column:
    """Check that a timestamp is in an inclusive range of epoch microseconds. Supports predicate pushdown."""
    return col(timestamp_col).between(
        timestamp_micros(lit(start_micros)), timestamp_micros(lit(end_micros))
    )


def time_bucket_start(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket of size ``width``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(width))))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return trunc(utc_date(timestamp), "week")
