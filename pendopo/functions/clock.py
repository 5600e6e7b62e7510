"""Arithmetic on wall-clock times (`timestamp_ntz`), independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import dayofweek, floor, lit, trunc, when

SECONDS_PER_HOUR = 3600

_ORIGIN = datetime(1, 1, 1)
_SUNDAY, _SATURDAY = 1, 7


def wall_clock_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal with the same value in every session time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01."""
    return (timestamp - wall_clock_literal(_ORIGIN)).cast("bigint")


def to_fractional_seconds(timestamp: Column) -> Column:
    """Like `to_seconds`, but return a decimal with microsecond precision."""
    return (timestamp - wall_clock_literal(_ORIGIN)).cast("decimal(20, 6)")


def from_seconds(seconds: Column) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp. Inverse of `to_seconds`."""
    return wall_clock_literal(_ORIGIN) + seconds.cast("bigint").cast("interval second")


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window, such as a clock hour, containing the timestamp."""
    return floor(to_seconds(timestamp) / int(duration.total_seconds()))


def hour_start(timestamp: Column) -> Column:
    seconds = to_seconds(timestamp)
    return from_seconds(seconds - seconds % SECONDS_PER_HOUR)


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(date_col.cast("date"), "week")


def weekend_flag(date_col: Column | str) -> Column:
    return when(dayofweek(date_col).isin(_SATURDAY, _SUNDAY), "Weekend").otherwise(
        "Weekday"
    )
