"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    dayofmonth,
    inline,
    lit,
    month,
    struct,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    year,
)

from gaugeline.functions.columns import ColumnOrName, floor_divide, floor_to

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def shift_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def floor_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned interval of length ``duration``."""
    return timestamp_micros(floor_to(unix_micros(timestamp), to_micros(duration)))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta = SECOND) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return micros_between(start, end) / to_micros(unit)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_divide(unix_micros(timestamp), to_micros(DAY)).cast("int")
    )


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its month."""
    first_day = unix_date(trunc(utc_date(timestamp), "month"))
    return timestamp_micros(first_day.cast("bigint") * to_micros(DAY))


def yyyymm(timestamp: ColumnOrName) -> Column:
    """Return the month as the integer year * 100 + month."""
    date = utc_date(timestamp)
    return year(date) * 100 + month(date)


def yyyymmdd(timestamp: ColumnOrName) -> Column:
    """Return the date as the integer year * 10000 + month * 100 + day."""
    return yyyymm(timestamp) * 100 + dayofmonth(utc_date(timestamp))


def explode_periods(timestamp: ColumnOrName) -> Column:
    """Explode a timestamp into (``grain``, ``period_start``) rows for its hour, day and month."""
    period_starts = {
        "hour": floor_time(timestamp, HOUR),
        "day": floor_time(timestamp, DAY),
        "month": month_start(timestamp),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return inline(array(*periods))


def arrived_within(
    allowed_lateness: timedelta, time_column: str = "event_time"
) -> Column:
    """Return true where a record was received at most ``allowed_lateness`` after its event time."""
    return micros_between(time_column, "received_at") <= to_micros(allowed_lateness)
