"""Helpers for dates, reporting windows and durations.

Timestamps are timezone-naive, and all functions are independent of the session time zone.
"""

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelloom.functions import ColumnOrName, as_column

_DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?Z?"


def shift_months(base_date: date, months: int) -> date:
    """Shift `base_date` by `months`, clamping to the last day of the target month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return base_date.replace(
        year=year, month=month + 1, day=min(base_date.day, last_day)
    )


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def readable_time(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp, truncated to microseconds. Return null for invalid input."""
    text = as_column(text)
    is_valid_format = text.rlike(rf"\A{_DAY_PATTERN}[T ]{_TIME_PATTERN}\z")
    return F.when(is_valid_format, text.try_cast("timestamp_ntz"))


def try_parse_date(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd` date. Return null for invalid input."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DAY_PATTERN}\z"), text.try_cast("date"))


def in_trailing_window(
    timestamp: ColumnOrName,
    as_of: date | datetime,
    months: int,
    *,
    lower_inclusive: bool = True,
    capped: bool = False,
) -> Column:
    """Check whether `timestamp` is in the window starting `months` months before `as_of`.

    The window ends at `as_of` (inclusive) if `capped` is set, and has no upper bound otherwise.
    """
    timestamp = as_column(timestamp)
    start = timestamp_ntz_lit(shift_months(as_of, -months))
    is_recent = timestamp >= start if lower_inclusive else timestamp > start
    return is_recent & (timestamp <= timestamp_ntz_lit(as_of)) if capped else is_recent


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def date_key(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a `yyyyMMdd` date dimension key."""
    return F.date_format(truncate_to_day(timestamp), "yyyyMMdd")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries crossed from `start` to `end`."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def whole_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the complete months between two dates, e.g. 2 from 31 January to 30 April."""
    is_partial_month = F.dayofmonth(end) < F.dayofmonth(start)
    return calendar_months_between(start, end) - is_partial_month.cast("int")


def add_interval(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Add `interval` to `timestamp` in wall-clock time."""
    return as_column(timestamp) + F.lit(interval)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch as an exact decimal."""
    return seconds_between(timestamp_ntz_lit(date(1970, 1, 1)), timestamp)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration from `start` to `end` in fractional hours."""
    return seconds_between(start, end).cast("double") / 3600
