"""Calendar arithmetic with the semantics warehouse SQL users expect.

A report runs against a clock ``as_of`` (a wall-clock timestamp without zone). Cutoffs are
computed once on the driver from that literal, so every filter Spark sees compares a bare
column with a constant and reaches the parquet scan as a pushed filter.

Comparing a DATE column with a timestamp treats the date as its midnight: with a clock of
2025-06-15 12:00, "on or after as_of minus 30 days" (2025-05-16 12:00) admits dates from
2025-05-17, not from 2025-05-16. The helpers below turn such instants into date bounds.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reference clock of the standard reports: 2025-06-15 12:00:00.
DEFAULT_AS_OF = dt.datetime(2025, 6, 15, 12, 0, 0)


def wall_clock(ts: dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal holding ``ts``'s wall-clock value, whatever the session zone.

    ``F.lit`` of a datetime makes a zoned timestamp, which a cast to ``timestamp_ntz``
    shifts by the session's offset; going through the ISO text never shifts.
    """
    if ts is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def add_months(ts: dt.datetime, months: int) -> dt.datetime:
    """Shift an instant by calendar months, clamping the day to the month's end."""
    total = ts.year * 12 + (ts.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def add_days(ts: dt.datetime, days: int) -> dt.datetime:
    """Shift an instant by whole days, keeping the time of day."""
    return ts + dt.timedelta(days=days)


def first_date_on_or_after(ts: dt.datetime) -> dt.date:
    """Smallest date whose midnight is >= ``ts``."""
    day = ts.date()
    return day if ts.time() == dt.time(0) else day + dt.timedelta(days=1)


def last_date_before(ts: dt.datetime) -> dt.date:
    """Largest date whose midnight is < ``ts``."""
    day = ts.date()
    return day - dt.timedelta(days=1) if ts.time() == dt.time(0) else day


def on_or_after(col: Column, ts: dt.datetime) -> Column:
    """``col`` (a date) compared as its midnight is at or after ``ts``."""
    return col >= F.lit(first_date_on_or_after(ts))


def before(col: Column, ts: dt.datetime) -> Column:
    """``col`` (a date) compared as its midnight is strictly before ``ts``."""
    return col <= F.lit(last_date_before(ts))


def month_range(ts: dt.datetime) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month holding ``ts``."""
    first = ts.date().replace(day=1)
    last = first.replace(day=calendar.monthrange(first.year, first.month)[1])
    return first, last


def year_range(year: int) -> tuple[dt.date, dt.date]:
    """First and last day of a calendar year."""
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def hour_boundaries(start: Column, end: dt.datetime) -> Column:
    """Signed count of hour boundaries crossed from ``start`` (timestamp) to ``end``.

    Only the date and the hour matter: 10:59 to 11:01 crosses one boundary. Computed from
    the day difference and the hours, so no time zone conversion is involved.
    """
    days = F.datediff(F.lit(end.date()), F.to_date(start)).cast("bigint")
    return days * 24 + F.lit(end.hour) - F.hour(start).cast("bigint")


def years_crossed(start: Column, end: dt.date) -> Column:
    """Year boundaries crossed from ``start`` (a date) to ``end``: a Dec 31 to Jan 1 span is 1."""
    return (F.lit(end.year) - F.year(start)).cast("int")


def days_between(start: dt.date, end: Column) -> Column:
    """Signed day count from ``start`` to ``end`` (``end`` minus ``start``)."""
    return F.datediff(end, F.lit(start))


def micros(ts: Column) -> Column:
    """Whole microseconds from 1970 to a ``timestamp_ntz``, whatever the session zone."""
    return F.timestamp_diff("MICROSECOND", wall_clock(dt.datetime(1970, 1, 1)), ts)
