"""Date and time expressions: report windows, days, months and reporting zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The widest distance of any time zone from UTC, used to widen a pushed-down range.
MAX_ZONE_OFFSET = dt.timedelta(hours=14)


def to_date(value: dt.date | str) -> dt.date:
    """A date from a ``date``, a ``datetime`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(str(value).strip()).date()


def wall_clock(value: dt.date | dt.datetime) -> Column:
    """A timestamp-without-zone literal, which Spark pushes into Parquet scans."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def in_range(ts: Column | str, lo: dt.date | dt.datetime, hi: dt.date | dt.datetime) -> Column:
    """``lo <= ts < hi`` on the bare column, so the predicate reaches the scan."""
    column = F.col(ts) if isinstance(ts, str) else ts
    return (column >= wall_clock(lo)) & (column < wall_clock(hi))


def in_days(ts: Column | str, start: dt.date, end: dt.date) -> Column:
    """Whether ``ts`` falls on one of the days ``start`` to ``end``, both included."""
    return in_range(ts, start, end + dt.timedelta(days=1))


def day_of(ts: Column | str) -> Column:
    """The calendar day of a wall-clock time."""
    column = F.col(ts) if isinstance(ts, str) else ts
    return column.cast("date")


def month_of(ts: Column | str) -> Column:
    """The first day of the calendar month of a wall-clock time."""
    column = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(column.cast("date"), "month")


def utc_to_zone(ts: Column | str, zone: str) -> Column:
    """Wall-clock time in ``zone`` of a wall-clock time read as UTC."""
    column = F.col(ts) if isinstance(ts, str) else ts
    if zone.upper() == "UTC":
        return column
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), column)
