"""Calendar helpers: typed date arguments and the yyyymm month key."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(value: dt.date | str, name: str = "date") -> dt.date:
    """Validate a caller-given date before any job runs.

    Accepts a ``datetime.date`` or an ISO ``YYYY-MM-DD`` string; anything
    else raises ``ValueError`` so that nothing is written with a bad range.
    """
    if isinstance(value, dt.datetime):
        raise ValueError(f"{name} must be a calendar date, not a timestamp: {value!r}")
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            try:
                return dt.date.fromisoformat(value)
            except ValueError:
                pass
        raise ValueError(f"{name} is not a YYYY-MM-DD date: {value!r}")
    raise ValueError(f"{name} is not a date: {value!r}")


def month_key(date: Column | str) -> Column:
    """Month of a date as the integer ``year * 100 + month``, e.g. 202402."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_of(day: dt.date) -> int:
    return day.year * 100 + day.month


def month_range(start: dt.date, end: dt.date) -> list[int]:
    """Month keys from the month of ``start`` to that of ``end``, inclusive."""
    months = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        months.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` for naive (zone-less) timestamps, as
    a double with microsecond precision.

    Computed from calendar days and the seconds of the day, so no session
    time zone (and no daylight-saving shift) enters the difference.
    """
    a = F.col(start) if isinstance(start, str) else start
    b = F.col(end) if isinstance(end, str) else end

    def second_of_day(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("SECOND"), t).cast("double")

    days = F.datediff(F.to_date(b), F.to_date(a))
    return days.cast("double") * 86400.0 + (second_of_day(b) - second_of_day(a))
