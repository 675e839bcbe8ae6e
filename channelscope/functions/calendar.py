"""Calendar attributes of a publish timestamp (UTC wall time).

Weekdays run 1 (Sunday) to 7 (Saturday); weeks start on Sunday and the days
before a year's first Sunday are week 0; names are full English names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def publish_date(ts: Column | str) -> Column:
    return F.to_date(_c(ts))


def day_of_week(ts: Column | str) -> Column:
    return F.dayofweek(_c(ts)).cast("long")


def day_name(ts: Column | str) -> Column:
    return F.date_format(_c(ts), "EEEE")


def month_name(ts: Column | str) -> Column:
    return F.date_format(_c(ts), "MMMM")


def week_number(ts: Column | str) -> Column:
    t = _c(ts)
    return F.floor((F.dayofyear(t) + 7 - F.dayofweek(t)) / F.lit(7)).cast("long")


def week_start(ts: Column | str) -> Column:
    """The Sunday on or before the date."""
    d = F.to_date(_c(ts))
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(ts: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def midnight(day: dt.date | str) -> Column:
    """A date literal as a wall-clock timestamp at 00:00, for bare-column range filters."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return F.lit(d).cast("timestamp_ntz")


def first_of_month(day: dt.date | str) -> dt.date:
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return d.replace(day=1)
