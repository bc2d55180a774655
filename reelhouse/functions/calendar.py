"""Calendar Column builders used by the date dimension and the time-based KPIs.

All work on DATE values, so no session time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sunday_week(d: Column | str) -> Column:
    """Sunday-based week of the year, 0..53; days before the first Sunday are week 0."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def date_key(d: Column | str) -> Column:
    """``yyyyMMdd`` as a long."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def day_name(d: Column | str) -> Column:
    """English weekday name, 'Monday' .. 'Sunday'."""
    return F.date_format(_col(d), "EEEE")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)


def month_start(d: Column | str) -> Column:
    """First day of the date's month (``trunc`` keeps DATE, unlike ``date_trunc``)."""
    return F.trunc(_col(d), "month")


def monday_week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    d = _col(d)
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
