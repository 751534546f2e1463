"""Calendar helpers: integer date keys, month starts and month arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default reporting window: activity runs over these five calendar years.
CALENDAR_START = dt.date(2021, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)
# The fixed date that status, aging and "to date" figures are measured at.
AS_OF = dt.date(2025, 12, 31)


def date_key(d: Column) -> Column:
    """A date as its ``yyyymmdd`` integer key."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k: Column) -> Column:
    """The date of a ``yyyymmdd`` integer key."""
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def key_year(k: Column) -> Column:
    return F.floor(k / 10000).cast("int")


def key_month(k: Column) -> Column:
    return (F.floor(k / 100) % 100).cast("int")


def month_start(d: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(d), "MM")


def month_index(d: Column) -> Column:
    """Months since year 0: consecutive months differ by one, so gaps stay visible."""
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def month_key_index(k: Column) -> Column:
    """``month_index`` of a ``yyyymmdd`` key."""
    return (key_year(k) * 12 + key_month(k) - 1).cast("int")


def lit_date(d: dt.date | str) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)
