"""Calendar attributes of a date, as the hourly calendar dimension stores them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last day of the hourly calendar.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2021, 12, 31)
HOURS_PER_DAY = 24


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(d: Column | str) -> Column:
    """ISO day of the week: Monday 1 to Sunday 7."""
    return F.weekday(_col(d)) + 1


def is_weekend(d: Column | str) -> Column:
    return iso_weekday(d).isin(6, 7)


def month_name(d: Column | str) -> Column:
    """English month name, blank-padded to nine characters."""
    return F.rpad(F.date_format(_col(d), "MMMM"), 9, " ")


def day_name(d: Column | str) -> Column:
    """English day name, blank-padded to nine characters."""
    return F.rpad(F.date_format(_col(d), "EEEE"), 9, " ")


def date_key(d: Column | str, hour: Column | str, start: dt.date = CALENDAR_START) -> Column:
    """Key of a (date, hour) calendar row: rows are numbered from 1, date-major, hour-minor."""
    return (F.datediff(_col(d), F.lit(start)) * HOURS_PER_DAY + _col(hour) + 1).cast("int")


def in_calendar(d: Column | str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    return _col(d).between(F.lit(start), F.lit(end))
