"""Date and clock-time parsing for the registry's text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triagekit.functions.text import col

#: Dates are typed month/day/year without zero padding, e.g. ``3/7/2017``.
DATE_FORMAT = "M/d/yyyy"
#: Date-times add an ``H:mm`` clock, e.g. ``3/7/2017 8:05``.
DATETIME_FORMAT = "M/d/yyyy H:mm"


def parse_date(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Month/day/year text as a DATE; text that does not parse is null."""
    return F.try_to_date(col(c), fmt)


def parse_datetime(c: str | Column, fmt: str = DATETIME_FORMAT) -> Column:
    """Month/day/year hour:minute text as a TIMESTAMP_NTZ; failures are null."""
    return F.try_to_timestamp(col(c), F.lit(fmt)).cast("timestamp_ntz")


def clock_hour(c: str | Column) -> Column:
    """Hour of an ``H:mm`` or ``HH:mm`` text when it is 0-23, else null."""
    digits = F.regexp_extract(col(c), r"^([01]?[0-9]|2[0-3]):[0-9]{2}$", 1)
    return F.when(digits != "", digits.cast("int"))


def hour_of(ts: Column) -> Column:
    """Hour 0-23 of a timestamp."""
    return F.hour(ts)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end).cast("int")


def move_to_year(d: Column, year: Column) -> Column:
    """The same month and day in another year; 29 February of a common year is the 28th."""
    m = F.month(d)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    day = F.when((m == 2) & (F.dayofmonth(d) == 29) & ~leap, F.lit(28)).otherwise(F.dayofmonth(d))
    return F.make_date(year, m, day)
