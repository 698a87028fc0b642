"""Date rules: integer dates, the run date and calendar differences."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_timestamp(as_of: str | _dt.datetime) -> Column:
    """The run time as a ``TIMESTAMP_NTZ`` literal, fixed once per run."""
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def as_of_date(as_of: str | _dt.datetime) -> Column:
    return as_of_timestamp(as_of).cast("date")


def parse_int_date(c: str | Column) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    Only eight-digit positive values that name a real calendar day parse;
    zero, NULL, short, long, negative and impossible values give NULL.
    """
    c = _col(c)
    year = (c / 10000).cast("int")
    month = ((c / 100).cast("int") % 100)
    day = c % 100
    first = F.make_date(year, month, F.lit(1))
    # Arithmetic on the integer instead of formatting and parsing text; each
    # branch is only evaluated when the guards before it hold.
    return (F.when(~c.between(10000000, 99999999) | ~month.between(1, 12), F.lit(None))
            .when(day.between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1)))


def strict_int_date_invalid(c: str | Column) -> Column:
    """True for a value that passes the length guard (eight characters, sign included,
    not zero) yet is not a real ``yyyyMMdd`` date."""
    c = _col(c)
    text = c.cast("string")
    return (c.isNotNull() & (c != 0) & (F.length(text) == 8)
            & F.try_to_date(text, "yyyyMMdd").isNull())


def calendar_months_between(start: str | Column, end: str | Column) -> Column:
    """Calendar months from ``start`` to ``end``: 12 × year difference + month difference."""
    start, end = _col(start), _col(end)
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast("int")


def completed_years(birth: str | Column, on: Column) -> Column:
    """Whole years from ``birth`` to the date ``on`` (an age)."""
    birth = _col(birth)
    years = F.year(on) - F.year(birth)
    before_birthday = ((F.month(on) < F.month(birth))
                       | ((F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")
