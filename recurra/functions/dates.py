"""Calendar helpers for ``yyyyMMdd`` dates and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """A date from text of exactly eight digits that form a real calendar date, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def year_month(d: Column | str) -> Column:
    """yyyyMM as an integer."""
    d = _col(d)
    return F.year(d) * 100 + F.month(d)


def month_index(d: Column | str) -> Column:
    """Months since year 0: year*12 + month - 1, so a lag of k months is a subtraction."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def month_start_shift(d: Column | str, months: int | Column) -> Column:
    """First day of the calendar month ``months`` after d's month (negative goes back)."""
    m = months if isinstance(months, Column) else F.lit(months)
    return F.add_months(F.trunc(_col(d), "month"), m)


def valid_year_month(c: Column | str) -> Column:
    """yyyyMM of a text date when it is a valid yyyyMMdd date, else null."""
    return year_month(parse_date(c))
