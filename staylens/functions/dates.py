"""Dates that bookings give in parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def arrival_date(
    year: str = "arrival_date_year", month: str = "arrival_date_month_num", day: str = "arrival_date_day_of_month"
) -> Column:
    """The date of a year, month number and day; NULL if one is missing or the calendar has no such day."""
    y, m, d = F.col(year), F.col(month), F.col(day)
    known = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    first = F.when(known, F.make_date(y, m, F.lit(1)))
    return F.when(d <= F.dayofmonth(F.last_day(first)), F.date_add(first, d - 1))
