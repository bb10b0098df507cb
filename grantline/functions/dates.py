"""Date parsing with the validity rules of the bulk files.

A date is valid when the cleaned text is ``year-month-day`` with a four-digit
year, one- or two-digit month and day and hyphens, names a real calendar day,
and lies in the range that a nanosecond timestamp can hold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive range of valid dates (the span of a 64-bit nanosecond timestamp).
DATE_MIN = _dt.date(1677, 9, 22)
DATE_MAX = _dt.date(2262, 4, 11)

_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _calendar_date(c: Column) -> Column:
    return F.when(c.rlike(_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def parse_date(c: Column) -> Column:
    """DATE for a valid year-month-day text, NULL otherwise (never an error)."""
    d = _calendar_date(c)
    return F.when(d.between(F.lit(DATE_MIN), F.lit(DATE_MAX)), d)


def date_status(c: Column) -> Column:
    """One of missing, malformed, out_of_range or valid for a cleaned date text."""
    d = _calendar_date(c)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(d.isNull(), F.lit("malformed"))
        .when(~d.between(F.lit(DATE_MIN), F.lit(DATE_MAX)), F.lit("out_of_range"))
        .otherwise(F.lit("valid"))
    )
