"""Exact percentage rounding and chart scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column, digits: int) -> Column:
    """100 * part / total rounded half away from zero to ``digits`` places.

    The rounding is done in integer arithmetic on the exact ratio, so a value
    that lies exactly half-way is never pushed the wrong way by binary floating
    point. ``part`` and ``total`` are non-negative integer counts; a zero or NULL
    total gives NULL.
    """
    scale = 10 ** digits
    num = part.cast("long") * F.lit(200 * scale) + total.cast("long")
    den = total.cast("long") * F.lit(2)
    quotient = (num - num % den) / den
    return F.when(total > 0, quotient / F.lit(float(scale)))


def scale_to_max(value: Column, peak: Column, width: int) -> Column:
    """floor(width * value / peak) as a bar length; NULL when peak is 0 or NULL."""
    num = value.cast("long") * F.lit(width)
    den = peak.cast("long")
    return F.when(den > 0, ((num - num % den) / den).cast("long"))
