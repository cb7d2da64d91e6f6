"""Null-safe arithmetic for summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of(diff: Column, base: Column) -> Column:
    """``(diff / base) * 100`` in that order; null when base is 0 or null.

    The division comes first: ``100 * diff / base`` rounds differently.
    """
    return F.try_divide(diff, base) * F.lit(100)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
