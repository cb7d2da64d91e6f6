"""Text-derived columns: date keys, hours, day types and location points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full form of a reading's start time, e.g. 2020-03-31T08:00:00.000 (no zone).
DATE_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\z"
DATE_PART_REGEX = r"^\d{4}-\d{2}-\d{2}\z"
# A cleaned location reads "(latitude, longitude)".
POINT_REGEX = r"^\((-?\d+(?:\.\d+)?), (-?\d+(?:\.\d+)?)\)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_prefix(c: Column | str, n: int = 5) -> Column:
    """Text without its first ``n`` characters (code points), whatever they are.

    Null stays null and text of ``n`` characters or fewer becomes ''.  The
    cut is positional, so applying it twice removes ``2 * n`` characters.
    """
    return F.substr(_col(c), F.lit(n + 1))


def date_of(c: Column | str) -> Column:
    """The calendar date in the first ten characters (``yyyy-MM-dd``), else null."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(DATE_PART_REGEX), head.try_cast("date"))


def date_key(c: Column | str) -> Column:
    """``yyyymmdd`` text of :func:`date_of`; its text order is date order.

    The digits come from the text itself, since formatting a date takes longer than all else here.
    """
    return F.when(date_of(c).isNotNull(), F.replace(F.substring(_col(c), 1, 10), F.lit("-"), F.lit("")))


def key_to_date(c: Column | str) -> Column:
    """Parse a ``yyyymmdd`` key back into a date."""
    return F.call_function("try_to_date", _col(c), F.lit("yyyyMMdd"))


def hour_of(c: Column | str) -> Column:
    """The timestamp (without zone) that ``yyyy-MM-ddTHH:mm:ss.SSS`` text states.

    Any other text, or an impossible date or time, gives null.
    """
    col = _col(c)
    return F.when(col.rlike(DATE_TIME_REGEX), col.try_cast("timestamp_ntz"))


def day_type(c: Column | str) -> Column:
    """'Weekend' when the weekday name contains Saturday or Sunday, else 'Weekday'.

    The test is on the text and case-sensitive; null text gives null.
    """
    col = _col(c)
    weekend = col.contains("Saturday") | col.contains("Sunday")
    return F.when(col.isNull(), F.lit(None).cast("string")).when(weekend, "Weekend").otherwise("Weekday")


def weekday_name(d: Column | str) -> Column:
    """English weekday name of a date or timestamp."""
    return F.date_format(_col(d), "EEEE")


def month_name(d: Column | str) -> Column:
    """English month name of a date or timestamp."""
    return F.date_format(_col(d), "MMMM")


def point_latitude(cleaned_location: Column | str) -> Column:
    """First number of a cleaned ``(lat, lon)`` location, else null."""
    col = _col(cleaned_location)
    return F.when(col.rlike(POINT_REGEX), F.regexp_extract(col, POINT_REGEX, 1).try_cast("double"))


def point_longitude(cleaned_location: Column | str) -> Column:
    """Second number of a cleaned ``(lat, lon)`` location, else null."""
    col = _col(cleaned_location)
    return F.when(col.rlike(POINT_REGEX), F.regexp_extract(col, POINT_REGEX, 2).try_cast("double"))
