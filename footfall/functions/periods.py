"""Date-range predicates over ``yyyymmdd`` keys.

A period set is a list of inclusive ``(start, end)`` keys that may overlap.
Membership is one OR of ranges, so a day inside two periods counts once;
a range join would count it twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six movement-restriction periods of the city, inclusive yyyymmdd keys,
# in the order they were announced (the fourth overlaps the fifth and sixth).
RESTRICTION_PERIODS: tuple[tuple[str, str], ...] = (
    ("20200331", "20200512"),
    ("20200709", "20201027"),
    ("20210213", "20210217"),
    ("20210528", "20211006"),
    ("20210716", "20210727"),
    ("20210805", "20211021"),
)

Periods = Sequence[tuple[str, str]]


def _check(periods: Periods) -> None:
    if not periods:
        raise ValueError("a period set needs at least one period")
    for start, end in periods:
        _key_date(start)
        _key_date(end)


def _key_date(key: str) -> dt.date:
    return dt.datetime.strptime(key, "%Y%m%d").date()


def _iso(d: dt.date) -> str:
    return d.strftime("%Y-%m-%d")


def first_start(periods: Periods) -> str:
    _check(periods)
    return min(s for s, _ in periods)


def last_end(periods: Periods) -> str:
    _check(periods)
    return max(e for _, e in periods)


def during(key: Column | str, periods: Periods) -> Column:
    """True when the key lies inside at least one period (null key gives null)."""
    _check(periods)
    k = F.col(key) if isinstance(key, str) else key
    cond = None
    for start, end in periods:
        c = k.between(F.lit(start), F.lit(end))
        cond = c if cond is None else (cond | c)
    return cond


def before(key: Column | str, periods: Periods) -> Column:
    """True when the key is earlier than the earliest start."""
    k = F.col(key) if isinstance(key, str) else key
    return k < F.lit(first_start(periods))


def after(key: Column | str, periods: Periods) -> Column:
    """True when the key is later than the latest end."""
    k = F.col(key) if isinstance(key, str) else key
    return k > F.lit(last_end(periods))


def phase(key: Column | str, periods: Periods) -> Column:
    """'during', 'before', 'after' or 'between'; null for a null key."""
    k = F.col(key) if isinstance(key, str) else key
    return (
        F.when(k.isNull(), F.lit(None).cast("string"))
        .when(during(k, periods), "during")
        .when(before(k, periods), "before")
        .when(after(k, periods), "after")
        .otherwise("between")
    )


def raw_text_range(date_time: Column | str, lo_key: str | None, hi_key: str | None) -> Column:
    """A conservative range on the raw ``date_time`` text for keys in [lo, hi].

    Every row whose date key lies in the range passes, because a valid key
    means the text starts with that ``yyyy-MM-dd``.  The predicate is on a
    stored column, so the Parquet reader can skip row groups with it; the
    exact test on the derived key still decides membership.
    """
    c = F.col(date_time) if isinstance(date_time, str) else date_time
    cond = F.lit(True)
    if lo_key is not None:
        cond = cond & (c >= F.lit(_iso(_key_date(lo_key))))
    if hi_key is not None:
        cond = cond & (c < F.lit(_iso(_key_date(hi_key) + dt.timedelta(days=1))))
    return cond
