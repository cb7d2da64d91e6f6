"""Summaries of the readings by sensor: rankings, profiles and period comparisons.

Every summary aggregates the readings to sensor grain first and joins the
sensor table afterwards, so the join meets a few rows per sensor instead of
every reading.  Means are over the rows present: copies count as often as
they appear, null counts are skipped and no zero-filling happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import periods as P
from footfall.functions.arith import percent_of
from footfall.operators.prepare import ATTRS

MEASURE = "hourly_counts"
AVG = "avg_hourly_counts"


def attach(agg: DataFrame, dim: DataFrame, attrs=ATTRS, key: str = "sensor_id") -> DataFrame:
    """Inner join of a sensor-grain aggregate with the sensor table.

    Sensors missing from the table drop out.  The table must be unique on
    its key (see :func:`footfall.operators.prepare.sensor_dimension`).
    """
    return agg.join(dim.select(key, *attrs), key, "inner")


def _with_sensor(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("sensor_id").isNotNull())


def average_by(fact: DataFrame, keys, where: Column | None = None, measure: str = MEASURE) -> DataFrame:
    """Mean of the measure per group, optionally under a predicate."""
    src = fact if where is None else fact.where(where)
    return src.groupBy(*keys).agg(F.avg(measure).alias(AVG))


def rank_by_period(fact: DataFrame, dim: DataFrame, period: str = "day", top_n: int | None = None) -> DataFrame:
    """Dense rank of sensors inside each value of ``period`` by mean count.

    Rank 1 is the highest mean, equal means share a rank and a null mean
    ranks last.  The join with the sensor table comes before ranking, so
    unknown sensors take no rank.  ``top_n`` keeps ranks 1..n (ties kept).
    """
    agg = average_by(_with_sensor(fact), [period, "sensor_id"])
    joined = attach(agg, dim)
    w = Window.partitionBy(period).orderBy(F.col(AVG).desc_nulls_last())
    ranked = joined.withColumn("rank", F.dense_rank().over(w).cast("int"))
    if top_n is not None:
        ranked = ranked.where(F.col("rank") <= top_n)
    return ranked.select(period, "sensor_id", AVG, *ATTRS, "rank").orderBy(
        F.col(period).asc_nulls_first(), F.col(AVG).desc_nulls_last(), "sensor_id"
    )


def top_n(ranking: DataFrame, n: int) -> DataFrame:
    """Rows of a ranking whose rank is at most ``n``."""
    return ranking.where(F.col("rank") <= n)


def hourly_profile(fact: DataFrame, dim: DataFrame, by: str = "day") -> DataFrame:
    """Mean count per (sensor, ``by``, hour of day); unsorted, no peak chosen."""
    agg = average_by(_with_sensor(fact), ["sensor_id", by, "time"])
    return attach(agg, dim).select("sensor_id", by, "time", AVG, *ATTRS)


def conditional_means(fact: DataFrame, groups: dict[str, Column], keys=("sensor_id",), measure: str = MEASURE) -> DataFrame:
    """One scan: per key, the mean and the row count under each named predicate.

    Produces ``<name>_avg`` and ``<name>_rows`` for every group.  Rows count
    in every group whose predicate holds, so overlapping groups are fine.
    """
    aggs = []
    for name, pred in groups.items():
        aggs.append(F.avg(F.when(pred, F.col(measure))).alias(f"{name}_avg"))
        aggs.append(F.count_if(pred).alias(f"{name}_rows"))
    return fact.groupBy(*keys).agg(*aggs)


def compare_groups(
    fact: DataFrame,
    dim: DataFrame,
    first: tuple[str, Column],
    second: tuple[str, Column],
    diff_name: str,
    pct_name: str | None,
    base: str | None,
    prefilter: Column | None = None,
) -> DataFrame:
    """Per sensor: mean under ``first`` minus mean under ``second``.

    ``first`` and ``second`` are (output column, predicate).  A sensor needs
    at least one row in each group, even if a mean is then null.  The
    percent column divides the difference by the ``base`` mean ('first' or
    'second'); ``base=None`` adds no percent column.  Rows are ordered by
    the difference, descending, then by sensor.
    """
    src = _with_sensor(fact)
    if prefilter is not None:
        src = src.where(prefilter)
    means = conditional_means(src, {"a": first[1], "b": second[1]})
    kept = means.where((F.col("a_rows") > 0) & (F.col("b_rows") > 0))
    diff = F.col("a_avg") - F.col("b_avg")
    out = attach(kept, dim).withColumn(diff_name, diff)
    cols = [
        "sensor_id",
        F.col("a_avg").alias(first[0]),
        *ATTRS,
        F.col("b_avg").alias(second[0]),
        diff_name,
    ]
    if base is not None:
        base_col = F.col("a_avg") if base == "first" else F.col("b_avg")
        cols.append(percent_of(F.col(diff_name), base_col).alias(pct_name))
    return out.select(*cols).orderBy(F.col(diff_name).desc_nulls_last(), "sensor_id")


def compare_tables(
    first: DataFrame,
    first_name: str,
    second: DataFrame,
    second_name: str,
    diff_name: str,
    pct_name: str | None = None,
    base: str | None = None,
    measure: str = AVG,
) -> DataFrame:
    """Difference of two already averaged tables, joined on all shared columns.

    The join matches nulls to nulls on shared columns, so a sensor with a
    missing attribute still pairs with itself.  Any two tables with the same
    measure will do, whatever else they share.
    """
    a = first.withColumnRenamed(measure, first_name)
    b = second.withColumnRenamed(measure, second_name)
    shared = [c for c in a.columns if c in b.columns]
    cond = [a[c].eqNullSafe(b[c]) for c in shared]
    joined = a.join(b, cond, "inner").select(
        *[a[c] for c in a.columns], *[b[c] for c in b.columns if c not in shared]
    )
    joined = joined.withColumn(diff_name, F.col(first_name) - F.col(second_name))
    if base is not None:
        base_col = F.col(first_name) if base == "first" else F.col(second_name)
        joined = joined.withColumn(pct_name, percent_of(F.col(diff_name), base_col))
    return joined.orderBy(F.col(diff_name).desc_nulls_last(), *shared)


def decline_during(fact: DataFrame, dim: DataFrame, periods: P.Periods = P.RESTRICTION_PERIODS) -> DataFrame:
    """Mean before the first period minus mean during any period, % of before."""
    key = F.col("date_key")
    return compare_groups(
        fact,
        dim,
        ("precovid_avg_hourly_counts", P.before(key, periods)),
        ("lockdown_avg_hourly_counts", P.during(key, periods)),
        "declined_avg_hourly_counts",
        "percent_decline",
        "first",
        prefilter=_raw_range(fact, None, P.last_end(periods)),
    )


def growth_after(fact: DataFrame, dim: DataFrame, periods: P.Periods = P.RESTRICTION_PERIODS) -> DataFrame:
    """Mean after the last period minus mean during any period, % of during."""
    key = F.col("date_key")
    return compare_groups(
        fact,
        dim,
        ("after_lockdown_avg_hourly_counts", P.after(key, periods)),
        ("lockdown_avg_hourly_counts", P.during(key, periods)),
        "growth_avg_hourly_counts",
        "percent_growth",
        "second",
        prefilter=_raw_range(fact, P.first_start(periods), None),
    )


def compare_ranges(
    fact: DataFrame,
    dim: DataFrame,
    first: tuple[str, str] = ("20190101", "20191231"),
    second: tuple[str, str] = ("20220101", "20221231"),
) -> DataFrame:
    """Mean in the first date range minus mean in the second, % of the first."""
    key = F.col("date_key")
    lo = min(first[0], second[0])
    hi = max(first[1], second[1])
    return compare_groups(
        fact,
        dim,
        ("first_avg_hourly_counts", key.between(*first)),
        ("second_avg_hourly_counts", key.between(*second)),
        "difference",
        "percent_change",
        "first",
        prefilter=_raw_range(fact, lo, hi),
    )


def _raw_range(fact: DataFrame, lo: str | None, hi: str | None) -> Column | None:
    if "date_time" not in fact.columns:
        return None
    return P.raw_text_range("date_time", lo, hi)


def average_where(fact: DataFrame, dim: DataFrame, predicate: Column | str) -> DataFrame:
    """Mean count per sensor over the rows a caller predicate keeps, with sensor attributes.

    ``predicate`` is a Column or a SQL expression over the fact's columns;
    rows are ordered by sensor.
    """
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    agg = average_by(_with_sensor(fact), ["sensor_id"], where=cond)
    return attach(agg, dim).select("sensor_id", AVG, *ATTRS).orderBy("sensor_id")


def average_in_periods(fact: DataFrame, dim: DataFrame, periods: P.Periods = P.RESTRICTION_PERIODS) -> DataFrame:
    """Mean count per sensor over rows inside any period, ordered by sensor."""
    cond = P.during("date_key", periods)
    pre = _raw_range(fact, P.first_start(periods), P.last_end(periods))
    return average_where(fact, dim, cond if pre is None else cond & pre)


def peak_hour(profile_by_day: DataFrame) -> DataFrame:
    """Hour with the highest mean per (sensor, day); ties go to the earliest hour."""
    valid = profile_by_day.where(F.col(AVG).isNotNull() & F.col("time").isNotNull())
    best = valid.groupBy("sensor_id", "day").agg(
        F.max(F.struct(F.col(AVG), (-F.col("time")).alias("neg_time"), F.col("sensor_description"))).alias("b")
    )
    return best.select(
        "sensor_id",
        "day",
        (-F.col("b.neg_time")).cast("int").alias("peak_time"),
        F.col(f"b.{AVG}").alias("peak_avg_hourly_counts"),
        F.col("b.sensor_description").alias("sensor_description"),
    )
