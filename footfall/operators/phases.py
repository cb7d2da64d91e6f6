"""Analyses around movement-restriction periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import periods as P
from footfall.functions import text
from footfall.functions.arith import percent_of, ratio
from footfall.operators.prepare import registered_ids
from footfall.operators.ranking import dense_rank


def valid_periods(periods: DataFrame) -> DataFrame:
    """Periods whose end is not before their start, with parsed dates."""
    return periods.where(F.col("start_key") <= F.col("end_key")).withColumns(
        {"start_date": text.key_to_date("start_key"), "end_date": text.key_to_date("end_key")}
    )


def merge_periods(periods: DataFrame) -> DataFrame:
    """Disjoint runs of covered days; periods that overlap or touch join one run.

    The period table is a small parameter table, so the sweep over it in
    start order runs as one ordered window; readings never pass through it.
    """
    v = valid_periods(periods)
    order = Window.orderBy("start_date", "end_date", "period_id")
    prior_end = F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts_run = prior_end.isNull() | (F.col("start_date") > F.date_add(prior_end, 1))
    runs = v.withColumn("new_run", starts_run.cast("int")).withColumn(
        "run", F.sum("new_run").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = runs.groupBy("run").agg(
        F.min("start_date").alias("s"),
        F.max("end_date").alias("e"),
        F.array_sort(F.collect_set("period_id")).alias("period_ids"),
    )
    return merged.select(
        F.date_format("s", "yyyyMMdd").alias("start_key"),
        F.date_format("e", "yyyyMMdd").alias("end_key"),
        (F.datediff("e", "s") + 1).cast("int").alias("days"),
        "period_ids",
    )


def _sensor_days(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Sum, non-null count and rows per registered (sensor, date_key)."""
    v = F.col("hourly_counts")
    daily = (
        readings.where(F.col("sensor_id").isNotNull() & F.col("date_key").isNotNull())
        .groupBy("sensor_id", "date_key")
        .agg(F.sum(v).alias("s"), F.count(v).alias("c"), F.count(F.lit(1)).alias("n"))
    )
    return daily.join(registered_ids(sensors), "sensor_id", "left_semi")


def _mean(s, c):
    return F.when(c > 0, s.cast("double") / c)


def decline_per_period(readings: DataFrame, sensors: DataFrame, periods: DataFrame) -> DataFrame:
    """Per valid period and registered sensor: mean before all periods against mean inside it.

    Readings are first reduced to sensor-days; each period is expanded to
    its days and joined on the date key (an equi-join), so a day inside
    several periods counts in each of them and nowhere twice.
    """
    v = valid_periods(periods)
    first_start = v.select(F.min("start_key")).scalar()
    daily = _sensor_days(readings, sensors)
    before = (
        daily.where(F.col("date_key") < first_start)
        .groupBy("sensor_id")
        .agg(F.sum("s").alias("bs"), F.sum("c").alias("bc"), F.sum("n").alias("bn"))
    )
    period_days = v.select("period_id", F.explode(F.sequence("start_date", "end_date")).alias("d")).select(
        "period_id", F.date_format("d", "yyyyMMdd").alias("date_key")
    )
    inside = (
        daily.join(period_days, "date_key")
        .groupBy("period_id", "sensor_id")
        .agg(F.sum("s").alias("ds"), F.sum("c").alias("dc"), F.sum("n").alias("dn"))
    )
    both = inside.join(before, "sensor_id").where((F.col("bn") > 0) & (F.col("dn") > 0))
    b, d = _mean(F.col("bs"), F.col("bc")), _mean(F.col("ds"), F.col("dc"))
    return both.select(
        "period_id",
        "sensor_id",
        b.alias("before_avg_hourly_counts"),
        d.alias("during_avg_hourly_counts"),
        (b - d).alias("declined_avg_hourly_counts"),
        percent_of(b - d, b).alias("percent_decline"),
    )


def effect_by_hour(readings: DataFrame, sensors: DataFrame, periods: P.Periods = P.RESTRICTION_PERIODS) -> DataFrame:
    """Per registered sensor and hour of day: mean during the periods over mean before them."""
    key, v = F.col("date_key"), F.col("hourly_counts")
    pre, dur = P.before(key, periods), P.during(key, periods)
    agg = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", "time")
        .agg(
            F.avg(F.when(pre, v)).alias("before_avg"),
            F.count_if(pre).alias("bn"),
            F.avg(F.when(dur, v)).alias("during_avg"),
            F.count_if(dur).alias("dn"),
        )
        .where((F.col("bn") > 0) & (F.col("dn") > 0))
    )
    return agg.join(registered_ids(sensors), "sensor_id", "left_semi").select(
        "sensor_id", "time", "before_avg", "during_avg", ratio(F.col("during_avg"), F.col("before_avg")).alias("ratio")
    )


def rank_shift(decline: DataFrame) -> DataFrame:
    """Dense ranks of the before and during means over all sensors, and their change."""
    ranked = decline.select("sensor_id", "precovid_avg_hourly_counts", "lockdown_avg_hourly_counts")
    for measure, name in (("precovid_avg_hourly_counts", "before_rank"), ("lockdown_avg_hourly_counts", "during_rank")):
        ranked = dense_rank(ranked, [], measure).withColumnRenamed("rank", name)
    return ranked.select("sensor_id", "before_rank", "during_rank", (F.col("before_rank") - F.col("during_rank")).cast("int").alias("shift"))


def weekday_weekend(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Weekend mean over weekday mean per registered sensor."""
    v, dt = F.col("hourly_counts"), F.col("day_type")
    agg = (
        readings.where(F.col("sensor_id").isNotNull() & dt.isNotNull())
        .groupBy("sensor_id")
        .agg(F.avg(F.when(dt == "Weekday", v)).alias("weekday_avg"), F.avg(F.when(dt == "Weekend", v)).alias("weekend_avg"))
    )
    return agg.join(registered_ids(sensors), "sensor_id", "left_semi").withColumn(
        "ratio", ratio(F.col("weekend_avg"), F.col("weekday_avg"))
    )


def place_profile(readings: DataFrame, dim: DataFrame) -> DataFrame:
    """Hour-of-day means per place name, pooling the registered sensors that share it.

    Readings are summed per sensor first; only then are sensors grouped by
    place, so a place shared by many sensors never concentrates raw rows.
    """
    v = F.col("hourly_counts")
    per_sensor = (
        readings.where(F.col("sensor_id").isNotNull() & F.col("day_type").isNotNull() & F.col("time").isNotNull())
        .groupBy("sensor_id", "day_type", "time")
        .agg(F.sum(v).alias("s"), F.count(v).alias("c"), F.count(F.lit(1)).alias("n"))
    )
    placed = per_sensor.join(dim.select("sensor_id", F.col("sensor_description").alias("place")), "sensor_id")
    return placed.groupBy("place", "day_type", "time").agg(
        _mean(F.sum("s"), F.sum("c")).alias("avg_hourly_counts"),
        F.count(F.lit(1)).alias("sensors"),
        F.sum("n").alias("readings"),
    )
