"""Totals over time: daily and monthly per sensor, rolling windows, citywide totals.

Inputs hold one row per feed id (see
:func:`footfall.operators.prepare.distinct_readings`) with ``date_key``.
Windows are partitioned by sensor and run over that sensor's days or
months, whose number is bounded by the calendar span, so no window
partition grows with the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import periods as P
from footfall.functions import text
from footfall.functions.arith import percent_of, ratio
from footfall.operators.prepare import registered_ids


def _keyed(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("sensor_id").isNotNull() & F.col("date_key").isNotNull())


def daily_totals(readings: DataFrame) -> DataFrame:
    """Per (sensor, date_key): total count, readings and readings with a null count."""
    v = F.col("hourly_counts")
    return _keyed(readings).groupBy("sensor_id", "date_key").agg(
        F.sum(v).alias("total_count"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(v.isNull()).alias("null_counts"),
    )


def monthly_totals(readings: DataFrame) -> DataFrame:
    """Per (sensor, yyyymm): total count, readings and mean hourly count."""
    v = F.col("hourly_counts")
    return (
        _keyed(readings)
        .withColumn("month_key", F.substring("date_key", 1, 6))
        .groupBy("sensor_id", "month_key")
        .agg(F.sum(v).alias("total_count"), F.count(F.lit(1)).alias("readings"), F.avg(v).alias("avg_hourly_counts"))
    )


def _month_index(month_key) -> F.Column:
    mk = F.col(month_key) if isinstance(month_key, str) else month_key
    return F.substring(mk, 1, 4).cast("int") * 12 + F.substring(mk, 5, 2).cast("int") - 1


def rolling_months(monthly: DataFrame, months: int = 12) -> DataFrame:
    """Total over the calendar months from ``months - 1`` before through each month."""
    w = Window.partitionBy("sensor_id").orderBy("m_idx").rangeBetween(-(months - 1), 0)
    return (
        monthly.withColumn("m_idx", _month_index("month_key"))
        .select(
            "sensor_id",
            "month_key",
            F.sum("total_count").over(w).alias("rolling_total"),
            F.count(F.lit(1)).over(w).cast("int").alias("months_with_data"),
        )
    )


def rolling_days(daily: DataFrame, days: int = 7) -> DataFrame:
    """Mean daily total over the calendar days from ``days - 1`` before through each day.

    Days without a row are skipped, not counted as zero.
    """
    w = Window.partitionBy("sensor_id").orderBy("d_idx").rangeBetween(-(days - 1), 0)
    return (
        daily.withColumn("d_idx", F.unix_date(text.key_to_date("date_key")))
        .select(
            "sensor_id",
            "date_key",
            F.avg("total_count").over(w).alias("avg_7d"),
            F.count("total_count").over(w).cast("int").alias("days_in_window"),
        )
    )


def year_over_year(monthly: DataFrame) -> DataFrame:
    """Monthly total against the same month a year earlier, where both exist."""
    cur = monthly.select("sensor_id", "month_key", "total_count", (_month_index("month_key") - 12).alias("p_idx"))
    prev = monthly.select(
        "sensor_id", _month_index("month_key").alias("p_idx"), F.col("total_count").alias("prev_total")
    )
    change = F.col("total_count") - F.col("prev_total")
    return cur.join(prev, ["sensor_id", "p_idx"]).select(
        "sensor_id",
        "month_key",
        "total_count",
        "prev_total",
        change.alias("change"),
        percent_of(change.cast("double"), F.col("prev_total").cast("double")).alias("percent_change"),
    )


def city_hourly(readings: DataFrame) -> DataFrame:
    """Citywide total per hour and the sensors reporting a count that hour.

    Two aggregation steps: per (hour, sensor) first, then per hour, so
    the distinct-sensor count needs no distinct aggregate.
    """
    v = F.col("hourly_counts")
    per_sensor = (
        readings.where(F.col("sensor_id").isNotNull())
        .withColumn("hour", text.hour_of("date_time"))
        .where(F.col("hour").isNotNull())
        .groupBy("hour", "sensor_id")
        .agg(F.sum(v).alias("s"), F.count(v).alias("c"))
    )
    return per_sensor.groupBy("hour").agg(
        F.sum("s").alias("total_count"), F.count_if(F.col("c") > 0).alias("sensors_reporting")
    )


def share_of_month(monthly: DataFrame) -> DataFrame:
    """Each sensor's share of its month's citywide total."""
    city = monthly.groupBy("month_key").agg(F.sum("total_count").alias("city_total"))
    return monthly.join(city, "month_key").select(
        "month_key",
        "sensor_id",
        "total_count",
        "city_total",
        ratio(F.col("total_count"), F.col("city_total")).alias("share"),
    )


def recovery_index(readings: DataFrame, sensors: DataFrame, base_year: str = "2019") -> DataFrame:
    """Citywide daily total of registered sensors over the base year's mean for that weekday."""
    per_sensor = _keyed(readings).groupBy("sensor_id", "date_key").agg(F.sum("hourly_counts").alias("s"))
    registered = per_sensor.join(registered_ids(sensors), "sensor_id", "left_semi")
    daily = (
        registered.groupBy("date_key")
        .agg(F.sum("s").alias("daily_total"))
        .withColumn("weekday", text.weekday_name(text.key_to_date("date_key")))
    )
    baseline = (
        daily.where(F.col("date_key").startswith(base_year))
        .groupBy("weekday")
        .agg(F.avg("daily_total").alias("baseline"))
    )
    return daily.join(baseline, "weekday", "left").select(
        "date_key", "weekday", "daily_total", "baseline", ratio(F.col("daily_total"), F.col("baseline")).alias("recovery_index")
    )


def calendar(readings: DataFrame, periods: P.Periods = P.RESTRICTION_PERIODS) -> DataFrame:
    """One row per date from the first to the last date key of the readings."""
    bounds = readings.where(F.col("date_key").isNotNull()).agg(
        F.min("date_key").alias("lo"), F.max("date_key").alias("hi")
    )
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(text.key_to_date("lo"), text.key_to_date("hi"))).alias("date")
    )
    key = F.date_format("date", "yyyyMMdd")
    weekday = text.weekday_name("date")
    return days.select(
        key.alias("date_key"),
        "date",
        F.year("date").alias("year"),
        text.month_name("date").alias("month"),
        weekday.alias("weekday"),
        F.when(weekday.isin("Saturday", "Sunday"), "Weekend").otherwise("Weekday").alias("day_type"),
        P.phase(key, periods).alias("phase"),
        P.during(key, periods).alias("in_period"),
    )
