"""Quantiles, box-plot outliers and robust anomaly scores per sensor.

Exact quantiles use Spark's ``percentile`` aggregate, whose state is a map
from distinct value to count: its size follows the number of distinct
counts of a sensor, not its number of readings, and partial maps merge
before the shuffle.  Approximate quantiles use ``percentile_approx``
(a mergeable Greenwald-Khanna sketch of fixed size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import text
from footfall.operators.prepare import registered_ids

# Rank error of the approximate quantiles is at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 1000


def _registered_counts(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    return readings.where(F.col("hourly_counts").isNotNull() & F.col("sensor_id").isNotNull()).join(
        registered_ids(sensors), "sensor_id", "left_semi"
    )


def _fences(q1, q3, k: float = 1.5):
    iqr = q3 - q1
    return q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def boxplot_outliers(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings outside their sensor's exact box-plot fences (1.5 IQR)."""
    vals = _registered_counts(readings, sensors)
    q = vals.groupBy("sensor_id").agg(F.percentile("hourly_counts", [0.25, 0.75]).alias("q"))
    q = q.select("sensor_id", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    lo, hi = _fences(F.col("q1"), F.col("q3"))
    v = F.col("hourly_counts")
    return vals.join(q, "sensor_id").where((v < lo) | (v > hi)).select("id", "sensor_id", "hourly_counts", "q1", "q3")


def approx_percentiles(readings: DataFrame, sensors: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile per registered sensor, with exact n."""
    vals = _registered_counts(readings, sensors)
    agg = vals.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hourly_counts", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return agg.select("sensor_id", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def approx_boxplot(readings: DataFrame, sensors: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quartiles per sensor and the exact number of readings outside their fences."""
    vals = _registered_counts(readings, sensors)
    q = vals.groupBy("sensor_id").agg(F.percentile_approx("hourly_counts", [0.25, 0.75], accuracy).alias("q"))
    q = q.select("sensor_id", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    lo, hi = _fences(F.col("q1"), F.col("q3"))
    v = F.col("hourly_counts")
    counted = vals.join(q, "sensor_id").groupBy("sensor_id").agg(F.count_if((v < lo) | (v > hi)).alias("n_outliers"))
    return q.join(counted, "sensor_id").select("sensor_id", "q1", "q3", "n_outliers")


def distinct_sensors_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting sensors per day."""
    return (
        readings.where(F.col("date_key").isNotNull() & F.col("sensor_id").isNotNull())
        .groupBy("date_key")
        .agg(F.approx_count_distinct("sensor_id", rsd).cast("double").alias("approx_sensors"))
    )


def count_anomalies(readings: DataFrame, sensors: DataFrame, baseline_end: str = "2020-03-31", threshold: float = 5.0) -> DataFrame:
    """Readings far from their (sensor, weekday, hour) norm before ``baseline_end``.

    The norm is the median m of the cell's earlier counts and its spread
    the median absolute deviation; a reading is flagged when the spread is
    positive and ``|count - m| > threshold * mad``.
    """
    hour = text.hour_of("date_time")
    vals = (
        _registered_counts(readings, sensors)
        .withColumn("hour", hour)
        .where(F.col("hour").isNotNull())
        .withColumns({"wd": text.weekday_name("hour"), "hod": F.hour("hour")})
    )
    cell = ["sensor_id", "wd", "hod"]
    base = vals.where(F.col("hour") < F.lit(baseline_end).cast("timestamp_ntz"))
    med = base.groupBy(*cell).agg(F.percentile("hourly_counts", 0.5).alias("m"))
    mad = (
        base.join(med, cell)
        .groupBy(*cell, "m")
        .agg(F.percentile(F.abs(F.col("hourly_counts") - F.col("m")), 0.5).alias("mad"))
        .where(F.col("mad") > 0)
    )
    dev = F.col("hourly_counts") - F.col("m")
    return (
        vals.join(mad, cell)
        .where(F.abs(dev) > F.lit(threshold) * F.col("mad"))
        .select(
            "id",
            "sensor_id",
            "hour",
            "hourly_counts",
            F.col("m").alias("baseline_median"),
            "mad",
            (dev / F.col("mad")).alias("score"),
        )
    )
