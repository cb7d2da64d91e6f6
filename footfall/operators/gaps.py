"""Hourly series per sensor: gap filling, missing hours, outages, stuck counts.

All work happens per sensor on its distinct hours.  The hour span of the
feed is fixed, so a sensor's series has a bounded length however many
readings the table holds; re-issued readings for one hour are reduced to
the latest issue before any window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import text
from footfall.operators.prepare import registered_ids


def _one_hour():
    return F.expr("INTERVAL 1 HOUR")


def _hours_between(a, b):
    return F.timestamp_diff("HOUR", a, b)


def hourly_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """One reading per registered (sensor, hour): the one with the greatest id."""
    latest = (
        readings.withColumn("hour", text.hour_of("date_time"))
        .where(F.col("hour").isNotNull() & F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", "hour")
        .agg(F.max_by("hourly_counts", "id").alias("hourly_counts"))
    )
    return latest.join(registered_ids(sensors), "sensor_id", "left_semi")


def dense_series(hourly: DataFrame) -> DataFrame:
    """Every hour from each sensor's first to last reading; gaps have present = false.

    Each reading emits its own hour and the empty hours up to the next
    reading of its sensor (a ``lead`` over that sensor's hours), so the
    readings are scanned once and no join against a generated grid is
    needed.
    """
    w = Window.partitionBy("sensor_id").orderBy("hour")
    nxt = hourly.withColumn("next_hour", F.lead("hour").over(w))
    last = F.coalesce(F.col("next_hour") - _one_hour(), F.col("hour"))
    spread = nxt.select(
        "sensor_id",
        F.col("hour").alias("read_hour"),
        "hourly_counts",
        F.explode(F.sequence(F.col("hour"), last, _one_hour())).alias("hour"),
    )
    present = F.col("hour") == F.col("read_hour")
    return spread.select(
        "sensor_id", "hour", F.when(present, F.col("hourly_counts")).alias("hourly_counts"), present.alias("present")
    )


def missing_hours(hourly: DataFrame) -> DataFrame:
    """Expected, present and missing hours between each sensor's first and last reading."""
    agg = hourly.groupBy("sensor_id").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.count(F.lit(1)).alias("present_hours")
    )
    expected = _hours_between(F.col("first_hour"), F.col("last_hour")) + 1
    return agg.select(
        "sensor_id",
        "first_hour",
        "last_hour",
        expected.cast("long").alias("expected_hours"),
        "present_hours",
        (expected - F.col("present_hours")).cast("long").alias("missing_hours"),
    )


def outages(hourly: DataFrame, min_hours: int = 24) -> DataFrame:
    """Runs of at least ``min_hours`` hours without a reading inside a sensor's span."""
    w = Window.partitionBy("sensor_id").orderBy("hour")
    nxt = hourly.select("sensor_id", "hour").withColumn("next_hour", F.lead("hour").over(w))
    gap = _hours_between(F.col("hour"), F.col("next_hour")) - 1
    return nxt.where(gap >= min_hours).select(
        "sensor_id",
        (F.col("hour") + _one_hour()).alias("gap_start"),
        (F.col("next_hour") - _one_hour()).alias("gap_end"),
        gap.cast("long").alias("missing_hours"),
    )


def stuck_runs(hourly: DataFrame, min_hours: int = 12) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hours repeating one non-null count.

    Gaps-and-islands: within (sensor, value), consecutive hours keep
    ``hour index - row number`` constant.
    """
    src = hourly.where(F.col("hourly_counts").isNotNull())
    w = Window.partitionBy("sensor_id", "hourly_counts").orderBy("hour")
    idx = _hours_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("hour"))
    islands = src.withColumn("grp", idx - F.row_number().over(w))
    runs = islands.groupBy("sensor_id", "hourly_counts", "grp").agg(
        F.min("hour").alias("run_start"), F.max("hour").alias("run_end"), F.count(F.lit(1)).alias("run_hours")
    )
    return runs.where(F.col("run_hours") >= min_hours).select(
        "sensor_id", "run_start", "run_end", "run_hours", F.col("hourly_counts").alias("value")
    )


def interpolate(series: DataFrame, max_gap: int = 3) -> DataFrame:
    """Straight-line fill of runs of at most ``max_gap`` missing hours.

    An hour is missing when its count is null or negative.  A run is filled
    only with a known value on both sides; the k-th of g missing hours gets
    ``a + (b - a) * k / (g + 1)``.
    """
    known = F.col("hourly_counts").isNotNull() & (F.col("hourly_counts") >= 0)
    df = series.withColumns(
        {"kv": F.when(known, F.col("hourly_counts")), "kh": F.when(known, F.col("hour"))}
    )
    # Known values further than max_gap rows away can't bound a run that is filled,
    # so both look-ups take short frames of one sort.
    by_hour = Window.partitionBy("sensor_id").orderBy("hour")
    before, after = by_hour.rowsBetween(-max_gap, -1), by_hour.rowsBetween(1, max_gap)
    df = df.withColumns(
        {
            "a": F.last("kv", ignorenulls=True).over(before),
            "ah": F.last("kh", ignorenulls=True).over(before),
            "b": F.first("kv", ignorenulls=True).over(after),
            "bh": F.first("kh", ignorenulls=True).over(after),
        }
    )
    g = _hours_between(F.col("ah"), F.col("bh")) - 1
    k = _hours_between(F.col("ah"), F.col("hour"))
    fill = F.col("a") + ((F.col("b") - F.col("a")) * k) / (g + 1)
    can_fill = ~known & F.col("a").isNotNull() & F.col("b").isNotNull() & (g <= max_gap)
    value = F.when(known, F.col("hourly_counts").cast("double")).when(can_fill, fill)
    return df.select("sensor_id", "hour", value.alias("value"), F.coalesce(can_fill, F.lit(False)).alias("filled"))
