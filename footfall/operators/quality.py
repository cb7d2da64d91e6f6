"""Data-quality checks on readings and on the sensor register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import text
from footfall.operators.prepare import registered_ids

# Reason codes recorded for a rejected reading, in the order they are checked.
CHECKS = ("bad_date_time", "missing_sensor", "unknown_sensor", "missing_count", "negative_count", "calendar_mismatch")

# The city's bounding box in degrees, both ends inclusive.
CITY_BOX = {"lat_min": -27.60, "lat_max": -27.35, "lon_min": 152.90, "lon_max": 153.15}


def with_failed_checks(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Adds ``failed``: the names of every check a reading fails ([] when valid).

    The register lookup is a left join against the distinct sensor ids.
    """
    known = registered_ids(sensors).withColumn("__known", F.lit(True))
    df = readings.join(known, "sensor_id", "left").withColumn("__hour", text.hour_of("date_time"))
    h = F.col("__hour")
    calendar_ok = (
        F.col("year").eqNullSafe(F.year(h))
        & F.col("mdate").eqNullSafe(F.dayofmonth(h))
        & F.col("time").eqNullSafe(F.hour(h))
        & F.col("month").eqNullSafe(text.month_name(h))
        & F.col("day").eqNullSafe(text.weekday_name(h))
    )
    tests = {
        "bad_date_time": h.isNull(),
        "missing_sensor": F.col("sensor_id").isNull(),
        "unknown_sensor": F.col("sensor_id").isNotNull() & F.col("__known").isNull(),
        "missing_count": F.col("hourly_counts").isNull(),
        "negative_count": F.col("hourly_counts") < 0,
        "calendar_mismatch": h.isNotNull() & ~calendar_ok,
    }
    flags = F.array(*[F.when(tests[name], F.lit(name)) for name in CHECKS])
    return df.withColumn("failed", F.filter(flags, lambda x: x.isNotNull())).drop("__known", "__hour")


def repeated_sensor_hours(readings: DataFrame) -> DataFrame:
    """Sensor-hours reported under two or more distinct ids, with the count spread.

    ``readings`` must hold one row per id.
    """
    hour = text.hour_of("date_time")
    return (
        readings.where(F.col("sensor_id").isNotNull())
        .withColumn("hour", hour)
        .where(F.col("hour").isNotNull())
        .groupBy("sensor_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_ids"),
            F.min("hourly_counts").alias("min_count"),
            F.max("hourly_counts").alias("max_count"),
        )
        .where(F.col("n_ids") >= 2)
    )


def name_mismatches(readings: DataFrame, dim: DataFrame) -> DataFrame:
    """(sensor, place name) pairs whose name is not exactly the registered description.

    Readings are counted per (sensor, name) before the join, so the join
    sees one row per pair rather than one per reading.
    """
    per_name = readings.groupBy("sensor_id", "sensor_name").agg(F.count(F.lit(1)).alias("readings"))
    joined = per_name.join(dim.select("sensor_id", "sensor_description"), "sensor_id", "inner")
    same = F.coalesce(F.col("sensor_name") == F.col("sensor_description"), F.lit(False))
    return joined.where(~same).select("sensor_id", "sensor_name", "sensor_description", "readings")


def daily_id_counts(readings: DataFrame) -> DataFrame:
    """Readings per (sensor, date_key); ``readings`` holds one row per id."""
    return readings.groupBy("sensor_id", "date_key").agg(F.count(F.lit(1)).alias("n"))


def before_installation(readings: DataFrame, dim: DataFrame) -> DataFrame:
    """Registered sensors with readings dated before their installation day."""
    daily = daily_id_counts(readings)
    inst = dim.select("sensor_id", "installation_date", text.date_key("installation_date").alias("inst_key"))
    early = daily.join(inst.where(F.col("inst_key").isNotNull()), "sensor_id").where(F.col("date_key") < F.col("inst_key"))
    return early.groupBy("sensor_id", "installation_date").agg(
        F.min("date_key").alias("first_date_key"), F.sum("n").cast("long").alias("n_readings_before")
    )


def coverage(readings: DataFrame, dim: DataFrame) -> DataFrame:
    """Date range, active days and readings of every registered sensor (0 when none)."""
    per_sensor = (
        daily_id_counts(readings)
        .groupBy("sensor_id")
        .agg(
            F.min("date_key").alias("first_date_key"),
            F.max("date_key").alias("last_date_key"),
            F.count("date_key").alias("active_days"),
            F.sum("n").alias("readings"),
        )
    )
    return dim.select("sensor_id", "installation_date", "status").join(per_sensor, "sensor_id", "left").select(
        "sensor_id",
        "installation_date",
        "status",
        "first_date_key",
        "last_date_key",
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
    )


def _inside(lat, lon, box=CITY_BOX):
    return lat.between(box["lat_min"], box["lat_max"]) & lon.between(box["lon_min"], box["lon_max"])


def outside_area(dim: DataFrame, box=CITY_BOX) -> DataFrame:
    """Sensors with missing coordinates or coordinates outside ``box``, with a reason."""
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when((lat == 0) & (lon == 0), "zero")
        .when(_inside(lon, lat, box), "swapped")
        .otherwise("outside")
    )
    inside = F.coalesce(_inside(lat, lon, box), F.lit(False))
    return dim.where(~inside).select("sensor_id", "latitude", "longitude", reason.alias("reason"))


def location_points(dim: DataFrame) -> DataFrame:
    """The point written in the cleaned location, checked against the coordinate columns."""
    loc_lat = text.point_latitude("location")
    loc_lon = text.point_longitude("location")
    df = dim.select("sensor_id", "latitude", "longitude", loc_lat.alias("loc_latitude"), loc_lon.alias("loc_longitude"))
    parts = [F.col(c) for c in ("latitude", "longitude", "loc_latitude", "loc_longitude")]
    any_null = parts[0].isNull() | parts[1].isNull() | parts[2].isNull() | parts[3].isNull()
    same = (F.col("latitude") == F.col("loc_latitude")) & (F.col("longitude") == F.col("loc_longitude"))
    return df.withColumn("matches", F.when(any_null, F.lit(None).cast("boolean")).otherwise(same))


def without_directions(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per month, the sensors and counts that lack a recorded walking direction.

    ``readings`` are distinct and carry ``date_key``; ``sensors`` has one row
    per sensor.  Readings are summed per sensor and month before the join.
    """
    monthly = (
        readings.where(F.col("date_key").isNotNull() & F.col("sensor_id").isNotNull())
        .groupBy(F.substring("date_key", 1, 6).alias("month_key"), "sensor_id")
        .agg(F.sum("hourly_counts").alias("total"))
    )
    lacks = F.col("direction_1").isNull() | F.col("direction_2").isNull()
    return (
        monthly.join(sensors.select("sensor_id", lacks.alias("lacks")), "sensor_id")
        .groupBy("month_key")
        .agg(
            F.count(F.lit(1)).alias("sensors"),
            F.count_if("lacks").alias("sensors_without"),
            F.sum("total").alias("total_count"),
            F.coalesce(F.sum(F.when(F.col("lacks"), F.col("total"))), F.lit(0)).cast("long").alias("count_without"),
        )
        .withColumn("share_without", F.col("count_without") / F.nullif("total_count", F.lit(0)))
    )
