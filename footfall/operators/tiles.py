"""Traffic on the tiles of a web map."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_tiles(points: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """The tile of each sensor on every zoom level; sensors off the map have none."""
    lat, lon = F.col("loc_latitude"), F.col("loc_longitude")
    placed = points.where(lat.between(-85, 85) & lon.between(-180, 179.99))
    scale = F.pow(F.lit(2.0), F.col("zoom"))
    return placed.select("sensor_id", lat, lon, F.explode(F.array(*map(F.lit, zooms))).alias("zoom")).select(
        "sensor_id",
        F.col("zoom").cast("int"),
        F.floor((lon + 180) / 360 * scale).cast("int").alias("tile_x"),
        F.floor((1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2 * scale).cast("int").alias("tile_y"),
    )


def tile_traffic(readings: DataFrame, points: DataFrame, zooms: Sequence[int] = range(10, 17)) -> DataFrame:
    """Per tile and weekday name: sensors, mean count, hour with the highest mean and sensor with the highest mean.

    Readings are summed per sensor, weekday and hour before they meet the tiles.
    """
    usable = readings.where("sensor_id is not null and day is not null and time is not null and hourly_counts is not null")
    sums = usable.groupBy("sensor_id", "day", "time").agg(F.sum("hourly_counts").alias("s"), F.count("*").alias("n"))
    tile = ["zoom", "tile_x", "tile_y", "day"]
    placed = sums.join(map_tiles(points, zooms), "sensor_id")
    mean = (F.sum("s").cast("double") / F.sum("n")).alias("mean")
    hours = placed.groupBy(*tile, "time").agg(mean)
    peak = hours.groupBy(*tile).agg(F.max(F.struct("mean", (-F.col("time")).alias("earlier"))).alias("peak"))
    sensors = placed.groupBy(*tile, "sensor_id").agg(mean, F.sum("s").alias("s"), F.sum("n").alias("n"))
    busiest = F.max(F.struct("mean", (-F.col("sensor_id")).alias("smaller"))).alias("busiest")
    whole = sensors.groupBy(*tile).agg(F.count("*").alias("sensors"), (F.sum("s").cast("double") / F.sum("n")).alias("avg_hourly_counts"), busiest)
    return whole.join(peak, tile).select(
        *tile,
        "sensors",
        "avg_hourly_counts",
        (-F.col("peak.earlier")).cast("int").alias("peak_time"),
        F.col("peak.mean").alias("peak_avg_hourly_counts"),
        (-F.col("busiest.smaller")).alias("busiest_sensor_id"),
    )
