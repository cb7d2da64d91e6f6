"""Simple, explainable models over hourly series: forecasts, clusters, level shifts.

All three work on per-sensor aggregates (hour-of-week profiles, daily
totals) whose size the calendar bounds, so they scale with the number of
sensors, not with the number of readings.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import text
from footfall.session import checkpoint_dir

HOURS_PER_WEEK = 168


def hour_of_week(hour) -> F.Column:
    """0 = Sunday 00:00 ... 167 = Saturday 23:00."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return ((F.dayofweek(h) - 1) * 24 + F.hour(h)).cast("int")


def _usable(hourly: DataFrame) -> DataFrame:
    return hourly.where(F.col("hourly_counts").isNotNull() & (F.col("hourly_counts") >= 0))


def seasonal_forecast(hourly: DataFrame, horizon_hours: int = HOURS_PER_WEEK, half_life_weeks: float = 4) -> DataFrame:
    """Forecast the hours after the data ends by each sensor's hour-of-week mean.

    ``hourly`` has one reading per (sensor_id, hour).  The forecast for an
    hour is the sensor's mean count at that hour of the week over its whole
    history; where that cell is empty, the sensor's mean over all hours.  A
    reading's weight halves with every ``half_life_weeks`` of its age.  ``n_obs``
    is the number of readings behind each value.
    """
    usable = _usable(hourly)
    end = hourly.select(F.max("hour")).scalar()
    half_lives = (F.unix_timestamp(end) - F.unix_timestamp("hour")) / (half_life_weeks * 7 * 86400)
    # Beyond 900 half-lives all readings weigh the same, so that no weight becomes 0.
    weighted = usable.withColumn("weight", F.pow(F.lit(2.0), -F.least(half_lives, F.lit(900.0))))
    cells = (
        weighted.groupBy("sensor_id", hour_of_week("hour").alias("how"))
        .agg(
            F.sum(F.col("weight") * F.col("hourly_counts")).alias("total"),
            F.sum("weight").alias("weight"),
            F.count(F.lit(1)).alias("cell_n"),
        )
        .withColumn("cell_avg", F.col("total") / F.col("weight"))
    )
    level = cells.groupBy("sensor_id").agg(
        (F.sum("total") / F.sum("weight")).alias("level"), F.sum("cell_n").alias("level_n")
    )
    cells = cells.select("sensor_id", "how", "cell_avg", "cell_n")
    ahead = level.select(
        "sensor_id",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("step"),
    ).withColumn("hour", end + F.make_dt_interval(hours=F.col("step")))
    ahead = ahead.withColumn("how", hour_of_week("hour"))
    out = ahead.join(cells, ["sensor_id", "how"], "left").join(level, "sensor_id")
    return out.select(
        "sensor_id",
        "hour",
        F.coalesce("cell_avg", "level").alias("forecast"),
        F.coalesce("cell_n", "level_n").alias("n_obs"),
    )


def weekly_profiles(hourly: DataFrame) -> DataFrame:
    """Per sensor: mean count for each of the 168 hours of the week, scaled to sum 1.

    Hours of the week without readings count as 0; a sensor that never counted
    anyone keeps a profile of zeros.
    """
    usable = _usable(hourly).withColumn("how", hour_of_week("hour"))
    cells = usable.groupBy("sensor_id", "how").agg(F.avg("hourly_counts").alias("m"))
    grid = cells.select("sensor_id").distinct().select(
        "sensor_id", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("how")
    )
    full = grid.join(cells, ["sensor_id", "how"], "left").fillna(0.0, ["m"])
    per_sensor = full.groupBy("sensor_id").agg(
        F.sort_array(F.collect_list(F.struct("how", "m"))).alias("p"), F.sum("m").alias("total")
    )
    return per_sensor.select("sensor_id", F.transform(F.col("p.m"), lambda x: F.coalesce(F.try_divide(x, F.col("total")), F.lit(0.0))).alias("profile"))


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means (Spark ML) over normalised weekly profiles; ``k`` is capped by the sensor count.

    The profiles, one row per sensor, are kept, since each pass over them would read all readings again.
    """
    checkpoint_dir(profiles.sparkSession)
    profiles = profiles.checkpoint()
    n = profiles.count()
    if n == 0:
        return profiles.select("sensor_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    data = profiles.select("sensor_id", array_to_vector("profile").alias("features"))
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    centers = model.clusterCenters()
    spark = profiles.sparkSession
    cdf = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster int, center array<double>"
    )
    assigned = model.transform(data).select("sensor_id", F.col("cluster").cast("int"))
    joined = assigned.join(profiles, "sensor_id").join(F.broadcast(cdf), "cluster")
    dist = F.sqrt(
        F.aggregate(
            F.zip_with("profile", "center", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    return joined.select("sensor_id", "cluster", dist.alias("distance"))


def level_shifts(daily: DataFrame, window_days: int = 28, min_days: int = 14, min_ratio: float = 1.5) -> DataFrame:
    """Dates where a sensor's daily totals move to a new level.

    For each day, compare the mean daily total of the ``window_days`` days
    before it with that of the ``window_days`` days from it on (each with at
    least ``min_days`` days of data).  A day is a shift when the later level
    differs from the earlier by a factor of at least ``min_ratio`` (up or
    down) and its change is the largest within half a window either side.
    """
    d = daily.where(F.col("total_count").isNotNull()).withColumn(
        "d_idx", F.unix_date(text.key_to_date("date_key"))
    )
    by_day = Window.partitionBy("sensor_id").orderBy("d_idx")
    before = by_day.rangeBetween(-window_days, -1)
    after = by_day.rangeBetween(0, window_days - 1)
    stats = d.select(
        "sensor_id",
        "date_key",
        "d_idx",
        F.avg("total_count").over(before).alias("before_avg"),
        F.count(F.lit(1)).over(before).alias("before_days"),
        F.avg("total_count").over(after).alias("after_avg"),
        F.count(F.lit(1)).over(after).alias("after_days"),
    )
    eps = F.lit(1.0)
    score = F.abs(F.log((F.col("after_avg") + eps) / (F.col("before_avg") + eps)))
    scored = stats.where((F.col("before_days") >= min_days) & (F.col("after_days") >= min_days)).withColumn(
        "score", score
    )
    half = window_days // 2
    local = by_day.rangeBetween(-half, half)
    peaks = scored.withColumn("local_max", F.max("score").over(local))
    threshold = F.lit(math.log(min_ratio))
    return peaks.where((F.col("score") >= threshold) & (F.col("score") == F.col("local_max"))).select(
        "sensor_id",
        "date_key",
        "before_avg",
        "after_avg",
        F.try_divide(F.col("after_avg"), F.col("before_avg")).alias("ratio"),
        F.when(F.col("after_avg") > F.col("before_avg"), "up").otherwise("down").alias("direction"),
    )


def impute(series: DataFrame, hourly: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Estimate every missing hour of each sensor's dense series.

    ``series`` is the dense hourly series (sensor_id, hour, hourly_counts,
    present); an hour is missing when its count is absent, null or negative.
    ``hourly`` holds the readings the profiles are learnt from and
    ``neighbours`` (sensor_id, neighbour_id) the sensors to borrow from.

    The estimate is the sensor's mean count for that hour of the week,
    scaled by how its neighbours ran that hour against their own
    hour-of-week means (sum of their counts over sum of their means).
    Without neighbour readings the scale is 1; a sensor without a mean for
    that hour of the week uses its overall mean.
    """
    usable = _usable(hourly).withColumn("how", hour_of_week("hour"))
    cells = usable.groupBy("sensor_id", "how").agg(F.avg("hourly_counts").alias("expected"))
    level = usable.groupBy("sensor_id").agg(F.avg("hourly_counts").alias("level"))
    known = F.col("hourly_counts").isNotNull() & (F.col("hourly_counts") >= 0)
    gaps = series.where(~F.coalesce(known, F.lit(False))).select("sensor_id", "hour").withColumn("how", hour_of_week("hour"))

    nb = neighbours.select("sensor_id", "neighbour_id")
    nb_obs = usable.select(F.col("sensor_id").alias("neighbour_id"), "hour", "how", "hourly_counts").join(
        cells.withColumnRenamed("sensor_id", "neighbour_id"), ["neighbour_id", "how"]
    )
    scale = (
        gaps.join(nb, "sensor_id")
        .join(nb_obs, ["neighbour_id", "hour", "how"])
        .groupBy("sensor_id", "hour")
        .agg(F.sum("hourly_counts").alias("nb_actual"), F.sum("expected").alias("nb_expected"))
        .withColumn("scale", F.try_divide(F.col("nb_actual").cast("double"), F.col("nb_expected")))
    )
    est = (
        gaps.join(cells, ["sensor_id", "how"], "left")
        .join(level, "sensor_id", "left")
        .join(scale.select("sensor_id", "hour", "scale"), ["sensor_id", "hour"], "left")
    )
    base = F.coalesce("expected", "level")
    estimate = est.select(
        "sensor_id",
        "hour",
        (base * F.coalesce("scale", F.lit(1.0))).alias("estimate"),
        F.when(F.col("scale").isNotNull(), "profile_neighbours").otherwise("profile").alias("est_method"),
    )
    out = series.join(estimate, ["sensor_id", "hour"], "left")
    return out.select(
        "sensor_id",
        "hour",
        F.when(known, F.col("hourly_counts").cast("double")).otherwise(F.col("estimate")).alias("value"),
        (~F.coalesce(known, F.lit(False))).alias("imputed"),
        F.when(known, "observed").otherwise(F.col("est_method")).alias("method"),
    )
