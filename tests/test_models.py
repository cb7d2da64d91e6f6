"""Forecast accuracy on held-out data, cluster separation and step detection."""

import datetime as dt

from pyspark.sql import functions as F

from footfall.jobs import models as jobs
from footfall.operators import models


def test_every_sensor_with_a_usable_reading_gets_a_forecast(spark):
    """Invented readings: sensor 2 stopped ten years before sensor 1."""
    rows = [(1, "2020-01-05 10:00:00", 10), (1, "2019-12-08 10:00:00", 40), (2, "2010-01-03 10:00:00", 7), (3, "2020-01-05 10:00:00", None)]
    hourly = spark.createDataFrame(rows, "sensor_id int, hour string, hourly_counts int").withColumn("hour", F.to_timestamp("hour"))
    got = {(r.sensor_id, r.n_obs, round(r.forecast, 6)) for r in models.seasonal_forecast(hourly).collect()}
    assert got == {(1, 2, 20.0), (2, 1, 7.0)}


def test_forecast_beats_the_sensor_mean_on_the_last_week(spark, sf01):
    import os

    folder = os.path.join(os.path.dirname(sf01), "sf0.1")
    hourly = jobs._hourly(spark, folder).cache()
    end = hourly.agg(F.max("hour")).first()[0]
    cut = end - dt.timedelta(days=7)
    train = hourly.where(F.col("hour") <= F.lit(cut))
    held = hourly.where((F.col("hour") > F.lit(cut)) & F.col("hourly_counts").isNotNull() & (F.col("hourly_counts") >= 0))
    fc = models.seasonal_forecast(train, horizon_hours=168)
    base = train.where(F.col("hourly_counts") >= 0).groupBy("sensor_id").agg(F.avg("hourly_counts").alias("mean"))
    scored = held.join(fc, ["sensor_id", "hour"]).join(base, "sensor_id")
    row = scored.agg(
        F.avg(F.abs(F.col("hourly_counts") - F.col("forecast"))).alias("model"),
        F.avg(F.abs(F.col("hourly_counts") - F.col("mean"))).alias("naive"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row.n > 1000
    assert row.model < 0.8 * row.naive


def _hourly_rows(sensor, shape, weeks=3):
    start = dt.datetime(2022, 1, 2)
    return [
        (sensor, start + dt.timedelta(hours=h), int(shape(h % 168)))
        for h in range(weeks * 168)
    ]


def test_clusters_separate_distinct_weekly_shapes(spark):
    # Invented sensors: three busy by day, three busy at night.
    rows = []
    for s in (1, 2, 3):
        rows += _hourly_rows(s, lambda how: 100 if 8 <= how % 24 <= 18 else 5)
    for s in (4, 5, 6):
        rows += _hourly_rows(s, lambda how: 100 if how % 24 >= 20 or how % 24 <= 3 else 5)
    hourly = spark.createDataFrame(rows, "sensor_id long, hour timestamp_ntz, hourly_counts long")
    got = {r.sensor_id: r.cluster for r in models.cluster_profiles(models.weekly_profiles(hourly), k=2).collect()}
    assert got[1] == got[2] == got[3]
    assert got[4] == got[5] == got[6]
    assert got[1] != got[4]


def test_level_shift_found_on_the_step_day(spark):
    # Invented daily totals: 1000 a day, then 300 a day from 2021-03-01.
    start = dt.date(2021, 1, 1)
    rows = []
    for i in range(120):
        d = start + dt.timedelta(days=i)
        rows.append((1, d.strftime("%Y%m%d"), 1000 if d < dt.date(2021, 3, 1) else 300))
    daily = spark.createDataFrame(rows, "sensor_id long, date_key string, total_count long")
    got = [(r.date_key, r.direction) for r in models.level_shifts(daily).collect()]
    assert got == [("20210301", "down")]


def test_readings_behind_clusters_are_read_once(spark):
    """Invented readings of two sensors, counted as they are read."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = _hourly_rows(1, lambda how: how, 1) + _hourly_rows(2, lambda how: 168 - how, 1)
    hourly = spark.createDataFrame(rows, "sensor_id long, hour timestamp_ntz, hourly_counts long")
    profiles = models.weekly_profiles(hourly.mapInArrow(counted, hourly.schema))
    assert profiles.count() == 2
    for_profiles = read.value
    found = models.cluster_profiles(profiles, k=2).collect()
    assert len({r.cluster for r in found}) == 2
    assert 0 < read.value - for_profiles <= 2 * len(rows)
