"""Forecasts, profile clusters and level shifts per registered sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs import common
from footfall.operators import gaps, models, series
from footfall.operators.prepare import registered_ids
from footfall.sources import tables

COUNT_COLS = ["date_time", "sensor_id", "hourly_counts"]


def _hourly(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.hourly_readings(tables.hourly_counts(spark, folder), tables.sensor_locations(spark, folder))


def forecast_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each registered sensor's hourly counts for the week after the data ends (hour-of-week means)."""
    return models.seasonal_forecast(_hourly(spark, folder))


def cluster_sensors_by_profile(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Clusters of registered sensors by their normalised hour-of-week traffic profile."""
    return models.cluster_profiles(models.weekly_profiles(_hourly(spark, folder)), k)


def detect_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Dates where a registered sensor's daily totals move to a new level."""
    readings = common.distinct_fact(spark, folder, COUNT_COLS)
    daily = series.daily_totals(readings).join(
        registered_ids(tables.sensor_locations(spark, folder)), "sensor_id", "left_semi"
    )
    return models.level_shifts(daily.where(F.col("total_count").isNotNull()))


def impute_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing hour of each registered sensor estimated from its own and its neighbours' history."""
    from footfall.jobs.network import nearest_sensors

    hourly = _hourly(spark, folder)
    neighbours = nearest_sensors(spark, folder, k=3)
    return models.impute(gaps.dense_series(hourly), hourly, neighbours)
