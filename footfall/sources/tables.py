"""Read the raw input tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``.  Declared columns are cast to
their declared types and any other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.session import smaller_parts


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw hourly readings, one row per delivered reading (copies included)."""
    smaller_parts(spark)
    return schemas.conform(read_table(spark, folder, "hourly_counts"), schemas.HOURLY_COUNTS)


def sensor_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sensor register as the sensor feed sends it (copies included)."""
    return schemas.conform(read_table(spark, folder, "sensor_locations"), schemas.SENSOR_LOCATIONS)


def restriction_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Movement-restriction date ranges with their ids and labels."""
    return schemas.conform(read_table(spark, folder, "restriction_periods"), schemas.RESTRICTION_PERIODS)


def feed_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw page fetches of the towns' monthly complete downloads."""
    return read_table(spark, folder, "feed_downloads")


def feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw page fetches of a later download of both feeds."""
    return schemas.conform(read_table(spark, folder, "feed_pages"), schemas.FEED_PAGES)
