"""Input loading shared by the jobs, plus DuckDB text used by their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import prepare
from footfall.sources import tables


def fact(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with ``date_key`` and ``day_type`` added (copies kept)."""
    return prepare.enrich_counts(tables.hourly_counts(spark, folder))


def distinct_fact(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Readings, one row per feed id, with ``date_key``/``day_type`` added.

    ``columns`` names the raw columns the caller needs; only those cross
    the de-duplication shuffle.  The keys are derived after it.
    """
    raw = tables.hourly_counts(spark, folder)
    return prepare.enrich_counts(prepare.distinct_readings(raw, columns))


def dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor table: one row per sensor, location cleaned."""
    return prepare.sensor_dimension(tables.sensor_locations(spark, folder))


# DuckDB building blocks for the check SQL of the jobs.  They restate
# the definitions independently: the date key from the first ten
# characters, the day type from the weekday text, the cleaned sensor table.
DUCK_FACT = r"""
fact AS (
  SELECT *,
    CASE WHEN regexp_matches(substr(date_time, 1, 10), '^\d{4}-\d{2}-\d{2}$')
         THEN strftime(try_strptime(substr(date_time, 1, 10), '%Y-%m-%d'), '%Y%m%d') END AS date_key,
    CASE WHEN day IS NULL THEN NULL
         WHEN contains(day, 'Saturday') OR contains(day, 'Sunday') THEN 'Weekend'
         ELSE 'Weekday' END AS day_type,
    CASE WHEN regexp_matches(date_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$')
         THEN try_strptime(date_time, '%Y-%m-%dT%H:%M:%S.%g') END AS hour
  FROM hourly_counts
)"""

DUCK_DISTINCT_FACT = DUCK_FACT + r""",
dfact AS (SELECT DISTINCT ON (id) * FROM fact)"""

DUCK_DIM = r"""
dim AS (
  SELECT DISTINCT sensor_id, sensor_description, sensor_name, installation_date, status, note,
         direction_1, direction_2, latitude, longitude, substr(location, 6) AS location
  FROM sensor_locations
)"""

DUCK_PERIODS = r"""
(date_key BETWEEN '20200331' AND '20200512' OR date_key BETWEEN '20200709' AND '20201027'
 OR date_key BETWEEN '20210213' AND '20210217' OR date_key BETWEEN '20210528' AND '20211006'
 OR date_key BETWEEN '20210716' AND '20210727' OR date_key BETWEEN '20210805' AND '20211021')"""
