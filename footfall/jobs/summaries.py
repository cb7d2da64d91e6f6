"""Staging of the two inputs and the summary tables built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import periods as P
from footfall.jobs import common
from footfall.jobs.common import DUCK_DIM, DUCK_FACT, DUCK_PERIODS
from footfall.operators import prepare, summaries
from footfall.plans.staging import Staging
from footfall.sources import tables

AVG = summaries.AVG


def stage_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw readings as ``pedestrian_per_hour`` with date_key and day_type.

    Every raw row is kept, copies included; the staged table is replaced.
    """
    return Staging(spark).write(common.fact(spark, folder), "pedestrian_per_hour", "replace", sort_within=["date_key"])


STAGE_HOURLY_COUNTS_SQL = "WITH " + DUCK_FACT + " SELECT * EXCLUDE (hour) FROM fact"


def stage_sensor_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the sensor register as ``sensor``: one row per sensor, location cleaned."""
    return Staging(spark).write(common.dimension(spark, folder), "sensor", "replace")


STAGE_SENSOR_LOCATIONS_SQL = "WITH " + DUCK_DIM + " SELECT * FROM dim"


def clean_location(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw sensor row with the five-character junk prefix cut from location."""
    raw = tables.sensor_locations(spark, folder)
    return prepare.clean_location(raw).select("sensor_id", "location")


CLEAN_LOCATION_SQL = "SELECT sensor_id, substr(location, 6) AS location FROM sensor_locations"


def derive_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw reading with its yyyymmdd date key (null when the date is unreadable)."""
    return common.fact(spark, folder).select("id", "date_time", "date_key")


DERIVE_DATE_KEY_SQL = "WITH " + DUCK_FACT + " SELECT id, date_time, date_key FROM fact"


def derive_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw reading labelled Weekday or Weekend from its weekday-name text."""
    return common.fact(spark, folder).select("id", "day", "day_type")


DERIVE_DAY_TYPE_SQL = "WITH " + DUCK_FACT + " SELECT id, day, day_type FROM fact"


def _ranking(spark: SparkSession, folder: str, period: str, table: str) -> DataFrame:
    ranked = summaries.rank_by_period(common.fact(spark, folder), common.dimension(spark, folder), period)
    staged = Staging(spark).write(ranked, table, "replace")
    return staged.orderBy(F.col(period).asc_nulls_first(), F.col(AVG).desc_nulls_last(), "sensor_id")


def rank_locations_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sensors within each weekday name by mean hourly count; stage the ranking."""
    return _ranking(spark, folder, "day", "top_n_locations_by_day")


def rank_locations_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sensors within each month name by mean hourly count; stage the ranking."""
    return _ranking(spark, folder, "month", "top_n_locations_by_month")


def top_n_locations_by_day(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest sensors of every weekday name, ties kept."""
    ranked = summaries.rank_by_period(
        common.fact(spark, folder), common.dimension(spark, folder), "day", top_n=n
    )
    return ranked


def _rank_sql(period: str) -> str:
    return (
        "WITH " + DUCK_FACT + "," + DUCK_DIM + f""",
agg AS (SELECT {period}, sensor_id, avg(hourly_counts) AS avg_hourly_counts
        FROM fact WHERE sensor_id IS NOT NULL GROUP BY {period}, sensor_id)
SELECT a.{period}, a.sensor_id, a.avg_hourly_counts, d.sensor_description, d.latitude, d.longitude,
       d.location,
       CAST(dense_rank() OVER (PARTITION BY a.{period} ORDER BY a.avg_hourly_counts DESC NULLS LAST) AS INTEGER) AS rank
FROM agg a JOIN dim d USING (sensor_id)"""
    )


RANK_LOCATIONS_BY_DAY_SQL = _rank_sql("day")
RANK_LOCATIONS_BY_MONTH_SQL = _rank_sql("month")
TOP_N_LOCATIONS_BY_DAY_SQL = "SELECT * FROM (" + RANK_LOCATIONS_BY_DAY_SQL + ") WHERE rank <= 10"


def decline_during_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: mean before the restrictions minus mean during them; stage it."""
    out = summaries.decline_during(common.fact(spark, folder), common.dimension(spark, folder))
    staged = Staging(spark).write(out, "hourly_counts_decline_lockdown", "replace")
    return staged.orderBy(F.col("declined_avg_hourly_counts").desc_nulls_last(), "sensor_id")


def growth_after_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: mean after the restrictions minus mean during them; stage it."""
    out = summaries.growth_after(common.fact(spark, folder), common.dimension(spark, folder))
    staged = Staging(spark).write(out, "hourly_counts_growth_after_lockdown", "replace")
    return staged.orderBy(F.col("growth_avg_hourly_counts").desc_nulls_last(), "sensor_id")


def compare_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: mean of 2019 minus mean of 2022, with the percent of 2019."""
    return summaries.compare_ranges(common.fact(spark, folder), common.dimension(spark, folder))


def _compare_sql(first_pred: str, second_pred: str, names: tuple[str, str, str, str], base: str) -> str:
    a, b, diff, pct = names
    base_col = "a_avg" if base == "first" else "b_avg"
    return (
        "WITH " + DUCK_FACT + "," + DUCK_DIM + f""",
m AS (SELECT sensor_id,
             avg(CASE WHEN {first_pred} THEN hourly_counts END) AS a_avg,
             count(CASE WHEN {first_pred} THEN 1 END) AS a_rows,
             avg(CASE WHEN {second_pred} THEN hourly_counts END) AS b_avg,
             count(CASE WHEN {second_pred} THEN 1 END) AS b_rows
      FROM fact WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
SELECT m.sensor_id, a_avg AS {a}, d.sensor_description, d.latitude, d.longitude, d.location,
       b_avg AS {b}, a_avg - b_avg AS {diff},
       ((a_avg - b_avg) / nullif({base_col}, 0)) * 100 AS {pct}
FROM m JOIN dim d USING (sensor_id)
WHERE a_rows > 0 AND b_rows > 0"""
    )


DECLINE_DURING_PERIODS_SQL = _compare_sql(
    "date_key < '20200331'",
    DUCK_PERIODS,
    ("precovid_avg_hourly_counts", "lockdown_avg_hourly_counts", "declined_avg_hourly_counts", "percent_decline"),
    "first",
)
GROWTH_AFTER_PERIODS_SQL = _compare_sql(
    "date_key > '20211021'",
    DUCK_PERIODS,
    ("after_lockdown_avg_hourly_counts", "lockdown_avg_hourly_counts", "growth_avg_hourly_counts", "percent_growth"),
    "second",
)
COMPARE_PERIODS_SQL = _compare_sql(
    "date_key BETWEEN '20190101' AND '20191231'",
    "date_key BETWEEN '20220101' AND '20221231'",
    ("first_avg_hourly_counts", "second_avg_hourly_counts", "difference", "percent_change"),
    "first",
)


def hourly_profile_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Mean count per sensor, weekday name and hour of day; stage it."""
    out = summaries.hourly_profile(common.fact(spark, folder), common.dimension(spark, folder), "day")
    return Staging(spark).write(out, "avg_hourly_counts_by_day_time", "replace")


def hourly_profile_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean count per sensor, day type and hour of day; stage it."""
    out = summaries.hourly_profile(common.fact(spark, folder), common.dimension(spark, folder), "day_type")
    return Staging(spark).write(out, "avg_hourly_counts_weekday_weekend", "replace")


def _profile_sql(by: str) -> str:
    return (
        "WITH " + DUCK_FACT + "," + DUCK_DIM + f""",
agg AS (SELECT sensor_id, {by}, time, avg(hourly_counts) AS avg_hourly_counts
        FROM fact WHERE sensor_id IS NOT NULL GROUP BY sensor_id, {by}, time)
SELECT a.sensor_id, a.{by}, a.time, a.avg_hourly_counts, d.sensor_description, d.latitude,
       d.longitude, d.location
FROM agg a JOIN dim d USING (sensor_id)"""
    )


HOURLY_PROFILE_BY_DAY_SQL = _profile_sql("day")
HOURLY_PROFILE_BY_DAY_TYPE_SQL = _profile_sql("day_type")


def compare_averaged_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, weekday name and hour: mean after the restrictions minus mean before them.

    Both sides are averaged first and then matched on every column they share.
    """
    periods = P.RESTRICTION_PERIODS
    after = P.after("date_key", periods) & P.raw_text_range("date_time", P.last_end(periods), None)
    before = P.before("date_key", periods) & P.raw_text_range("date_time", None, P.first_start(periods))

    def averaged(where: Column) -> DataFrame:
        return summaries.hourly_profile(common.fact(spark, folder).where(where), common.dimension(spark, folder), "day")

    return summaries.compare_tables(
        averaged(after),
        "after_lockdown_avg_hourly_counts",
        averaged(before),
        "precovid_avg_hourly_counts",
        "growth_avg_hourly_counts",
        "percent_growth",
        "second",
    )


COMPARE_AVERAGED_TABLES_SQL = (
    "WITH " + DUCK_FACT + "," + DUCK_DIM + """,
m AS (SELECT sensor_id, day, time,
             avg(hourly_counts) FILTER (date_key > '20211021') AS a,
             avg(hourly_counts) FILTER (date_key < '20200331') AS b
      FROM fact WHERE sensor_id IS NOT NULL GROUP BY ALL
      HAVING count(*) FILTER (date_key > '20211021') > 0 AND count(*) FILTER (date_key < '20200331') > 0)
SELECT m.sensor_id, day, time, a AS after_lockdown_avg_hourly_counts, d.sensor_description, d.latitude,
       d.longitude, d.location, b AS precovid_avg_hourly_counts, a - b AS growth_avg_hourly_counts,
       ((a - b) / nullif(b, 0)) * 100 AS percent_growth
FROM m JOIN dim d USING (sensor_id)"""
)


def avg_counts_in_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Mean count per sensor over readings inside any restriction period."""
    return summaries.average_in_periods(common.fact(spark, folder), common.dimension(spark, folder))


AVG_COUNTS_IN_PERIODS_SQL = (
    "WITH " + DUCK_FACT + "," + DUCK_DIM + f""",
agg AS (SELECT sensor_id, avg(hourly_counts) AS avg_hourly_counts FROM fact
        WHERE sensor_id IS NOT NULL AND {DUCK_PERIODS} GROUP BY sensor_id)
SELECT a.sensor_id, a.avg_hourly_counts, d.sensor_description, d.latitude, d.longitude, d.location
FROM agg a JOIN dim d USING (sensor_id)"""
)


def peak_hour_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """For every sensor and weekday name, the hour of day with the highest mean."""
    profile = summaries.hourly_profile(common.fact(spark, folder), common.dimension(spark, folder), "day")
    return summaries.peak_hour(profile)


PEAK_HOUR_PER_LOCATION_SQL = (
    "WITH p AS (" + HOURLY_PROFILE_BY_DAY_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, day ORDER BY avg_hourly_counts DESC, time) AS rn
      FROM p WHERE avg_hourly_counts IS NOT NULL AND time IS NOT NULL)
SELECT sensor_id, day, time AS peak_time, avg_hourly_counts AS peak_avg_hourly_counts, sensor_description
FROM r WHERE rn = 1"""
)


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sum, non-null count and rows per (sensor, weekday, month, day type, hour, period flags).

    The one pass over the readings from which every summary table can be
    re-formed exactly (means as sum / count).
    """
    from footfall.operators import rollup

    return rollup.rollup(common.fact(spark, folder))


HOURLY_ROLLUP_SQL = "WITH " + DUCK_FACT + f"""
SELECT sensor_id, day, month, day_type, time,
       coalesce(date_key < '20200331', false) AS is_before,
       coalesce({DUCK_PERIODS}, false) AS is_during,
       coalesce(date_key > '20211021', false) AS is_after,
       sum(hourly_counts)::BIGINT AS s, count(hourly_counts) AS c, count(*) AS n
FROM fact WHERE sensor_id IS NOT NULL
GROUP BY ALL"""
