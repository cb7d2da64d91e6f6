"""Restriction-period analyses, day-type and place profiles, robust statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import common
from footfall.jobs.common import DUCK_DIM, DUCK_DISTINCT_FACT, DUCK_PERIODS
from footfall.jobs.summaries import DECLINE_DURING_PERIODS_SQL
from footfall.operators import phases, robust, summaries
from footfall.sources import tables

COUNT_COLS = ["date_time", "sensor_id", "hourly_counts"]
DAY_COLS = ["date_time", "day", "time", "sensor_id", "hourly_counts"]
_REGISTERED = "sensor_id IN (SELECT sensor_id FROM sensor_locations WHERE sensor_id IS NOT NULL)"


def merge_overlapping_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Disjoint runs of days covered by the restriction periods, with contributing ids."""
    return phases.merge_periods(tables.restriction_periods(spark, folder))


MERGE_OVERLAPPING_PERIODS_SQL = """
WITH v AS (SELECT period_id, strptime(start_key, '%Y%m%d')::DATE AS s, strptime(end_key, '%Y%m%d')::DATE AS e
           FROM restriction_periods WHERE start_key <= end_key),
d AS (SELECT period_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM v),
u AS (SELECT day, list(DISTINCT period_id) AS ids FROM d GROUP BY day),
g AS (SELECT *, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp FROM u)
SELECT strftime(min(day), '%Y%m%d') AS start_key, strftime(max(day), '%Y%m%d') AS end_key,
       count(*)::INTEGER AS days, list_sort(list_distinct(flatten(list(ids)))) AS period_ids
FROM g GROUP BY grp"""


def decline_per_restriction_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed period and sensor: mean before all restrictions against mean inside the period."""
    readings = common.distinct_fact(spark, folder, COUNT_COLS)
    return phases.decline_per_period(
        readings, tables.sensor_locations(spark, folder), tables.restriction_periods(spark, folder)
    )


DECLINE_PER_RESTRICTION_PERIOD_SQL = "WITH " + DUCK_DISTINCT_FACT + f""",
v AS (SELECT * FROM restriction_periods WHERE start_key <= end_key),
r AS (SELECT * FROM dfact WHERE {_REGISTERED} AND date_key IS NOT NULL),
b AS (SELECT sensor_id, avg(hourly_counts) AS ba, count(*) AS bn FROM r
      WHERE date_key < (SELECT min(start_key) FROM v) GROUP BY sensor_id),
i AS (SELECT v.period_id, r.sensor_id, avg(r.hourly_counts) AS da, count(*) AS dn
      FROM r JOIN v ON r.date_key BETWEEN v.start_key AND v.end_key GROUP BY v.period_id, r.sensor_id)
SELECT i.period_id, i.sensor_id, b.ba AS before_avg_hourly_counts, i.da AS during_avg_hourly_counts,
       b.ba - i.da AS declined_avg_hourly_counts, ((b.ba - i.da) / nullif(b.ba, 0)) * 100 AS percent_decline
FROM i JOIN b USING (sensor_id)"""


def restriction_effect_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and hour of day: mean during the restrictions as a fraction of the mean before."""
    readings = common.distinct_fact(spark, folder, ["date_time", "time", "sensor_id", "hourly_counts"])
    return phases.effect_by_hour(readings, tables.sensor_locations(spark, folder))


RESTRICTION_EFFECT_BY_HOUR_SQL = "WITH " + DUCK_DISTINCT_FACT + f""",
a AS (SELECT sensor_id, time,
        avg(CASE WHEN date_key < '20200331' THEN hourly_counts END) AS before_avg,
        count(CASE WHEN date_key < '20200331' THEN 1 END) AS bn,
        avg(CASE WHEN {DUCK_PERIODS} THEN hourly_counts END) AS during_avg,
        count(CASE WHEN {DUCK_PERIODS} THEN 1 END) AS dn
      FROM dfact WHERE {_REGISTERED} GROUP BY sensor_id, time)
SELECT sensor_id, time, before_avg, during_avg, during_avg / nullif(before_avg, 0) AS ratio
FROM a WHERE bn > 0 AND dn > 0"""


def sensor_rank_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How each sensor's busyness rank moved from before the restrictions to during them."""
    decline = summaries.decline_during(common.fact(spark, folder), common.dimension(spark, folder))
    return phases.rank_shift(decline)


SENSOR_RANK_SHIFT_SQL = "WITH d AS (" + DECLINE_DURING_PERIODS_SQL + """),
r AS (SELECT sensor_id,
        CAST(dense_rank() OVER (ORDER BY precovid_avg_hourly_counts DESC NULLS LAST) AS INTEGER) AS before_rank,
        CAST(dense_rank() OVER (ORDER BY lockdown_avg_hourly_counts DESC NULLS LAST) AS INTEGER) AS during_rank
      FROM d)
SELECT sensor_id, before_rank, during_rank, (before_rank - during_rank)::INTEGER AS shift FROM r"""


def weekday_weekend_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Each registered sensor's weekend mean relative to its weekday mean."""
    readings = common.distinct_fact(spark, folder, ["day", "sensor_id", "hourly_counts"])
    return phases.weekday_weekend(readings, tables.sensor_locations(spark, folder))


WEEKDAY_WEEKEND_RATIO_SQL = "WITH " + DUCK_DISTINCT_FACT + f""",
a AS (SELECT sensor_id, avg(CASE WHEN day_type = 'Weekday' THEN hourly_counts END) AS weekday_avg,
             avg(CASE WHEN day_type = 'Weekend' THEN hourly_counts END) AS weekend_avg
      FROM dfact WHERE {_REGISTERED} AND day_type IS NOT NULL GROUP BY sensor_id)
SELECT sensor_id, weekday_avg, weekend_avg, weekend_avg / nullif(weekday_avg, 0) AS ratio FROM a"""


def place_level_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-of-day means per place name over all registered sensors sharing it."""
    readings = common.distinct_fact(spark, folder, ["day", "time", "sensor_id", "hourly_counts"])
    return phases.place_profile(readings, common.dimension(spark, folder))


PLACE_LEVEL_PROFILE_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + DUCK_DIM + """
SELECT d.sensor_description AS place, f.day_type, f.time, avg(f.hourly_counts) AS avg_hourly_counts,
       count(DISTINCT f.sensor_id) AS sensors, count(*) AS readings
FROM dfact f JOIN dim d ON f.sensor_id = d.sensor_id
WHERE f.day_type IS NOT NULL AND f.time IS NOT NULL
GROUP BY d.sensor_description, f.day_type, f.time"""


def count_outliers_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    """Readings outside each sensor's box-plot fences from exact quartiles."""
    readings = common.distinct_fact(spark, folder, COUNT_COLS)
    return robust.boxplot_outliers(readings, tables.sensor_locations(spark, folder))


COUNT_OUTLIERS_BOXPLOT_SQL = "WITH " + DUCK_DISTINCT_FACT + f""",
r AS (SELECT * FROM dfact WHERE hourly_counts IS NOT NULL AND {_REGISTERED}),
q AS (SELECT sensor_id, quantile_cont(hourly_counts, 0.25) AS q1, quantile_cont(hourly_counts, 0.75) AS q3
      FROM r GROUP BY sensor_id)
SELECT r.id, r.sensor_id, r.hourly_counts, q.q1, q.q3 FROM r JOIN q USING (sensor_id)
WHERE r.hourly_counts < q.q1 - 1.5 * (q.q3 - q.q1) OR r.hourly_counts > q.q3 + 1.5 * (q.q3 - q.q1)"""


def approx_count_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each registered sensor's counts."""
    readings = common.distinct_fact(spark, folder, COUNT_COLS)
    return robust.approx_percentiles(readings, tables.sensor_locations(spark, folder))


def approx_outliers_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles per sensor and the exact number of readings outside their fences."""
    readings = common.distinct_fact(spark, folder, COUNT_COLS)
    return robust.approx_boxplot(readings, tables.sensor_locations(spark, folder))


def approx_distinct_sensors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct sensors reporting on each day."""
    return robust.distinct_sensors_per_day(common.fact(spark, folder).select("date_key", "sensor_id"))


def detect_count_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far from their sensor's pre-restriction norm for the same weekday and hour."""
    readings = common.distinct_fact(spark, folder, COUNT_COLS)
    return robust.count_anomalies(readings, tables.sensor_locations(spark, folder))


DETECT_COUNT_ANOMALIES_SQL = "WITH " + DUCK_DISTINCT_FACT + f""",
r AS (SELECT id, sensor_id, hour, hourly_counts, dayname(hour) AS wd, hour(hour) AS hod FROM dfact
      WHERE hourly_counts IS NOT NULL AND hour IS NOT NULL AND {_REGISTERED}),
m AS (SELECT sensor_id, wd, hod, quantile_cont(hourly_counts, 0.5) AS m FROM r
      WHERE hour < TIMESTAMP '2020-03-31 00:00:00' GROUP BY ALL),
d AS (SELECT r.sensor_id, r.wd, r.hod, m.m, quantile_cont(abs(r.hourly_counts - m.m), 0.5) AS mad
      FROM r JOIN m USING (sensor_id, wd, hod) WHERE r.hour < TIMESTAMP '2020-03-31 00:00:00' GROUP BY ALL)
SELECT r.id, r.sensor_id, r.hour, r.hourly_counts, d.m AS baseline_median, d.mad,
       (r.hourly_counts - d.m) / d.mad AS score
FROM r JOIN d USING (sensor_id, wd, hod)
WHERE d.mad > 0 AND abs(r.hourly_counts - d.m) > 5 * d.mad"""
