"""Time-series jobs: totals, rolling windows, citywide views and hourly gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import common
from footfall.jobs.common import DUCK_DISTINCT_FACT, DUCK_PERIODS
from footfall.operators import gaps, series
from footfall.sources import tables


def _readings(spark, folder):
    return common.distinct_fact(spark, folder, ["date_time", "sensor_id", "hourly_counts"])


def daily_counts_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Total pedestrians per sensor per day with the readings behind it."""
    return series.daily_totals(_readings(spark, folder))


_DAILY_SQL = """
daily AS (SELECT sensor_id, date_key, sum(hourly_counts)::BIGINT AS total_count, count(*) AS readings,
                 count(*) - count(hourly_counts) AS null_counts
          FROM dfact WHERE sensor_id IS NOT NULL AND date_key IS NOT NULL GROUP BY sensor_id, date_key)"""
_MONTHLY_SQL = """
monthly AS (SELECT sensor_id, substr(date_key, 1, 6) AS month_key, sum(hourly_counts)::BIGINT AS total_count,
                   count(*) AS readings, avg(hourly_counts) AS avg_hourly_counts
            FROM dfact WHERE sensor_id IS NOT NULL AND date_key IS NOT NULL GROUP BY ALL),
mi AS (SELECT *, CAST(substr(month_key, 1, 4) AS INTEGER) * 12 + CAST(substr(month_key, 5, 2) AS INTEGER) - 1 AS m_idx
       FROM monthly)"""

DAILY_COUNTS_PER_SENSOR_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + _DAILY_SQL + " SELECT * FROM daily"


def monthly_counts_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Total and mean pedestrians per sensor per calendar month."""
    return series.monthly_totals(_readings(spark, folder))


MONTHLY_COUNTS_PER_SENSOR_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + _MONTHLY_SQL + " SELECT * EXCLUDE (m_idx) FROM mi"


def rolling_12_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling twelve-month total per sensor for every month it has data."""
    return series.rolling_months(series.monthly_totals(_readings(spark, folder)), 12)


ROLLING_12_MONTH_COUNTS_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + _MONTHLY_SQL + """
SELECT a.sensor_id, a.month_key, sum(b.total_count)::BIGINT AS rolling_total, count(*)::INTEGER AS months_with_data
FROM mi a JOIN mi b ON a.sensor_id = b.sensor_id AND b.m_idx BETWEEN a.m_idx - 11 AND a.m_idx
GROUP BY a.sensor_id, a.month_key"""


def rolling_7_day_average(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day moving average of each sensor's daily total."""
    return series.rolling_days(series.daily_totals(_readings(spark, folder)), 7)


ROLLING_7_DAY_AVERAGE_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + _DAILY_SQL + """,
di AS (SELECT *, strptime(date_key, '%Y%m%d')::DATE AS d FROM daily)
SELECT a.sensor_id, a.date_key, avg(b.total_count) AS avg_7d, count(b.total_count)::INTEGER AS days_in_window
FROM di a JOIN di b ON a.sensor_id = b.sensor_id AND b.d BETWEEN a.d - 6 AND a.d
GROUP BY a.sensor_id, a.date_key"""


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly total of each sensor against the same month a year earlier."""
    return series.year_over_year(series.monthly_totals(_readings(spark, folder)))


YEAR_OVER_YEAR_CHANGE_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + _MONTHLY_SQL + """
SELECT a.sensor_id, a.month_key, a.total_count, b.total_count AS prev_total,
       a.total_count - b.total_count AS change,
       ((a.total_count - b.total_count)::DOUBLE / nullif(b.total_count, 0)::DOUBLE) * 100 AS percent_change
FROM mi a JOIN mi b ON a.sensor_id = b.sensor_id AND b.m_idx = a.m_idx - 12"""


def city_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Citywide total for every hour with the number of sensors reporting."""
    return series.city_hourly(_readings(spark, folder))


CITY_HOURLY_TOTALS_SQL = "WITH " + DUCK_DISTINCT_FACT + """
SELECT hour, sum(hourly_counts)::BIGINT AS total_count,
       count(DISTINCT CASE WHEN hourly_counts IS NOT NULL THEN sensor_id END) AS sensors_reporting
FROM dfact WHERE hour IS NOT NULL AND sensor_id IS NOT NULL GROUP BY hour"""


def share_of_city_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's share of the monthly citywide total."""
    return series.share_of_month(series.monthly_totals(_readings(spark, folder)))


SHARE_OF_CITY_TOTAL_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + _MONTHLY_SQL + """,
city AS (SELECT month_key, sum(total_count)::BIGINT AS city_total FROM mi GROUP BY month_key)
SELECT m.month_key, m.sensor_id, m.total_count, c.city_total,
       m.total_count::DOUBLE / nullif(c.city_total, 0)::DOUBLE AS share
FROM mi m JOIN city c USING (month_key)"""


def recovery_index_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Citywide daily count as a share of the 2019 mean for the same weekday."""
    return series.recovery_index(_readings(spark, folder), tables.sensor_locations(spark, folder))


RECOVERY_INDEX_DAILY_SQL = "WITH " + DUCK_DISTINCT_FACT + """,
daily AS (SELECT date_key, sum(hourly_counts)::BIGINT AS daily_total,
                 dayname(strptime(date_key, '%Y%m%d')) AS weekday
          FROM dfact WHERE date_key IS NOT NULL
            AND sensor_id IN (SELECT sensor_id FROM sensor_locations WHERE sensor_id IS NOT NULL)
          GROUP BY date_key),
base AS (SELECT weekday, avg(daily_total) AS baseline FROM daily WHERE date_key LIKE '2019%' GROUP BY weekday)
SELECT d.date_key, d.weekday, d.daily_total, b.baseline, d.daily_total::DOUBLE / nullif(b.baseline, 0) AS recovery_index
FROM daily d LEFT JOIN base b USING (weekday)"""


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar of every date the readings span, with names, day type and phase."""
    return series.calendar(common.fact(spark, folder))


DATE_DIMENSION_SQL = "WITH " + DUCK_DISTINCT_FACT + f""",
days AS (SELECT CAST(g.generate_series AS DATE) AS date
         FROM (SELECT min(date_key) lo, max(date_key) hi FROM fact WHERE date_key IS NOT NULL) b,
              generate_series(strptime(b.lo, '%Y%m%d'), strptime(b.hi, '%Y%m%d'), INTERVAL 1 DAY) g
         WHERE b.lo IS NOT NULL),
k AS (SELECT strftime(date, '%Y%m%d') AS date_key, date FROM days)
SELECT date_key, date, year(date)::INTEGER AS year, monthname(date) AS month, dayname(date) AS weekday,
       CASE WHEN dayname(date) IN ('Saturday', 'Sunday') THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CASE WHEN {DUCK_PERIODS} THEN 'during' WHEN date_key < '20200331' THEN 'before'
            WHEN date_key > '20211021' THEN 'after' ELSE 'between' END AS phase,
       {DUCK_PERIODS} AS in_period
FROM k"""


def _hourly(spark, folder):
    # Copies of a reading don't change which one counts for its hour, so they need no removal.
    return gaps.hourly_readings(tables.hourly_counts(spark, folder), tables.sensor_locations(spark, folder))


def fill_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Dense hourly series per registered sensor, gaps shown as nulls."""
    return gaps.dense_series(_hourly(spark, folder))


_HOURLY_SQL = """
h AS (SELECT sensor_id, hour, arg_max_null(hourly_counts, id) AS hourly_counts FROM dfact
      WHERE hour IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM sensor_locations WHERE sensor_id IS NOT NULL)
      GROUP BY sensor_id, hour),
b AS (SELECT sensor_id, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY sensor_id),
g AS (SELECT b.sensor_id, CAST(s.generate_series AS TIMESTAMP) AS hour
      FROM b, generate_series(b.lo, b.hi, INTERVAL 1 HOUR) s),
dense AS (SELECT g.sensor_id, g.hour, h.hourly_counts, h.sensor_id IS NOT NULL AS present
          FROM g LEFT JOIN h ON g.sensor_id = h.sensor_id AND g.hour = h.hour)"""

FILL_MISSING_HOURS_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + _HOURLY_SQL + " SELECT * FROM dense"


def missing_hours_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Hours between each registered sensor's first and last reading that have no reading."""
    return gaps.missing_hours(_hourly(spark, folder))


MISSING_HOURS_PER_SENSOR_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + _HOURLY_SQL + """
SELECT sensor_id, min(hour) AS first_hour, max(hour) AS last_hour,
       date_diff('hour', min(hour), max(hour)) + 1 AS expected_hours, count(*) AS present_hours,
       date_diff('hour', min(hour), max(hour)) + 1 - count(*) AS missing_hours
FROM h GROUP BY sensor_id"""


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of 24 or more hours without readings inside a sensor's span."""
    return gaps.outages(_hourly(spark, folder), 24)


SENSOR_OUTAGES_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + _HOURLY_SQL + """,
n AS (SELECT sensor_id, hour, lead(hour) OVER (PARTITION BY sensor_id ORDER BY hour) AS nxt FROM h)
SELECT sensor_id, hour + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hour, nxt) - 1 AS missing_hours
FROM n WHERE date_diff('hour', hour, nxt) - 1 >= 24"""


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of twelve or more consecutive hours repeating the very same count."""
    return gaps.stuck_runs(_hourly(spark, folder), 12)


STUCK_SENSORS_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + _HOURLY_SQL + """,
i AS (SELECT sensor_id, hour, hourly_counts,
             date_diff('hour', TIMESTAMP '1970-01-01', hour)
               - row_number() OVER (PARTITION BY sensor_id, hourly_counts ORDER BY hour) AS grp
      FROM h WHERE hourly_counts IS NOT NULL)
SELECT sensor_id, min(hour) AS run_start, max(hour) AS run_end, count(*) AS run_hours, hourly_counts AS value
FROM i GROUP BY sensor_id, hourly_counts, grp HAVING count(*) >= 12"""


def interpolate_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line fill of gaps of up to three hours in each sensor's hourly series."""
    return gaps.interpolate(gaps.dense_series(_hourly(spark, folder)), 3)


INTERPOLATE_MISSING_COUNTS_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + _HOURLY_SQL + """,
k AS (SELECT *, hourly_counts IS NOT NULL AND hourly_counts >= 0 AS known,
             CASE WHEN hourly_counts >= 0 THEN hourly_counts END AS kv,
             CASE WHEN hourly_counts >= 0 THEN hour END AS kh FROM dense),
w AS (SELECT *,
        last(kv IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a,
        last(kh IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ah,
        first(kv IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY hour ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b,
        first(kh IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY hour ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS bh
      FROM k),
f AS (SELECT *, NOT known AND a IS NOT NULL AND b IS NOT NULL AND date_diff('hour', ah, bh) - 1 <= 3 AS can_fill FROM w)
SELECT sensor_id, hour,
  CASE WHEN known THEN hourly_counts::DOUBLE
       WHEN can_fill THEN a + ((b - a) * date_diff('hour', ah, hour)) / (date_diff('hour', ah, bh) - 1 + 1) END AS value,
  coalesce(can_fill, false) AS filled
FROM f"""
