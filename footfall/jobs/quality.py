"""Data-quality jobs over the raw readings and the sensor register."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import periods as P
from footfall.jobs import analysis, common, series
from footfall.jobs.common import DUCK_DIM, DUCK_DISTINCT_FACT, DUCK_PERIODS
from footfall.operators import prepare, quality, revisions
from footfall.plans.refresh import FACT_COLUMNS, FACT_TABLE
from footfall.plans.staging import Staging
from footfall.session import run_folder
from footfall.sources import tables

logger = logging.getLogger(__name__)

# Raw columns needed by jobs that work per sensor and date.
KEYED = ["date_time", "sensor_id"]


def validate_hourly_counts(spark: SparkSession, folder: str, staging: Staging | None = None) -> DataFrame:
    """Split readings into valid ones and a quarantine, recording every failed check.

    Valid readings, with their date key and day type, become the staged fact
    ``pedestrian_per_hour``; rejected ones go to the table ``quarantine`` with
    the checks they failed.  Returns one row per rejected reading and failed
    check.
    """
    readings = prepare.distinct_readings(tables.hourly_counts(spark, folder))
    checked = quality.with_failed_checks(readings, tables.sensor_locations(spark, folder))
    staging = staging or Staging(spark)
    both = staging.write(checked, "hourly_counts_checked", "replace")
    valid = prepare.enrich_counts(both.where(F.size("failed") == 0)).select(*FACT_COLUMNS)
    staging.write(valid, FACT_TABLE, "replace", sort_within=["date_key"])
    rejected = staging.write(both.where(F.size("failed") > 0), "quarantine", "replace")
    return rejected.select("id", F.explode("failed").alias("reason"))


VALIDATE_HOURLY_COUNTS_SQL = "WITH " + DUCK_DISTINCT_FACT + r""",
known AS (SELECT DISTINCT sensor_id FROM sensor_locations WHERE sensor_id IS NOT NULL),
c AS (SELECT f.*, k.sensor_id AS known_id FROM dfact f LEFT JOIN known k ON f.sensor_id = k.sensor_id),
r AS (
  SELECT id, 'bad_date_time' AS reason FROM c WHERE hour IS NULL
  UNION ALL SELECT id, 'missing_sensor' FROM c WHERE sensor_id IS NULL
  UNION ALL SELECT id, 'unknown_sensor' FROM c WHERE sensor_id IS NOT NULL AND known_id IS NULL
  UNION ALL SELECT id, 'missing_count' FROM c WHERE hourly_counts IS NULL
  UNION ALL SELECT id, 'negative_count' FROM c WHERE hourly_counts < 0
  UNION ALL SELECT id, 'calendar_mismatch' FROM c WHERE hour IS NOT NULL AND NOT (
      year IS NOT DISTINCT FROM year(hour) AND mdate IS NOT DISTINCT FROM day(hour)
      AND time IS NOT DISTINCT FROM hour(hour) AND month IS NOT DISTINCT FROM monthname(hour)
      AND day IS NOT DISTINCT FROM dayname(hour)))
SELECT id, reason FROM r"""


def dedupe_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feed id; repeated deliveries of the same id are dropped."""
    return prepare.distinct_readings(tables.hourly_counts(spark, folder))


DEDUPE_HOURLY_COUNTS_SQL = "SELECT DISTINCT ON (id) * FROM hourly_counts"


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor-hours reported under more than one id, with min and max count."""
    readings = prepare.distinct_readings(tables.hourly_counts(spark, folder), ["date_time", "sensor_id", "hourly_counts"])
    return quality.repeated_sensor_hours(readings)


DUPLICATE_READINGS_SQL = "WITH " + DUCK_DISTINCT_FACT + """
SELECT sensor_id, hour, count(*) AS n_ids, min(hourly_counts) AS min_count, max(hourly_counts) AS max_count
FROM dfact WHERE sensor_id IS NOT NULL AND hour IS NOT NULL GROUP BY sensor_id, hour HAVING count(*) >= 2"""


def sensor_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose place name differs from the registered description, per sensor and name."""
    readings = prepare.distinct_readings(tables.hourly_counts(spark, folder), ["sensor_id", "sensor_name"])
    return quality.name_mismatches(readings, common.dimension(spark, folder))


SENSOR_NAME_MISMATCHES_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + DUCK_DIM + """
SELECT f.sensor_id, f.sensor_name, d.sensor_description, count(*) AS readings
FROM dfact f JOIN dim d ON f.sensor_id = d.sensor_id
WHERE NOT coalesce(f.sensor_name = d.sensor_description, false)
GROUP BY f.sensor_id, f.sensor_name, d.sensor_description"""


def readings_before_installation(spark: SparkSession, folder: str) -> DataFrame:
    """Registered sensors with readings dated before their installation date."""
    return quality.before_installation(common.distinct_fact(spark, folder, KEYED), common.dimension(spark, folder))


READINGS_BEFORE_INSTALLATION_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + DUCK_DIM + r""",
inst AS (SELECT sensor_id, installation_date,
           CASE WHEN regexp_matches(substr(installation_date, 1, 10), '^\d{4}-\d{2}-\d{2}$')
                THEN strftime(try_strptime(substr(installation_date, 1, 10), '%Y-%m-%d'), '%Y%m%d') END AS k
         FROM dim)
SELECT i.sensor_id, i.installation_date, min(f.date_key) AS first_date_key, count(*) AS n_readings_before
FROM dfact f JOIN inst i ON f.sensor_id = i.sensor_id
WHERE i.k IS NOT NULL AND f.date_key < i.k GROUP BY i.sensor_id, i.installation_date"""


def sensor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Date range, active days and readings of every registered sensor."""
    return quality.coverage(common.distinct_fact(spark, folder, KEYED), common.dimension(spark, folder))


SENSOR_COVERAGE_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + DUCK_DIM + """,
s AS (SELECT sensor_id, min(date_key) AS first_date_key, max(date_key) AS last_date_key,
             count(DISTINCT date_key) AS active_days, count(*) AS readings FROM dfact GROUP BY sensor_id)
SELECT d.sensor_id, d.installation_date, d.status, s.first_date_key, s.last_date_key,
       coalesce(s.active_days, 0) AS active_days, coalesce(s.readings, 0) AS readings
FROM dim d LEFT JOIN s ON d.sensor_id = s.sensor_id"""


def sensors_outside_area(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors whose coordinates are missing or outside the city's bounding box."""
    return quality.outside_area(common.dimension(spark, folder))


SENSORS_OUTSIDE_AREA_SQL = "WITH " + DUCK_DIM + """
SELECT sensor_id, latitude, longitude,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
       WHEN latitude = 0 AND longitude = 0 THEN 'zero'
       WHEN longitude BETWEEN -27.60 AND -27.35 AND latitude BETWEEN 152.90 AND 153.15 THEN 'swapped'
       ELSE 'outside' END AS reason
FROM dim
WHERE NOT coalesce(latitude BETWEEN -27.60 AND -27.35 AND longitude BETWEEN 152.90 AND 153.15, false)"""


def parse_location_point(spark: SparkSession, folder: str) -> DataFrame:
    """The point inside each sensor's location text, checked against its coordinates."""
    return quality.location_points(common.dimension(spark, folder))


PARSE_LOCATION_POINT_SQL = "WITH " + DUCK_DIM + r""",
p AS (SELECT sensor_id, latitude, longitude,
        CASE WHEN regexp_matches(location, '^\((-?\d+(?:\.\d+)?), (-?\d+(?:\.\d+)?)\)$')
             THEN TRY_CAST(regexp_extract(location, '^\((-?\d+(?:\.\d+)?), (-?\d+(?:\.\d+)?)\)$', 1) AS DOUBLE) END AS loc_latitude,
        CASE WHEN regexp_matches(location, '^\((-?\d+(?:\.\d+)?), (-?\d+(?:\.\d+)?)\)$')
             THEN TRY_CAST(regexp_extract(location, '^\((-?\d+(?:\.\d+)?), (-?\d+(?:\.\d+)?)\)$', 2) AS DOUBLE) END AS loc_longitude
      FROM dim)
SELECT *, CASE WHEN latitude IS NULL OR longitude IS NULL OR loc_latitude IS NULL OR loc_longitude IS NULL THEN NULL
               ELSE latitude = loc_latitude AND longitude = loc_longitude END AS matches FROM p"""


def label_restriction_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct reading tagged before, during, between or after the restrictions."""
    readings = common.distinct_fact(spark, folder, KEYED)
    return readings.select("id", "sensor_id", "date_key", P.phase("date_key", P.RESTRICTION_PERIODS).alias("phase"))


LABEL_RESTRICTION_PHASE_SQL = "WITH " + DUCK_DISTINCT_FACT + f"""
SELECT id, sensor_id, date_key,
  CASE WHEN date_key IS NULL THEN NULL WHEN {DUCK_PERIODS} THEN 'during'
       WHEN date_key < '20200331' THEN 'before' WHEN date_key > '20211021' THEN 'after' ELSE 'between' END AS phase
FROM dfact"""


def missing_direction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's counts that comes from sensors without recorded directions."""
    readings = common.distinct_fact(spark, folder, [*KEYED, "hourly_counts"])
    return quality.without_directions(readings, common.dimension(spark, folder))


MISSING_DIRECTION_IMPACT_SQL = "WITH " + DUCK_DISTINCT_FACT + "," + DUCK_DIM + """,
r AS (SELECT substr(date_key, 1, 6) AS month_key, sensor_id, hourly_counts,
             direction_1 IS NULL OR direction_2 IS NULL AS lacks
      FROM dfact JOIN dim USING (sensor_id) WHERE date_key IS NOT NULL)
SELECT month_key, count(DISTINCT sensor_id) AS sensors,
       count(DISTINCT CASE WHEN lacks THEN sensor_id END) AS sensors_without,
       sum(hourly_counts)::BIGINT AS total_count,
       coalesce(sum(CASE WHEN lacks THEN hourly_counts END), 0)::BIGINT AS count_without,
       coalesce(sum(CASE WHEN lacks THEN hourly_counts END), 0) / nullif(sum(hourly_counts), 0) AS share_without
FROM r GROUP BY month_key"""


def monthly_total_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's total in the monthly loads after its end, as far as it still moves."""
    return revisions.monthly_revisions(common.distinct_fact(spark, folder, [*KEYED, "hourly_counts", "published_at"]))


MONTHLY_TOTAL_REVISIONS_SQL = "WITH " + DUCK_DISTINCT_FACT + """,
r AS (SELECT *, strftime(hour, '%Y%m') AS month_key FROM dfact WHERE hour IS NOT NULL AND sensor_id IS NOT NULL),
loads AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(hour)) FROM r), (SELECT max(published_at) FROM r) + INTERVAL 2 MONTH,
                                        INTERVAL 1 MONTH)) + INTERVAL 14 DAY AS load),
k AS (SELECT l.load, r.*, row_number() OVER (PARTITION BY l.load, sensor_id, hour ORDER BY published_at DESC, id DESC) AS place
      FROM loads l JOIN r ON r.published_at < l.load AND l.load >= date_trunc('month', r.hour) + INTERVAL 1 MONTH),
t AS (SELECT month_key, load, count(*) AS readings, sum(hourly_counts)::BIGINT AS total_count FROM k WHERE place = 1 GROUP BY ALL),
c AS (SELECT *, lag(readings) OVER m AS r0, lag(total_count) OVER m AS t0 FROM t WINDOW m AS (PARTITION BY month_key ORDER BY load)),
o AS (SELECT * FROM c WHERE r0 IS DISTINCT FROM readings OR t0 IS DISTINCT FROM total_count)
SELECT month_key, strftime(load, '%Y%m%d') AS load_key, readings, total_count,
       total_count / nullif(last_value(total_count) OVER (PARTITION BY month_key ORDER BY load
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS share_of_final
FROM o"""


def quality_report(spark: SparkSession, folder: str, staging: Staging | None = None) -> DataFrame:
    """Number of findings per check and sensor; stages the findings of each check as ``findings_<check>``.

    Valid readings become the staged fact and rejected ones go to the quarantine.  A
    check that fails is logged and missing from the report, and the others go on.
    """
    staging = staging or Staging(spark, run_folder(spark, "quality-report"))

    def rejected() -> DataFrame:
        validate_hourly_counts(spark, folder, staging)
        return staging.table("quarantine").select("id", "sensor_id", F.explode("failed").alias("reason"))

    checks = {
        "validate_hourly_counts": rejected,
        "duplicate_readings": lambda: duplicate_readings(spark, folder),
        "sensor_name_mismatches": lambda: sensor_name_mismatches(spark, folder),
        "sensor_outages": lambda: series.sensor_outages(spark, folder),
        "stuck_sensors": lambda: series.stuck_sensors(spark, folder),
        "readings_before_installation": lambda: readings_before_installation(spark, folder),
        "count_outliers_boxplot": lambda: analysis.count_outliers_boxplot(spark, folder),
        "detect_count_anomalies": lambda: analysis.detect_count_anomalies(spark, folder),
        "sensors_outside_area": lambda: sensors_outside_area(spark, folder),
        "parse_location_point": lambda: parse_location_point(spark, folder).where("not matches"),
    }
    report = spark.createDataFrame([], "check_name string, sensor_id bigint, findings bigint")
    for name, check in checks.items():
        try:
            findings = staging.write(check(), f"findings_{name}", "replace")
        except Exception:
            logger.exception("The check %s failed", name)
            continue
        report = report.unionByName(findings.groupBy("sensor_id").agg(F.count("*").alias("findings")).select(F.lit(name).alias("check_name"), "sensor_id", "findings"))
    return report
