"""Jobs over the paged feed download, the staging modes and the refresh plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.jobs import common
from footfall.jobs.summaries import DECLINE_DURING_PERIODS_SQL
from footfall.operators import downloads, summaries
from footfall.plans import changes, export, refresh
from footfall.plans.published import Published
from footfall.plans.staging import Staging
from footfall.session import run_folder
from footfall.sources import feed, tables


def load_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the counts feed, each page read once, up to the first short page."""
    cols = [f.name for f in schemas.FEED_COUNTS.fields]
    return feed.count_records(tables.feed_pages(spark, folder)).select(*cols)


def parse_sensor_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the sensors feed; quoted fields keep commas and line breaks."""
    cols = [f.name for f in schemas.SENSOR_LOCATIONS.fields]
    return feed.sensor_records(tables.feed_pages(spark, folder)).select(*cols)


def merge_count_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the counts feed download into the staged fact by id and stage the result."""
    merged = refresh.merge_counts(tables.hourly_counts(spark, folder), tables.feed_pages(spark, folder))
    return Staging(spark).write(merged, refresh.FACT_TABLE, "replace")


def merge_sensor_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the sensors feed snapshot into the staged sensor table and stage the result."""
    merged = refresh.merge_sensors(common.dimension(spark, folder), tables.feed_pages(spark, folder))
    return Staging(spark).write(merged, refresh.SENSOR_TABLE, "replace")


def resume_feed_load(spark: SparkSession, folder: str, committed_pages: int = 2) -> DataFrame:
    """A paged load stopped after ``committed_pages`` pages, then restarted to the end.

    The final staged table holds every record of the download exactly once.
    """
    staging = Staging(spark, run_folder(spark, "resume-feed-load"))
    load = refresh.PagedLoad(staging, "feed_counts")
    pages = tables.feed_pages(spark, folder)
    load.run(pages, max_pages=committed_pages)
    load.run(pages)
    cols = [f.name for f in schemas.FEED_COUNTS.fields]
    return load.result().select(*cols)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Profile and stage both raw inputs, then stage the six summaries; one row per table."""
    return refresh.full_refresh(spark, tables.hourly_counts(spark, folder), tables.sensor_locations(spark, folder))


def refresh_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh from the newest raw download of every town; one row per staged table."""
    return refresh.refresh_from_downloads(spark, tables.feed_downloads(spark, folder))


def publish_staged_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the eight tables; what a session that knows only their folder finds there."""
    root = run_folder(spark, "published")
    changes.publish_refresh(Published(spark, root), tables.hourly_counts(spark, folder), tables.sensor_locations(spark, folder))
    other = spark.newSession()
    changes.open_tables(other, root)
    found = changes.describe_tables(other, changes.KEYS)
    # One row per column, back in the caller's session.
    return spark.createDataFrame(found.collect(), found.schema)


def refresh_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Carry every month's downloads into the eight tables; what each month did to each of them."""
    published = Published(spark, run_folder(spark, "refresh-from-changes"))
    return changes.carry_downloads(published, tables.feed_downloads(spark, folder))


def feed_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Readings added, removed or changed between consecutive downloads of a town."""
    return downloads.change_log(tables.feed_downloads(spark, folder))


def audit_offset_load(spark: SparkSession, folder: str) -> DataFrame:
    """What loading only records past the last known offset would miss, leave stale or wrongly keep."""
    return downloads.offset_load_audit(tables.feed_downloads(spark, folder))


def sensor_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor table with history: one row per version of each sensor's attributes."""
    return downloads.sensor_versions(tables.feed_downloads(spark, folder))


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest download into the fact and sensor tables, then restage the summaries."""
    return refresh.incremental_refresh(
        spark,
        tables.hourly_counts(spark, folder),
        common.dimension(spark, folder),
        tables.feed_pages(spark, folder),
    )


def _sensor_rows(spark, folder):
    return tables.sensor_locations(spark, folder)


def stage_fail(spark: SparkSession, folder: str, table: str = "sensor_raw", staging: Staging | None = None) -> DataFrame:
    """Create ``table`` from the raw sensor rows; fail, writing nothing, if it exists."""
    staging = staging or Staging(spark, run_folder(spark, "stage-fail"))
    return staging.write(_sensor_rows(spark, folder), table, "fail")


def stage_replace(spark: SparkSession, folder: str, table: str = "sensor_raw", staging: Staging | None = None) -> DataFrame:
    """Replace ``table`` with the raw sensor rows, whatever it held before."""
    staging = staging or Staging(spark, run_folder(spark, "stage-replace"))
    return staging.write(_sensor_rows(spark, folder), table, "replace")


def stage_append(spark: SparkSession, folder: str, table: str = "sensor_raw", staging: Staging | None = None, times: int = 2) -> DataFrame:
    """Append the raw sensor rows to ``table`` ``times`` times, creating it when absent."""
    staging = staging or Staging(spark, run_folder(spark, "stage-append"))
    out = None
    for _ in range(times):
        out = staging.write(_sensor_rows(spark, folder), table, "append")
    return out


# Mean weekend or weekday count per sensor and year over the staged tables.
STAGED_YEARLY_MEANS = """
SELECT f.sensor_id, s.sensor_description, f.year, avg(f.hourly_counts) AS avg_hourly_counts,
       count(*) AS readings
FROM pedestrian_per_hour f JOIN sensor s ON f.sensor_id = s.sensor_id
WHERE f.day_type = :day_type
GROUP BY f.sensor_id, s.sensor_description, f.year
"""


def staged_sql_query(
    spark: SparkSession,
    folder: str,
    query: str = STAGED_YEARLY_MEANS,
    args: dict | None = None,
) -> DataFrame:
    """Stage the fact and sensor tables, then run caller SQL over them.

    The staged tables are visible to the query as ``pedestrian_per_hour``
    and ``sensor``; ``args`` binds named parameters such as ``:day_type``.
    """
    staging = Staging(spark)
    staging.write(common.fact(spark, folder), refresh.FACT_TABLE, "replace")
    staging.write(common.dimension(spark, folder), refresh.SENSOR_TABLE, "replace")
    if args is None and query is STAGED_YEARLY_MEANS:
        args = {"day_type": "Weekend"}
    return staging.sql(query, [refresh.FACT_TABLE, refresh.SENSOR_TABLE], args)


STAGED_SQL_QUERY_SQL = """
WITH f AS (SELECT *, CASE WHEN day IS NULL THEN NULL
                          WHEN contains(day, 'Saturday') OR contains(day, 'Sunday') THEN 'Weekend'
                          ELSE 'Weekday' END AS day_type FROM hourly_counts),
s AS (SELECT DISTINCT sensor_id, sensor_description FROM sensor_locations)
SELECT f.sensor_id, s.sensor_description, f.year, avg(f.hourly_counts) AS avg_hourly_counts, count(*) AS readings
FROM f JOIN s ON f.sensor_id = s.sensor_id WHERE f.day_type = 'Weekend'
GROUP BY f.sensor_id, s.sensor_description, f.year"""


DECLINE_SCHEMA = (
    "sensor_id bigint, precovid_avg_hourly_counts double, sensor_description string, latitude double, "
    "longitude double, location string, lockdown_avg_hourly_counts double, declined_avg_hourly_counts double, "
    "percent_decline double"
)


def export_summary_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the decline summary as header CSV files and read them back."""
    decline = summaries.decline_during(common.fact(spark, folder), common.dimension(spark, folder))
    path = run_folder(spark, "decline-csv")
    export.write_csv(decline, path)
    back = export.read_csv(spark, path, DECLINE_SCHEMA)
    return back.orderBy(F.col("declined_avg_hourly_counts").desc_nulls_last(), "sensor_id")


STAGE_FAIL_SQL = "SELECT * FROM sensor_locations"
STAGE_REPLACE_SQL = "SELECT * FROM sensor_locations"
STAGE_APPEND_SQL = "SELECT * FROM sensor_locations UNION ALL SELECT * FROM sensor_locations"
EXPORT_SUMMARY_CSV_SQL = DECLINE_DURING_PERIODS_SQL
