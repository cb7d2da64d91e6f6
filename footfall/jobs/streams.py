"""Streaming jobs: each runs its query to the end of the available input, twice.

The second run restarts from the checkpoint of the first and finds
nothing new, which shows that a restart neither loses nor repeats rows.
Sources are the raw table files, addressed as a file-stream glob; in
production the same functions read a landing folder that files arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.jobs.common import DUCK_DISTINCT_FACT
from footfall.operators import prepare
from footfall.plans import changes
from footfall.plans.published import Published
from footfall.plans.refresh import FACT_COLUMNS, FACT_TABLE
from footfall.session import run_folder
from footfall.sources import tables
from footfall.streaming import counts as S
from footfall.streaming import watch as W


def _glob(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet*"


def _twice(start) -> None:
    for _ in range(2):
        q = start()
        q.awaitTermination()


def _ingested(spark: SparkSession, source: str, purpose: str, side=None, files_per_batch: int | None = None) -> DataFrame:
    """Ingest all readings of ``source``; return the staged fact, or what ``side`` makes of each batch."""
    run = run_folder(spark, purpose)
    target, other = f"{run}/{FACT_TABLE}", f"{run}/side"
    also = (other, side) if side else None
    _twice(lambda: S.ingest(S.read_counts(spark, source, files_per_batch), target, f"{run}/_checkpoint", also=also))
    if not side:
        return S.staged(spark, target).select(*FACT_COLUMNS)
    schema = side(S.staged(spark, target)).schema
    return spark.read.schema(schema).parquet(other).select(*schema.names)


def stream_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream readings into the staged fact, dropping repeated ids, with restartable progress."""
    return _ingested(spark, _glob(folder, "hourly_counts"), "stream-ingest")


def stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-sensor daily totals over the count stream, late readings included."""
    return S.add_up(_ingested(spark, _glob(folder, "hourly_counts"), "stream-daily", S.daily_totals))


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Side output of readings published more than 48 hours after the hour they count."""
    return _ingested(spark, _glob(folder, "hourly_counts"), "stream-late", S.late_rows)


def stream_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading of every sensor, kept current over the count stream."""
    return S.latest_per_sensor(_ingested(spark, _glob(folder, "hourly_counts"), "stream-latest", S.latest_per_sensor))


def stream_merge_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Apply arriving counts pages to the published fact; the result reflects every page seen."""
    run = run_folder(spark, "stream-pages")
    published = Published(spark, f"{run}/tables")
    readings = prepare.enrich_counts(tables.hourly_counts(spark, folder).select(*schemas.HOURLY_COUNTS.names))
    base = changes.by_month(readings, copies=False)
    published.publish(published.current(), {FACT_TABLE: published.write(base, FACT_TABLE, "month_key")})
    _twice(lambda: S.merge_arriving_pages(S.read_pages(spark, _glob(folder, "feed_pages")), published, f"{run}/_checkpoint"))
    return published.current().table(FACT_TABLE).select(*FACT_COLUMNS)


def stream_city_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Citywide totals per hour, each emitted once no late reading of it can arrive."""
    run = run_folder(spark, "stream-hours")
    _twice(lambda: W.write_once(W.complete_hours(S.read_counts(spark, _glob(folder, "hourly_counts"))), f"{run}/hours", f"{run}/_checkpoint"))
    return spark.read.schema("hour timestamp_ntz, total_count bigint, readings bigint").parquet(f"{run}/hours")


def stream_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of more than a day of every sensor, open ones too."""
    run = run_folder(spark, "stream-silences")
    published = Published(spark, f"{run}/tables")
    _twice(lambda: W.watch_silences(S.read_counts(spark, _glob(folder, "hourly_counts")), published, f"{run}/_checkpoint"))
    return W.silences(published)


STREAM_CITY_HOURLY_TOTALS_SQL = "WITH " + DUCK_DISTINCT_FACT + """,
r AS (SELECT * FROM dfact WHERE hour IS NOT NULL AND sensor_id IS NOT NULL
      AND published_at BETWEEN hour AND hour + INTERVAL 2160 HOUR)
SELECT hour, sum(hourly_counts)::BIGINT AS total_count, count(*) AS readings FROM r
GROUP BY hour HAVING hour + INTERVAL 1 HOUR <= (SELECT max(hour) FROM r) - INTERVAL 90 DAY"""

STREAM_SILENCE_ALERTS_SQL = """
WITH s AS (SELECT sensor_id, published_at AS silent_since,
                  lead(published_at) OVER (PARTITION BY sensor_id ORDER BY published_at) AS ended_at
           FROM hourly_counts WHERE sensor_id IS NOT NULL)
SELECT * FROM s WHERE coalesce(ended_at, (SELECT max(published_at) FROM hourly_counts)) > silent_since + INTERVAL 24 HOUR"""

STREAM_INGEST_COUNTS_SQL = "WITH " + DUCK_DISTINCT_FACT + """
SELECT id, date_time, year, month, mdate, day, time, sensor_id, sensor_name, hourly_counts, published_at,
       date_key, day_type FROM dfact"""

STREAM_DAILY_TOTALS_SQL = "WITH " + DUCK_DISTINCT_FACT + """
SELECT sensor_id, date_key, sum(hourly_counts)::BIGINT AS total_count, count(*) AS readings
FROM dfact WHERE sensor_id IS NOT NULL AND date_key IS NOT NULL GROUP BY sensor_id, date_key"""

STREAM_LATE_ROWS_SQL = "WITH " + DUCK_DISTINCT_FACT + """
SELECT id, sensor_id, date_time, published_at, date_diff('microsecond', hour, published_at) / 3.6e9 AS delay_hours
FROM dfact WHERE hour IS NOT NULL AND published_at > hour + INTERVAL 48 HOUR"""

STREAM_LATEST_READING_SQL = "WITH " + DUCK_DISTINCT_FACT + """,
r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY hour DESC, id DESC) AS rn
      FROM dfact WHERE sensor_id IS NOT NULL AND hour IS NOT NULL)
SELECT sensor_id, id, date_time, hourly_counts, published_at FROM r WHERE rn = 1"""
