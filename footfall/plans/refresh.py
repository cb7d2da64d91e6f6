"""Full and incremental refreshes of the staged tables, and feed merges.

A full refresh profiles the raw inputs, stages the cleaned fact and sensor
tables and then the six summaries computed from those staged tables.  An
incremental refresh first merges the latest feed download into the fact
and sensor tables.  Every table is written in replace mode, so running a
refresh again with the same inputs leaves identical tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions import periods as P
from footfall.operators import prepare, profile, rollup
from footfall.plans.staging import Staging
from footfall.session import checkpoint_dir
from footfall.sources import downloads, feed

logger = logging.getLogger(__name__)

FACT_TABLE = "pedestrian_per_hour"
SENSOR_TABLE = "sensor"
SUMMARY_TABLES = (
    "top_n_locations_by_day",
    "top_n_locations_by_month",
    "hourly_counts_decline_lockdown",
    "hourly_counts_growth_after_lockdown",
    "avg_hourly_counts_by_day_time",
    "avg_hourly_counts_weekday_weekend",
)
FACT_COLUMNS = [f.name for f in schemas.HOURLY_COUNTS.fields] + ["date_key", "day_type"]


def upsert(base: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Rows of ``delta`` plus the rows of ``base`` whose key is not in ``delta``."""
    kept = base.join(delta.select(key).distinct(), key, "left_anti")
    return kept.unionByName(delta)


def merge_counts(base: DataFrame, pages: DataFrame) -> DataFrame:
    """Upsert the counts feed download into readings by id.

    ``base`` holds raw reading columns; copies are removed.  A delta record
    takes the fetch time of its page as ``published_at``.  ``date_key`` and
    ``day_type`` are derived from the merged rows.  Merging the same
    download again changes nothing.
    """
    raw_cols = [f.name for f in schemas.HOURLY_COUNTS.fields]
    delta = feed.count_records(pages).withColumnRenamed("fetched_at", "published_at").select(*raw_cols)
    merged = upsert(prepare.distinct_readings(base.select(*raw_cols)), delta, "id")
    return prepare.enrich_counts(merged).select(*FACT_COLUMNS)


def merge_sensors(base_dim: DataFrame, pages: DataFrame) -> DataFrame:
    """Upsert the sensors feed snapshot into the sensor table; absent sensors stay."""
    cols = [f.name for f in schemas.SENSOR_LOCATIONS.fields]
    snapshot = prepare.sensor_dimension(feed.sensor_records(pages).select(*cols))
    return upsert(base_dim.select(*cols), snapshot, "sensor_id")


def _concurrently(tasks: list[Callable[[], object]], workers: int = 4) -> list[object]:
    """Run independent Spark actions from a few driver threads.

    Each task is its own Spark job; running them side by side lets small
    jobs share the executors instead of queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _stage_summaries(staging: Staging, fact: DataFrame, dim: DataFrame, periods: P.Periods) -> list[tuple[str, int]]:
    r = staging.write(rollup.rollup(fact, periods), "hourly_rollup", "replace")

    def stage(name: str, df: DataFrame) -> Callable[[], tuple[str, int]]:
        return lambda: (name, staging.write(df, name, "replace").count())

    return _concurrently([stage(n, df) for n, df in rollup.summary_tables(r, dim).items()])


def _logged(profiling: Callable[[], None]) -> Callable[[], None]:
    """A profile that only reports when it fails, since nothing waits for its result."""

    def run() -> None:
        try:
            profiling()
        except Exception:
            logger.exception("A profile of the raw inputs failed")

    return run


def _result(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def full_refresh(
    spark: SparkSession,
    counts_raw: DataFrame,
    sensors_raw: DataFrame,
    staging: Staging | None = None,
    periods: P.Periods = P.RESTRICTION_PERIODS,
) -> DataFrame:
    """Profile, clean and stage both inputs, then stage the six summaries.

    Returns one row per staged table with the number of rows written.
    Profiles are staged too (``profile_*``) but gate nothing.
    """
    staging = staging or Staging(spark)

    def overviews() -> None:
        # One pass per raw table yields both its overview and its null counts.
        c_over, c_miss = profile.overview_with_missing(counts_raw, "hourly_counts", unique_key=["id"])
        s_over, s_miss = profile.overview_with_missing(sensors_raw, "sensor_locations", unique_key=["sensor_id"])
        staging.write(c_over.unionByName(s_over), "profile_overview", "replace")
        staging.write(c_miss.unionByName(s_miss), "profile_missing_counts", "replace")

    def numbers() -> None:
        staging.write(profile.numeric_summary(counts_raw), "profile_numeric", "replace")

    def sensor_numbers() -> None:
        numeric = [c for c, kind in sensors_raw.dtypes if kind in ("bigint", "int", "double")]
        staging.write(profile.numeric_summary(sensors_raw, numeric, "double"), "profile_numeric_sensors", "replace")

    _concurrently([_logged(overviews), _logged(numbers), _logged(sensor_numbers)])
    fact, dim = _concurrently(
        [
            lambda: staging.write(prepare.enrich_counts(counts_raw), FACT_TABLE, "replace", sort_within=["date_key"]),
            lambda: staging.write(prepare.sensor_dimension(sensors_raw), SENSOR_TABLE, "replace"),
        ]
    )
    counts = [(FACT_TABLE, fact.count()), (SENSOR_TABLE, dim.count())]
    return _result(spark, counts + _stage_summaries(staging, fact, dim, periods))


def refresh_from_downloads(
    spark: SparkSession,
    fetches: DataFrame,
    staging: Staging | None = None,
    periods: P.Periods = P.RESTRICTION_PERIODS,
) -> DataFrame:
    """Load both feeds of every town's newest download, then run :func:`full_refresh` on them.

    The parsed records are staged first (``counts_loaded``, ``sensors_loaded``),
    so profiles and cleaning don't parse the pages again.
    """
    staging = staging or Staging(spark)
    pages = downloads.newest_pages(downloads.pages_read(fetches))

    def load(feed_name: str, schema) -> Callable[[], DataFrame]:
        records = downloads.read_records(fetches, pages.where(F.col("feed") == feed_name), schema).drop("position")
        return lambda: staging.write(records, f"{feed_name}_loaded", "replace")

    counts, sensors = _concurrently([load("counts", schemas.FEED_COUNTS), load("sensors", schemas.SENSOR_LOCATIONS)])
    return full_refresh(spark, counts, sensors, staging, periods)


def incremental_refresh(
    spark: SparkSession,
    counts_base: DataFrame,
    sensors_base: DataFrame,
    pages: DataFrame,
    staging: Staging | None = None,
    periods: P.Periods = P.RESTRICTION_PERIODS,
) -> DataFrame:
    """Merge a feed download into the fact and sensor tables and restage the summaries.

    ``counts_base`` holds raw reading columns and ``sensors_base`` the
    sensor table (one row per sensor, location cleaned).  Either may read the staged table that it replaces.
    """
    staging = staging or Staging(spark)
    fact, dim = _concurrently(
        [
            lambda: staging.write(merge_counts(counts_base, pages), FACT_TABLE, "replace", sort_within=["date_key"]),
            lambda: staging.write(merge_sensors(sensors_base, pages), SENSOR_TABLE, "replace"),
        ]
    )
    counts = [(FACT_TABLE, fact.count()), (SENSOR_TABLE, dim.count())]
    return _result(spark, counts + _stage_summaries(staging, fact, dim, periods))


class PagedLoad:
    """Restartable load of one feed's pages into a staged table.

    Records are written partitioned by ``page_offset`` with dynamic
    partition overwrite, so writing a page again replaces it instead of
    duplicating it.  After the data, the committed offsets are appended to
    a progress table.  A restarted load resumes after the last committed
    page; a stop between the two writes only makes the next run rewrite
    the same pages.
    """

    def __init__(self, staging: Staging, table: str, feed_name: str = "counts", schema=schemas.FEED_COUNTS):
        self.staging = staging
        self.table = table
        self.progress = f"{table}_progress"
        self.feed_name = feed_name
        self.schema = schema

    def _resume_offset(self) -> int | None:
        try:
            done = self.staging.table(self.progress)
        except AnalysisException:
            return None
        row = done.agg(F.max(F.col("page_offset") + F.col("page_limit")).alias("next")).first()
        return None if row is None else row["next"]

    def run(self, pages: DataFrame, max_pages: int | None = None) -> int:
        """Load pages after the last committed one; ``max_pages`` stops early."""
        todo = feed.pages_to_read(pages, self.feed_name)
        start = self._resume_offset()
        if start is not None:
            todo = todo.where(F.col("page_offset") >= start)
        batch = todo
        if max_pages is not None:
            # Only a bounded list of offsets reaches the driver here.
            first = todo.select("page_offset").orderBy("page_offset").limit(max_pages).collect()
            batch = todo.where(F.col("page_offset").isin([r["page_offset"] for r in first]))
        # Materialise the chosen pages once, so the data written and the
        # offsets logged as committed come from the very same pages.
        checkpoint_dir(self.staging.spark)
        batch = batch.checkpoint(eager=True)
        n = batch.count()
        if n == 0:
            return 0
        records = feed.parse_records(batch, self.schema, keep=("page_offset",))
        (
            records.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("page_offset")
            .parquet(self.staging.path(self.table))
        )
        self.staging.write(batch.select("page_offset", "page_limit"), self.progress, "append")
        return n

    def result(self) -> DataFrame:
        """All records loaded so far; none, if no page held any."""
        spark = self.staging.spark
        try:
            return spark.read.schema(self.schema).parquet(self.staging.path(self.table))
        except AnalysisException:
            return spark.createDataFrame([], self.schema)
