"""Profiles of the raw inputs, taken before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import profile, profile_months
from footfall.operators.profile import CATEGORY_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from footfall.plans.staging import Staging
from footfall.session import run_folder
from footfall.sources import tables

COUNT_COLUMNS = (
    "id", "date_time", "year", "month", "mdate", "day", "time",
    "sensor_id", "sensor_name", "hourly_counts", "published_at",
)
SENSOR_COLUMNS = (
    "sensor_id", "sensor_description", "sensor_name", "installation_date", "status", "note",
    "direction_1", "direction_2", "latitude", "longitude", "location",
)
SENSOR_NUMBERS = ("sensor_id", "latitude", "longitude")
SENSOR_TEXTS = tuple(c for c in SENSOR_COLUMNS if c not in SENSOR_NUMBERS)


def _counts(spark, folder):
    return tables.hourly_counts(spark, folder)


def profile_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows of both raw inputs.

    Both tables promise that rows equal in their key are identical copies,
    so distinct rows are counted over the key.
    """
    counts = profile.overview(_counts(spark, folder), "hourly_counts", unique_key=["id"])
    sensors = profile.overview(tables.sensor_locations(spark, folder), "sensor_locations", unique_key=["sensor_id"])
    return counts.unionByName(sensors)


def _overview_sql(table: str, cols) -> str:
    nulls = " + ".join(f"({c} IS NULL)::BIGINT" for c in cols)
    return f"""SELECT '{table}' AS table_name, count(*) AS n_rows, {len(cols)}::INTEGER AS n_columns,
  coalesce(sum({nulls}), 0)::BIGINT AS missing_cells,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows
FROM {table}"""


PROFILE_OVERVIEW_SQL = (
    _overview_sql("hourly_counts", COUNT_COLUMNS) + " UNION ALL " + _overview_sql("sensor_locations", SENSOR_COLUMNS)
)


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct, missing, min, max, mean, negative and zero counts per numeric column."""
    return profile.numeric_summary(_counts(spark, folder))


PROFILE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, count(*) - count({c}) AS n_missing,
  min({c})::BIGINT AS min, max({c})::BIGINT AS max, avg({c}) AS mean,
  count(CASE WHEN {c} < 0 THEN 1 END) AS n_negative, count(CASE WHEN {c} = 0 THEN 1 END) AS n_zero
FROM hourly_counts"""
    for c in NUMERIC_COLUMNS
)


def profile_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin equal-width histogram of each numeric column."""
    return profile.histogram(_counts(spark, folder))


def _hist_sql(c: str) -> str:
    return f"""SELECT * FROM (
WITH s AS (SELECT min({c})::BIGINT AS lo, max({c})::BIGINT AS hi FROM hourly_counts),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1 WHEN v = s.hi THEN 10
                  ELSE ((v - s.lo) * 10) // (s.hi - s.lo) + 1 END AS bin
      FROM (SELECT {c}::BIGINT AS v FROM hourly_counts WHERE {c} IS NOT NULL), s),
g AS (SELECT r.range AS bin FROM s, range(1, CASE WHEN s.hi = s.lo THEN 2 ELSE 11 END) r WHERE s.lo IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT '{c}' AS column_name, g.bin::INTEGER AS bin, s.lo + ((g.bin - 1) * (s.hi - s.lo)) / 10 AS lower,
       s.lo + (g.bin * (s.hi - s.lo)) / 10 AS upper, coalesce(c.n, 0)::BIGINT AS count
FROM g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin)"""


PROFILE_HISTOGRAM_SQL = " UNION ALL ".join(_hist_sql(c) for c in NUMERIC_COLUMNS)


def profile_common_values(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent values of each numeric column."""
    return profile.common_values(_counts(spark, folder))


PROFILE_COMMON_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
SELECT '{c}' AS column_name, rank::INTEGER AS rank, value, count, 100 * count / (SELECT count(*) FROM hourly_counts) AS pct
FROM (SELECT {c}::BIGINT AS value, count(*) AS count,
             row_number() OVER (ORDER BY count(*) DESC, {c}) AS rank
      FROM hourly_counts WHERE {c} IS NOT NULL GROUP BY {c}) WHERE rank <= 10)"""
    for c in NUMERIC_COLUMNS
)


def profile_extreme_values(spark: SparkSession, folder: str) -> DataFrame:
    """The ten smallest and ten largest values of each numeric column, with counts."""
    return profile.extreme_values(_counts(spark, folder))


PROFILE_EXTREME_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
SELECT '{c}' AS column_name, '{side}' AS side, position::INTEGER AS position, value, count
FROM (SELECT {c}::BIGINT AS value, count(*) AS count, row_number() OVER (ORDER BY {c} {order}) AS position
      FROM hourly_counts WHERE {c} IS NOT NULL GROUP BY {c}) WHERE position <= 10)"""
    for c in NUMERIC_COLUMNS
    for side, order in (("min", "ASC"), ("max", "DESC"))
)


def profile_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct and missing counts with percentages for each text column."""
    return profile.categorical_summary(_counts(spark, folder))


PROFILE_CATEGORICAL_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct,
  100 * count(DISTINCT {c}) / nullif(count({c}), 0) AS distinct_pct,
  count(*) - count({c}) AS n_missing, 100 * (count(*) - count({c})) / count(*) AS missing_pct
FROM hourly_counts"""
    for c in TEXT_COLUMNS
)


def profile_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every value, null included, of the category columns."""
    return profile.category_counts(_counts(spark, folder))


PROFILE_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM hourly_counts GROUP BY {c}"
    for c in CATEGORY_COLUMNS
)


def profile_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Joint ten-by-ten histogram of hour of day against hourly count."""
    return profile.interaction(_counts(spark, folder), "time", "hourly_counts", 10)


PROFILE_INTERACTIONS_SQL = """
WITH r AS (SELECT time::BIGINT AS x, hourly_counts AS y FROM hourly_counts
           WHERE time IS NOT NULL AND hourly_counts IS NOT NULL),
s AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM r)
SELECT (CASE WHEN xhi = xlo THEN 1 WHEN x = xhi THEN 10 ELSE ((x - xlo) * 10) // (xhi - xlo) + 1 END)::INTEGER AS x_bin,
       (CASE WHEN yhi = ylo THEN 1 WHEN y = yhi THEN 10 ELSE ((y - ylo) * 10) // (yhi - ylo) + 1 END)::INTEGER AS y_bin,
       count(*) AS count
FROM r, s GROUP BY ALL"""


def profile_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between every pair of numeric columns."""
    return profile.correlation(_counts(spark, folder))


PROFILE_CORRELATION_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs,
  CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({a}, {b}) END AS correlation
FROM hourly_counts WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for i, a in enumerate(NUMERIC_COLUMNS)
    for b in NUMERIC_COLUMNS[i + 1 :]
)


def profile_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and present value counts for every column of both raw inputs."""
    counts = profile.missing_counts(_counts(spark, folder), "hourly_counts")
    sensors = profile.missing_counts(tables.sensor_locations(spark, folder), "sensor_locations")
    return counts.unionByName(sensors)


PROFILE_MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS n_missing, count({c}) AS n_present FROM {t}"
    for t, cols in (("hourly_counts", COUNT_COLUMNS), ("sensor_locations", SENSOR_COLUMNS))
    for c in cols
)


def profile_missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Every null pattern of the raw hourly counts with its row count."""
    return profile.missing_patterns(_counts(spark, folder))


PROFILE_MISSING_PATTERNS_SQL = (
    "SELECT list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in COUNT_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS missing_columns, count(*) AS count FROM hourly_counts GROUP BY ALL"
)


def profile_missing_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise distance between the null patterns of the raw hourly counts' columns."""
    return profile.missing_distance(_counts(spark, folder))


PROFILE_MISSING_DISTANCE_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
  sqrt(count(CASE WHEN ({a} IS NULL) <> ({b} IS NULL) THEN 1 END)::DOUBLE) AS distance FROM hourly_counts"""
    for i, a in enumerate(COUNT_COLUMNS)
    for b in COUNT_COLUMNS[i + 1 :]
)


def profile_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each month's newly published rows beside that of everything published so far."""
    counts = _counts(spark, folder)
    staging = Staging(spark, run_folder(spark, "profile-by-month"))
    month = F.date_format("published_at", "yyyyMM")
    return profile_months.running_profile(profile_months.add_months(staging, "month_profiles", counts, month, NUMERIC_COLUMNS))


def profile_sensor_locations(spark: SparkSession, folder: str, staging: Staging | None = None) -> DataFrame:
    """Statistics of every column of the raw sensor table; NaN counts as missing.

    Stages the other profiles beside them as ``profile_sensor_*``: value
    counts, histogram, common and extreme values, the joint histogram of the
    coordinates, correlations, and patterns and distances of missing values.
    """
    staging = staging or Staging(spark)
    raw = tables.sensor_locations(spark, folder).select(*SENSOR_COLUMNS)
    sensors = raw.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("latitude", "longitude")})
    side_tables = {
        "values": profile.category_counts(sensors, SENSOR_TEXTS),
        "histogram": profile.histogram(sensors, SENSOR_NUMBERS, value_type="double"),
        "common_values": profile.common_values(sensors, SENSOR_NUMBERS, value_type="double"),
        "extreme_values": profile.extreme_values(sensors, SENSOR_NUMBERS, value_type="double"),
        "interactions": profile.interaction(sensors, "latitude", "longitude", value_type="double"),
        "correlation": profile.correlation(sensors, SENSOR_NUMBERS),
        "missing_patterns": profile.missing_patterns(sensors),
        "missing_distance": profile.missing_distance(sensors),
    }
    for name, table in side_tables.items():
        staging.write(table, f"profile_sensor_{name}", "replace")
    return profile.column_summary(sensors, SENSOR_NUMBERS, SENSOR_TEXTS)


PROFILE_SENSOR_LOCATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct,
  100 * count(DISTINCT {c}) / nullif(count({c}), 0) AS distinct_pct,
  count(*) - count({c}) AS n_missing, 100 * (count(*) - count({c})) / count(*) AS missing_pct, """
    + (
        f"min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, avg({c}) AS mean_value, count(CASE WHEN {c} < 0 THEN 1 END) AS n_negative"
        if c in SENSOR_NUMBERS
        else "NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean_value, NULL::BIGINT AS n_negative"
    )
    + " FROM sensor_locations"
    for c in SENSOR_COLUMNS
)
