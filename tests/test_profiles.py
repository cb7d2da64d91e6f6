"""Profiles of small invented tables, and the monthly profile of the readings."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.jobs import profiles
from footfall.operators import models, profile, profile_months, summaries
from footfall.plans.staging import Staging
from footfall.sources import tables
from tests.oracle import duck


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_correlation_of_constant_missing_and_single_values(spark):
    df = spark.createDataFrame([(1.0, 3, None, 5), (2.0, 3, None, None), (4.0, 3, None, None)], "a double, b int, c int, d int")
    got = {(r.column_a, r.column_b): (r.n_pairs, r.correlation) for r in profile.correlation(df, ["a", "b", "c", "d"]).collect()}
    assert got == {("a", "b"): (3, None), ("a", "c"): (0, None), ("a", "d"): (1, None), ("b", "c"): (0, None), ("b", "d"): (1, None), ("c", "d"): (0, None)}


def test_co_moments_of_parts_merge(spark, sf001):
    counts = tables.hourly_counts(spark, sf001)
    halves = [profile.co_moments(counts.where(F.col("year") >= y if later else F.col("year") < y)) for y, later in ((2020, False), (2020, True))]
    merged = {r[:2]: r[2:] for r in map(tuple, profile.correlation_of(profile.merge_co_moments(halves[0].unionByName(halves[1]))).collect())}
    for a, b, n, r in map(tuple, profile.correlation(counts).collect()):
        assert merged[a, b][0] == n and merged[a, b][1] == pytest.approx(r, rel=1e-9)


def test_common_values_equal_full_counts(spark):
    """One value dominates a column, one column has only unique values, one only ties, one no value."""
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 12).otherwise(F.col("id")).alias("skewed"),
        "id",
        (F.col("id") % 50).alias("tied"),
        F.lit(None).cast("long").alias("none"),
    )
    cols = df.columns
    want = []
    for c in cols:
        top = df.where(F.col(c).isNotNull()).groupBy(c).count().orderBy(F.desc("count"), c).limit(10).collect()
        want += [(c, i, r[0], r[1], r[1] / 300) for i, r in enumerate(top, 1)]
    assert _rows(profile.common_values(df, cols)) == sorted(want, key=repr)


def test_overview_without_a_key_finds_copies(spark):
    rows = [(1, None, "a"), (1, None, "a"), (1, "a", None), (None, None, None), (None, None, None), (None, None, None), (2, "b", "c")]
    got = profile.overview(spark.createDataFrame(rows, "x int, y string, z string"), "t").first()
    assert tuple(got) == ("t", 7, 3, 12, 3)
    assert tuple(profile.overview(spark.createDataFrame([], "x int"), "t").first()) == ("t", 0, 1, 0, 0)


def test_approximate_summary(spark, sf001):
    counts = tables.hourly_counts(spark, sf001)
    exact = {r.column_name: r for r in profile.numeric_summary(counts).collect()}
    for r in profile.numeric_summary(counts, approx=True).collect():
        assert r.n_distinct == pytest.approx(exact[r.column_name].n_distinct, rel=0.05)
        assert r[2:5] == exact[r.column_name][2:5] and r[6:] == exact[r.column_name][6:]


def test_profile_by_month(spark, sf001, tmp_path):
    counts = tables.hourly_counts(spark, sf001)
    got = {(r.month_key, r.column_name): r for r in profiles.profile_by_month(spark, sf001).collect()}
    for c in counts.columns:
        number = f"min({c})::BIGINT, max({c})::BIGINT" if c in profile.NUMERIC_COLUMNS else "NULL::BIGINT, NULL::BIGINT"
        sql = f"""WITH m AS (SELECT strftime(published_at, '%Y%m') AS month_key, * FROM hourly_counts)
SELECT month_key, count(*) AS n, count(*) - count({c}) AS missing, {number}, count(DISTINCT {c}) AS here,
       (SELECT count(DISTINCT {c}) FROM m b WHERE b.month_key <= m.month_key) AS so_far FROM m GROUP BY month_key"""
        for month, n, missing, low, high, here, so_far in duck(sql, sf001).astype(object).itertuples(index=False, name=None):
            r = got.pop((month, c))
            assert (r.n_rows, r.n_missing) == (n, missing)
            assert r.min_value == (None if pd.isna(low) else low) and r.max_value == (None if pd.isna(high) else high)
            assert r.distinct_in_month == pytest.approx(here, rel=0.05) and r.distinct_so_far == pytest.approx(so_far, rel=0.05)
    assert not got
    # Month by month into one staged table, the second year in a later run.
    staging, month = Staging(spark, str(tmp_path)), F.date_format("published_at", "yyyyMM")
    for last in ("201901", "209901"):
        stored = profile_months.add_months(staging, "p", counts.where(month <= last), month, profile.NUMERIC_COLUMNS)
    assert _rows(profile_months.running_profile(stored)) == _rows(profiles.profile_by_month(spark, sf001))


def test_averaged_tables_without_sensors_compare(spark):
    a = spark.createDataFrame([("x", None, 4.0), ("y", 1, 5.0)], "place string, hour int, avg_hourly_counts double")
    b = spark.createDataFrame([("x", None, 2.0), ("z", 1, 5.0)], "place string, hour int, avg_hourly_counts double")
    assert _rows(summaries.compare_tables(a, "now", b, "then", "more", "percent", "second")) == [("x", None, 4.0, 2.0, 2.0, 100.0)]


def test_sensors_without_pedestrians_have_a_cluster(spark):
    rows = [(1, F.lit(0)), (2, F.lit(9))]
    hourly = spark.range(200).select(F.expr("timestamp_ntz'2022-01-03 00:00:00' + make_interval(0, 0, 0, 0, int(id))").alias("hour"))
    both = [hourly.select(F.lit(i).cast("long").alias("sensor_id"), "hour", n.cast("long").alias("hourly_counts")) for i, n in rows]
    found = models.cluster_profiles(models.weekly_profiles(both[0].unionByName(both[1])), k=2)
    assert {r.sensor_id for r in found.collect()} == {1, 2}
