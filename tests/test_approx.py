"""Approximate jobs stay inside their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from footfall.jobs import analysis, common
from footfall.sources import tables


def _values(spark, folder):
    readings = common.distinct_fact(spark, folder, ["date_time", "sensor_id", "hourly_counts"])
    reg = tables.sensor_locations(spark, folder).select("sensor_id").distinct()
    vals = readings.where(F.col("hourly_counts").isNotNull()).join(reg, "sensor_id", "left_semi")
    out = {}
    for r in vals.groupBy("sensor_id").agg(F.sort_array(F.collect_list("hourly_counts")).alias("v")).collect():
        out[r.sensor_id] = r.v
    return out


def _rank_ok(v, got, p):
    n = len(v)
    tol = math.ceil(0.01 * n)
    exact = math.ceil(p * n)
    ranks = [i + 1 for i, x in enumerate(v) if x == got]
    return any(abs(r - exact) <= tol for r in ranks)


def test_percentiles_within_one_percent_of_rank(spark, sf01):
    vals = _values(spark, sf01)
    rows = analysis.approx_count_percentiles(spark, sf01).collect()
    assert {r.sensor_id for r in rows} == set(vals)
    for r in rows:
        v = vals[r.sensor_id]
        assert r.n == len(v)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, got, p), (r.sensor_id, p, got)


def test_boxplot_outliers_exact_for_returned_quartiles(spark, sf01):
    vals = _values(spark, sf01)
    for r in analysis.approx_outliers_boxplot(spark, sf01).collect():
        v = vals[r.sensor_id]
        assert _rank_ok(v, r.q1, 0.25) and _rank_ok(v, r.q3, 0.75)
        iqr = r.q3 - r.q1
        assert r.n_outliers == sum(1 for x in v if x < r.q1 - 1.5 * iqr or x > r.q3 + 1.5 * iqr)


def test_distinct_sensors_within_five_percent(spark, sf01):
    fact = common.fact(spark, sf01).where(F.col("date_key").isNotNull() & F.col("sensor_id").isNotNull())
    exact = {r.date_key: r.n for r in fact.groupBy("date_key").agg(F.countDistinct("sensor_id").alias("n")).collect()}
    got = {r.date_key: r.approx_sensors for r in analysis.approx_distinct_sensors_per_day(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
