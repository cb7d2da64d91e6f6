"""Validation splits readings into staged valid rows and a quarantine that together cover every id."""

from pyspark.sql import functions as F

from footfall.jobs import quality
from footfall.operators import prepare
from footfall.plans.staging import Staging
from footfall.sources import tables


def test_valid_and_quarantined_readings_cover_every_id_once(spark, odd):
    reasons = quality.validate_hourly_counts(spark, odd)
    staged = Staging(spark)
    valid, rejected = staged.table("pedestrian_per_hour"), staged.table("quarantine")
    ids = quality.dedupe_hourly_counts(spark, odd).select("id")
    assert valid.count() + rejected.count() == ids.count()
    assert valid.select("id").intersect(rejected.select("id")).count() == 0
    assert rejected.select("id").distinct().count() == reasons.select("id").distinct().count()
    assert valid.where(F.col("hourly_counts") < 0).count() == 0
    assert {"date_key", "day_type"} <= set(valid.columns)
    assert rejected.where(F.size("failed") == 0).count() == 0


def test_report_adds_up_to_the_findings(spark, sf001):
    from footfall.jobs import analysis, quality, series

    got = {r.check_name: r.n for r in quality.quality_report(spark, sf001).groupBy("check_name").agg(F.sum("findings").alias("n")).collect()}
    jobs = (quality.validate_hourly_counts, quality.duplicate_readings, series.stuck_sensors, analysis.detect_count_anomalies, quality.sensors_outside_area)
    for job in jobs:
        assert got.get(job.__name__, 0) == job(spark, sf001).count()
    assert got["parse_location_point"] == quality.parse_location_point(spark, sf001).where("not matches").count()


def _plan(df, capsys) -> list[str]:
    capsys.readouterr()
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line or "Aggregate" in line]


def test_copies_are_looked_for_after_readings_are_dealt(spark, sf001, capsys):
    readings = tables.hourly_counts(spark, sf001)
    found = prepare.distinct_readings(readings)
    assert found.count() == readings.select("id").distinct().count()
    steps = _plan(found, capsys)
    assert "Exchange" in steps[-1] and sum("Exchange" in s for s in steps) == 1
