"""Physical plans: no Python in the hot path, filters reach the scan, one fact scan per summary."""

from footfall.jobs import common, summaries
from footfall.operators import summaries as ops


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    return df._jdf.queryExecution().toString()


def test_no_python_udfs_in_summaries(spark, sf001):
    for job in (summaries.rank_locations_by_day, summaries.decline_during_periods, summaries.hourly_profile_by_day_type):
        plan = _formatted(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_decline_scans_the_fact_once_and_pushes_filters(spark, sf001):
    df = ops.decline_during(common.fact(spark, sf001), common.dimension(spark, sf001))
    plan = _formatted(df)
    assert plan.count("hourly_counts.parquet") == 1
    assert "PushedFilters: [IsNotNull(sensor_id)" in plan
    assert "LessThan(date_time,2021-10-22)" in plan


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    df = ops.rank_by_period(common.fact(spark, sf001), common.dimension(spark, sf001), "day")
    plan = _formatted(df)
    assert "ReadSchema: struct<day:string,sensor_id:bigint,hourly_counts:bigint>" in plan


def test_date_filters_on_the_staged_fact_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    staged = summaries.stage_hourly_counts(spark, sf001)
    plan = _formatted(staged.where(F.col("date_key") < "20200331").groupBy("sensor_id").count())
    assert "LessThan(date_key,20200331)" in plan
