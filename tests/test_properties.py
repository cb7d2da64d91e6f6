"""Cross-checks between independent ways of computing the same summary."""

from pyspark.sql import functions as F

from footfall.functions import periods as P
from footfall.jobs import common
from footfall.operators import summaries


def test_dense_ranks_have_no_gaps(spark, sf01):
    ranked = summaries.rank_by_period(common.fact(spark, sf01), common.dimension(spark, sf01), "month")
    per_month = ranked.groupBy("month").agg(
        F.max("rank").alias("top"), F.countDistinct("rank").alias("n"), F.min("rank").alias("low")
    )
    assert per_month.where((F.col("top") != F.col("n")) | (F.col("low") != 1)).count() == 0


def test_one_scan_decline_equals_two_averages_and_a_comparison(spark, sf01):
    fact, dim = common.fact(spark, sf01), common.dimension(spark, sf01)
    before = summaries.average_where(fact, dim, P.before("date_key", P.RESTRICTION_PERIODS))
    during = summaries.average_where(fact, dim, P.during("date_key", P.RESTRICTION_PERIODS))
    composed = summaries.compare_tables(
        before,
        "precovid_avg_hourly_counts",
        during,
        "lockdown_avg_hourly_counts",
        "declined_avg_hourly_counts",
        "percent_decline",
        base="first",
    )
    one_scan = summaries.decline_during(fact, dim)
    cols = one_scan.columns
    # Sensors whose counts are all null in one group keep a row in the
    # one-scan form only; compare on sensors with both means present.
    got = {r.sensor_id: tuple(r) for r in one_scan.where(F.col("precovid_avg_hourly_counts").isNotNull() & F.col("lockdown_avg_hourly_counts").isNotNull()).collect()}
    want = {r.sensor_id: tuple(r) for r in composed.select(*cols).collect()}
    assert got == want and len(got) > 0


def test_single_pass_profiles_equal_separate_ones(spark, sf001):
    from footfall.operators import profile
    from footfall.sources import tables

    counts = tables.hourly_counts(spark, sf001)
    over, miss = profile.overview_with_missing(counts, "hourly_counts", unique_key=["id"])
    assert sorted(map(tuple, over.collect())) == sorted(map(tuple, profile.overview(counts, "hourly_counts", ["id"]).collect()))
    assert sorted(map(tuple, miss.collect())) == sorted(map(tuple, profile.missing_counts(counts, "hourly_counts").collect()))
