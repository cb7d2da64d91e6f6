"""Hand-made readings covering period boundaries, overlap, ties, nulls and a zero base."""

import pytest
from pyspark.sql import functions as F

from footfall import schemas
from footfall.operators import gaps, prepare, summaries

# Invented readings: (sensor_id, date_time, day, month, time, hourly_counts).
ROWS = [
    (1, "2020-03-30T08:00:00.000", "Monday", "March", 8, 100),
    (1, "2020-03-31T08:00:00.000", "Tuesday", "March", 8, 10),
    (1, "2020-06-01T08:00:00.000", "Monday", "June", 8, 60),
    (1, "2021-07-20T08:00:00.000", "Tuesday", "July", 8, 40),
    (1, "2021-10-21T08:00:00.000", "Thursday", "October", 8, 10),
    (1, "2021-10-22T08:00:00.000", "Friday", "October", 8, 50),
    (2, "2020-03-30T08:00:00.000", "Monday", "March", 8, 80),
    (2, "2020-04-04T12:00:00.000", "Saturday", "April", 12, 0),
    (2, "2021-10-24T12:00:00.000", "Sunday", "October", 12, 30),
    (3, "2020-04-04T12:00:00.000", "Saturday", "April", 12, 40),
    (3, "2020-06-01T08:00:00.000", "Monday", "June", 8, 20),
    (3, "2020-06-01T09:00:00.000", "Monday", "June", 9, None),
    (3, "2021-10-24T12:00:00.000", "Sunday", "October", 12, 30),
    (9, "2020-03-30T08:00:00.000", "Monday", "March", 8, 999),
]


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        (i + 1, dt, int(dt[:4]), month, int(dt[8:10]), day, time, sid, f"place {sid}", cnt, None)
        for i, (sid, dt, day, month, time, cnt) in enumerate(ROWS)
    ]
    df = spark.createDataFrame(rows, schemas.HOURLY_COUNTS)
    return prepare.enrich_counts(df)


@pytest.fixture(scope="module")
def dim(spark):
    # Invented sensor rows; location has a five-character junk prefix.
    rows = [
        (s, f"place {s}", f"S{s}", "2019-01-01T00:00:00.000", "A", None, "East", "West", -27.4, 153.0, "\n,  \n(-27.4, 153.0)")
        for s in (1, 2, 3, 4)
    ]
    return prepare.sensor_dimension(spark.createDataFrame(rows, schemas.SENSOR_LOCATIONS))


def test_rank_by_day_ties_and_unknown_sensor(fact, dim):
    monday = summaries.rank_by_period(fact, dim, "day").where(F.col("day") == "Monday").collect()
    got = sorted((r.sensor_id, r.avg_hourly_counts, r["rank"]) for r in monday)
    assert got == [(1, 80.0, 1), (2, 80.0, 1), (3, 20.0, 2)]


def test_decline_counts_overlap_once(fact, dim):
    got = {r.sensor_id: r for r in summaries.decline_during(fact, dim).collect()}
    assert set(got) == {1, 2}
    assert (got[1].precovid_avg_hourly_counts, got[1].lockdown_avg_hourly_counts) == (100.0, 20.0)
    assert (got[1].declined_avg_hourly_counts, got[1].percent_decline) == (80.0, 80.0)
    assert (got[2].declined_avg_hourly_counts, got[2].percent_decline) == (80.0, 100.0)


def test_growth_zero_base_and_negative(fact, dim):
    got = {r.sensor_id: r for r in summaries.growth_after(fact, dim).collect()}
    assert (got[1].growth_avg_hourly_counts, got[1].percent_growth) == (30.0, 150.0)
    assert (got[2].growth_avg_hourly_counts, got[2].percent_growth) == (30.0, None)
    assert (got[3].growth_avg_hourly_counts, got[3].percent_growth) == (-10.0, -25.0)


def test_growth_sorted_by_difference(fact, dim):
    rows = summaries.growth_after(fact, dim).collect()
    assert [r.sensor_id for r in rows] == [1, 2, 3]


def test_profile_keeps_all_null_group(fact, dim):
    rows = summaries.hourly_profile(fact, dim, "day").where(
        (F.col("sensor_id") == 3) & (F.col("day") == "Monday") & (F.col("time") == 9)
    ).collect()
    assert len(rows) == 1 and rows[0].avg_hourly_counts is None


def test_day_type_profile_is_not_a_mean_of_means(fact, dim):
    rows = summaries.hourly_profile(fact, dim, "day_type").where(
        (F.col("sensor_id") == 1) & (F.col("day_type") == "Weekday") & (F.col("time") == 8)
    ).collect()
    assert rows[0].avg_hourly_counts == 45.0


def test_repeating_a_period_changes_nothing(fact, dim):
    from footfall.functions.periods import RESTRICTION_PERIODS

    twice = tuple(RESTRICTION_PERIODS) + tuple(RESTRICTION_PERIODS)
    a = summaries.decline_during(fact, dim, RESTRICTION_PERIODS).collect()
    b = summaries.decline_during(fact, dim, twice).collect()
    assert a == b


# Published summary values: the two means of a sensor, their difference and the percent.
PUBLISHED = [
    ("first", 41, 1864.0226925884149, 405.57519209659716, 1458.4475004918177, 78.24193912932421),
    ("first", 57, 838.9057971014493, 83.28723870779126, 755.618558393658, 90.07191999440678),
    ("first", 8, 151.8104234666213, 111.79659632402995, 40.01382714259135, 26.357760046291702),
    ("second", 41, 1386.5409113796577, 405.57519209659716, 980.9657192830605, 241.87024709573967),
    ("second", 73, 88.625, 24.0, 64.625, 269.27083333333337),
    ("second", 76, 55.996284501061574, 58.126345609065154, -2.1300611080035807, -3.6645364260976088),
]


@pytest.mark.parametrize("base,sensor,first,second,diff,pct", PUBLISHED)
def test_published_arithmetic_is_exact(spark, base, sensor, first, second, diff, pct):
    a = spark.createDataFrame([(sensor, first)], "sensor_id long, avg_hourly_counts double")
    b = spark.createDataFrame([(sensor, second)], "sensor_id long, avg_hourly_counts double")
    row = summaries.compare_tables(a, "a", b, "b", "d", "p", base).first()
    assert row.d == diff
    assert row.p == pct


def test_clean_location_is_positional(spark):
    # Invented locations with junk prefixes, a short value and a null.
    df = spark.createDataFrame(
        [(1, "\n,  \n(-27.45, 153.01)"), (2, "abc"), (3, None), (4, "\r\n, ,(1, 2)")], "sensor_id long, location string"
    )
    once = prepare.clean_location(df)
    got = {r.sensor_id: r.location for r in once.collect()}
    assert got == {1: "(-27.45, 153.01)", 2: "", 3: None, 4: "(1, 2)"}
    twice = {r.sensor_id: r.location for r in prepare.clean_location(once).collect()}
    assert twice[1] == "45, 153.01)"


def test_date_key_and_day_type(spark):
    df = spark.createDataFrame(
        [
            (1, "2021-07-20T08:00:00.000", "Saturday"),
            (2, "07/20/2021 08:00:00 AM", "saturday"),
            (3, "2021-02-30T08:00:00.000", None),
            (4, "2021-7-2T08:00:00.000", "Sunday "),
        ],
        "id long, date_time string, day string",
    )
    got = {r.id: (r.date_key, r.day_type) for r in prepare.enrich_counts(df).collect()}
    assert got == {1: ("20210720", "Weekend"), 2: (None, "Weekday"), 3: (None, None), 4: (None, "Weekend")}


def test_average_where_takes_sql_text_or_columns(fact, dim):
    a = summaries.average_where(fact, dim, "date_key >= '20210101'").collect()
    b = summaries.average_where(fact, dim, F.col("date_key") >= "20210101").collect()
    assert a == b
    assert [(r.sensor_id, r.avg_hourly_counts) for r in a] == [(1, 100 / 3), (2, 30.0), (3, 30.0)]


def test_interpolation_sorts_each_series_once(spark, capsys):
    """Invented counts with gaps of three and four hours; only the first is filled."""
    counts = [4, None, None, None, 8, -1, 10, None, None, None, None, 5, None]
    series = spark.createDataFrame([(1, h, c) for h, c in enumerate(counts)], "sensor_id long, h int, hourly_counts long")
    series = series.select("sensor_id", F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, h)").alias("hour"), "hourly_counts")
    found = gaps.interpolate(series, 3)
    assert [r["value"] for r in found.orderBy("hour").collect()] == [4, 5, 6, 7, 8, 9, 10, None, None, None, None, 5, None]
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("- Sort [") == 1
