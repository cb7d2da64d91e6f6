"""Staging modes, CSV round trips and caller SQL over staged tables."""

import pytest
from pyspark.errors import AnalysisException

from footfall.jobs import feeds
from footfall.plans import export
from footfall.plans.staging import Staging
from footfall.sources import tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_fail_mode_creates_then_refuses(spark, sf001, tmp_path):
    staging = Staging(spark, str(tmp_path / "s"))
    first = feeds.stage_fail(spark, sf001, staging=staging)
    raw = tables.sensor_locations(spark, sf001)
    assert _rows(first) == _rows(raw)
    other = spark.createDataFrame([(1, "x")], "a long, b string")
    with pytest.raises(AnalysisException):
        staging.write(other, "sensor_raw", "fail")
    assert _rows(staging.table("sensor_raw")) == _rows(raw)
    assert staging.table("sensor_raw").schema == raw.schema


def test_replace_mode_drops_old_rows_and_columns(spark, sf001, tmp_path):
    staging = Staging(spark, str(tmp_path / "s"))
    staging.write(spark.createDataFrame([(1, "x")], "a long, b string"), "sensor_raw", "fail")
    out = feeds.stage_replace(spark, sf001, staging=staging)
    again = feeds.stage_replace(spark, sf001, staging=staging)
    raw = tables.sensor_locations(spark, sf001)
    assert out.columns == raw.columns
    assert _rows(again) == _rows(raw)


def test_append_mode_keeps_every_row(spark, sf001, tmp_path):
    staging = Staging(spark, str(tmp_path / "s"))
    out = feeds.stage_append(spark, sf001, staging=staging)
    raw = _rows(tables.sensor_locations(spark, sf001))
    assert _rows(out) == sorted(raw + raw, key=repr)


def test_replace_of_a_table_read_by_the_plan(spark, tmp_path):
    staging = Staging(spark, str(tmp_path / "s"))
    staging.write(spark.range(5), "t", "replace")
    staging.write(staging.table("t").selectExpr("id * 2 AS id"), "t", "replace")
    assert sorted(r.id for r in staging.table("t").collect()) == [0, 2, 4, 6, 8]


def test_csv_round_trip_keeps_text_and_doubles(spark, tmp_path):
    # Invented rows with commas, quotes, line breaks, spaces, empty text and awkward doubles.
    df = spark.createDataFrame(
        [(1, 'a, "b"\nc', 0.1 + 0.2), (2, "  padded  ", 1 / 3), (3, None, None), (4, "", -2.5e-300)],
        "k long, s string, x double",
    )
    path = str(tmp_path / "csv")
    export.write_csv(df, path)
    back = export.read_csv(spark, path, "k long, s string, x double")
    assert _rows(back) == _rows(df)


def test_export_summary_round_trip(spark, sf001):
    from footfall.jobs import common
    from footfall.operators import summaries

    direct = summaries.decline_during(common.fact(spark, sf001), common.dimension(spark, sf001))
    assert _rows(feeds.export_summary_csv(spark, sf001)) == _rows(direct)


def test_caller_sql_with_parameters(spark, sf001):
    out = feeds.staged_sql_query(
        spark, sf001, "SELECT count(*) AS n FROM pedestrian_per_hour WHERE day_type = :t", {"t": "Weekday"}
    )
    from footfall.jobs import common
    from pyspark.sql import functions as F

    assert out.first().n == common.fact(spark, sf001).where(F.col("day_type") == "Weekday").count()


def test_full_refresh_twice_gives_identical_tables(spark, sf001, tmp_path):
    from footfall.plans import refresh

    staging = Staging(spark, str(tmp_path / "s"))
    counts, sensors = tables.hourly_counts(spark, sf001), tables.sensor_locations(spark, sf001)
    first = _rows(refresh.full_refresh(spark, counts, sensors, staging))
    snap = {t: _rows(staging.table(t)) for t in refresh.SUMMARY_TABLES}
    second = _rows(refresh.full_refresh(spark, counts, sensors, staging))
    assert first == second and len(first) == 8
    assert all(_rows(staging.table(t)) == snap[t] for t in refresh.SUMMARY_TABLES)


def test_incremental_refresh_twice_gives_identical_tables(spark, sf001, tmp_path):
    from footfall.jobs import common
    from footfall.plans import refresh

    staging = Staging(spark, str(tmp_path / "s"))
    args = (tables.hourly_counts(spark, sf001), common.dimension(spark, sf001), tables.feed_pages(spark, sf001))
    first = _rows(refresh.incremental_refresh(spark, *args, staging=staging))
    snap = {t: _rows(staging.table(t)) for t in (refresh.FACT_TABLE, refresh.SENSOR_TABLE) + refresh.SUMMARY_TABLES}
    second = _rows(refresh.incremental_refresh(spark, *args, staging=staging))
    assert first == second and len(first) == 8
    assert all(_rows(staging.table(t)) == rows for t, rows in snap.items())


def test_incremental_refresh_over_the_staged_tables(spark, sf001, tmp_path):
    from footfall.jobs import common
    from footfall.plans import refresh

    a = Staging(spark, str(tmp_path / "a"))
    b = Staging(spark, str(tmp_path / "b"))
    pages = tables.feed_pages(spark, sf001)
    refresh.incremental_refresh(spark, tables.hourly_counts(spark, sf001), common.dimension(spark, sf001), pages, staging=a)
    refresh.full_refresh(spark, tables.hourly_counts(spark, sf001), tables.sensor_locations(spark, sf001), staging=b)
    raw_cols = [c for c in tables.hourly_counts(spark, sf001).columns]
    # Apply the same download on top of what b staged: the plan reads the tables it replaces.
    refresh.incremental_refresh(spark, b.table(refresh.FACT_TABLE).select(*raw_cols), b.table(refresh.SENSOR_TABLE), pages, staging=b)
    for t in (refresh.FACT_TABLE, refresh.SENSOR_TABLE) + refresh.SUMMARY_TABLES:
        assert _rows(b.table(t)) == _rows(a.table(t)), t


def test_jobs_side_by_side_keep_their_rows(spark, sf001):
    """Two refreshes and a ranking write the same tables at once."""
    from concurrent.futures import ThreadPoolExecutor

    from footfall.jobs import summaries

    jobs = [feeds.full_refresh, feeds.incremental_refresh, summaries.rank_locations_by_day]
    alone = [_rows(job(spark, sf001)) for job in jobs]
    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(lambda job: _rows(job(spark, sf001)), jobs)) == alone
