"""Streaming jobs end where the batch jobs do."""

import os
from footfall.jobs import feeds, quality, series, streams
from footfall.operators import prepare
from footfall.plans.refresh import FACT_TABLE
from footfall.sources import tables


def _rows(df, cols=None):
    if cols:
        df = df.select(*cols)
    return sorted(map(tuple, df.collect()), key=repr)


def test_ingest_equals_distinct_readings(spark, sf001):
    got = streams.stream_ingest_counts(spark, sf001)
    want = prepare.enrich_counts(quality.dedupe_hourly_counts(spark, sf001))
    assert _rows(got) == _rows(want, got.columns)


def test_daily_totals_equal_batch(spark, sf001):
    got = streams.stream_daily_totals(spark, sf001)
    want = series.daily_counts_per_sensor(spark, sf001)
    assert _rows(got) == _rows(want, got.columns)


def test_page_merge_equals_batch_merge(spark, sf001):
    got = streams.stream_merge_feed_pages(spark, sf001)
    want = feeds.merge_count_delta(spark, sf001)
    assert _rows(got) == _rows(want, got.columns)
