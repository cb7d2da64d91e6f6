"""Changes between complete downloads equal a plain comparison of the parsed pages."""

import csv
import io
import re
from collections import defaultdict

import pytest

from footfall import schemas
from footfall.jobs import feeds
from footfall.sources import tables

NUMBERS = {"bigint": int, "int": int, "double": float}


def _downloads(spark, folder, feed, schema):
    """Records of each download in feed order, by Python's csv module."""
    pages = defaultdict(dict)
    for r in sorted(tables.feed_downloads(spark, folder).where(f"feed = '{feed}'").collect(), key=lambda r: (r["fetched_at"], r["fetch_id"])):
        pages[r["source_id"], r["download_no"]][r["page_offset"]] = r
    kinds = {f.name: NUMBERS.get(f.dataType.simpleString(), str) for f in schema.fields}
    out = defaultdict(dict)
    for (source, number), found in sorted(pages.items()):
        rows = out[source][number] = []
        for _, page in sorted(found.items()):
            header, *lines = csv.reader(io.StringIO(page["body"], newline=""))
            records = [dict(zip(header, line, strict=True)) for line in lines]
            rows += [tuple(kinds[c](r[c]) if r[c] != "" else None for c in kinds) for r in records]
            if len(records) < page["page_limit"]:
                break
    return out


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_changes_and_audit(spark, folder):
    log, audit = set(), set()
    place = schemas.FEED_COUNTS.fieldNames().index("hourly_counts")
    key = schemas.FEED_COUNTS.fieldNames().index("id")
    for source, found in _downloads(spark, folder, "counts", schemas.FEED_COUNTS).items():
        numbers = sorted(found)
        for before, now in zip(numbers, numbers[1:], strict=False):
            old, new = ({r[key]: r for r in found[n]} for n in (before, now))
            loaded = old | {r[key]: r for r in found[now][len(found[before]) :]}
            for i in old.keys() | new.keys():
                if old.get(i) != new.get(i):
                    change = "added" if i not in old else "removed" if i not in new else "changed"
                    log.add((source, now, i, change, old[i][place] if i in old else None, new[i][place] if i in new else None))
            stale = sum(loaded[i] != new[i] for i in loaded.keys() & new.keys())
            audit.add((source, now, len(new), len(new.keys() - loaded.keys()), stale, len(loaded.keys() - new.keys())))
    got = [tuple(r) for r in feeds.feed_change_log(spark, folder).collect()]
    assert len(got) == len(log) and set(got) == log
    assert {tuple(r) for r in feeds.audit_offset_load(spark, folder).collect()} == audit


def test_sensor_versions(spark, folder):
    expected = set()
    for source, found in _downloads(spark, folder, "sensors", schemas.SENSOR_LOCATIONS).items():
        numbers, open_ = sorted(found), {}
        for n in numbers:
            now = {r[0]: (*r[1:-1], None if r[-1] is None else r[-1][5:]) for r in found[n]}
            for sensor in list(open_):
                if now.get(sensor) != open_[sensor][2]:
                    first, last, row = open_.pop(sensor)
                    expected.add((source, sensor, first, last, False, *row))
            for sensor, row in now.items():
                open_[sensor] = (open_.get(sensor, (n,))[0], n, row)
        expected |= {(source, sensor, first, last, True, *row) for sensor, (first, last, row) in open_.items()}
    got = [tuple(r) for r in feeds.sensor_history(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_refresh_equals_one_from_parsed_rows(spark, sf001):
    counts = {r["table_name"]: r["row_count"] for r in feeds.refresh_from_feed(spark, sf001).collect()}
    newest = [f[max(f)] for f in _downloads(spark, sf001, "counts", schemas.FEED_COUNTS).values()]
    sensors = [{r[0] for r in f[max(f)]} for f in _downloads(spark, sf001, "sensors", schemas.SENSOR_LOCATIONS).values()]
    assert len(counts) == 8
    assert counts["pedestrian_per_hour"] == sum(map(len, newest))
    assert counts["sensor"] == sum(map(len, sensors))
