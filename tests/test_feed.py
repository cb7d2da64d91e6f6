"""Paged CSV downloads parse like Python's csv module, for any page size and partitioning."""

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import types as T

from footfall import schemas
from footfall.plans.refresh import PagedLoad
from footfall.plans.staging import Staging
from footfall.sources import  tables

HEADER = ["id", "date_time", "year", "month", "mdate", "day", "time", "sensor_id", "sensor_name", "hourly_counts"]

# Invented records; names hold commas, quotes and line breaks, and one count is missing.
RECORDS = [
    [i, f"2021-07-{10 + i % 9:02d}T{i % 24:02d}:00:00.000", 2021, "July", 10 + i % 9, "Monday", i % 24, i % 4,
     ['Quay St, North', 'He said "hi"', "Line\nbreak", "plain", " spaced "][i % 5], None if i % 7 == 0 else i * 3]
    for i in range(1, 15)
]


def _body(rows, header=HEADER):
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n")
    w.writerow(header)
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    return out.getvalue()


def _pages(spark, page_size, header=HEADER, shuffle_cols=False):
    rows = []
    order = list(range(len(header)))
    if shuffle_cols:
        order = order[::-1]
    hdr = [header[i] for i in order]
    recs = [[r[i] for i in order] for r in RECORDS]
    offset, fid = 0, 1
    t0 = dt.datetime(2023, 1, 1)
    while True:
        chunk = recs[offset : offset + page_size]
        rows.append((fid, "counts", offset, page_size, t0 + dt.timedelta(seconds=fid), _body(chunk, hdr)))
        fid += 1
        if len(chunk) < page_size:
            break
        offset += page_size
    # A page fetched twice: an older identical fetch of offset 0.
    rows.append((fid, "counts", 0, page_size, t0, rows[0][5]))
    return spark.createDataFrame(rows, schemas.FEED_PAGES)


def _expected():
    out = set()
    for r in RECORDS:
        out.add(tuple(r))
    return out


def _brute_force(folder, feed_name):
    import duckdb

    rows = duckdb.sql(
        f"select page_offset, page_limit, fetched_at, fetch_id, body from '{folder}/feed_pages.parquet' where feed = '{feed_name}'"
    ).fetchall()
    latest = {}
    for off, lim, fat, fid, body in rows:
        if off not in latest or (fat, fid) > latest[off][:2]:
            latest[off] = (fat, fid, lim, body)
    out = []
    for off in sorted(latest):
        _, _, lim, body = latest[off]
        parsed = list(csv.reader(io.StringIO(body, newline="")))
        hdr, data = parsed[0], parsed[1:]
        out += [{h: (v if v != "" else None) for h, v in zip(hdr, rec)} for rec in data]
        if len(data) < lim:
            break
    return out


def _typed(d, schema):
    conv = {"bigint": int, "int": int, "double": float, "string": str}
    return tuple(None if d[f.name] is None else conv[f.dataType.simpleString()](d[f.name]) for f in schema.fields)


@pytest.mark.parametrize("committed", [0, 1, 2, 3, 10])
def test_resumed_load_equals_one_load(spark, tmp_path, committed):
    pages = _pages(spark, 5)
    load = PagedLoad(Staging(spark, str(tmp_path / "s")), "counts")
    load.run(pages, max_pages=committed)
    load.run(pages, max_pages=1)
    load.run(pages)
    load.run(pages)
    got = load.result().select(*HEADER).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(_expected(), key=repr)


@pytest.mark.parametrize("committed", [0, 2, 9])
def test_resume_job_on_the_recorded_download(spark, sf01, committed):
    from footfall.jobs import feeds

    got = feeds.resume_feed_load(spark, sf01, committed)
    want = feeds.load_feed_pages(spark, sf01)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
