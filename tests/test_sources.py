"""CSV files and the paged feed source."""

import csv
import io
import os

import pytest

from footfall.sources import csv_files
from footfall.sources import paged_api

SCHEMA = "id bigint, name string, count bigint"
# Invented rows with commas, quotes and line breaks inside names.
ROWS = [(i, ["a, b", 'say "x"', "two\nlines", "plain"][i % 4], None if i % 5 == 0 else i * 10) for i in range(1, 24)]


def _csv_text(rows):
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n")
    w.writerow(["id", "name", "count"])
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    return out.getvalue()


def serve_file(url, limit, offset, timeout):
    """Serves pages of a local CSV file, as a feed would (test fetcher)."""
    with open(url, newline="") as f:
        recs = list(csv.reader(f))
    header, body = recs[0], recs[1:]
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n")
    w.writerow(header)
    for r in body[offset : offset + limit]:
        w.writerow(r)
    return out.getvalue()


def test_read_csv_multiline_records(spark, tmp_path):
    p = tmp_path / "t.csv"
    p.write_text(_csv_text(ROWS))
    got = csv_files.read_csv(spark, str(p), SCHEMA).collect()
    assert sorted(map(tuple, got)) == sorted(ROWS)


def test_union_batches_aligns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id long, name string")
    b = spark.createDataFrame([("y", 2, 5)], "name string, id long, extra long")
    got = csv_files.union_batches([a, b]).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "x", None), (2, "y", 5)]


@pytest.mark.parametrize("page_size", [5, 7, 23, 50])
@pytest.mark.parametrize("partitions", [1, 4])
def test_paged_source_reads_every_row_once(spark, tmp_path, page_size, partitions):
    p = tmp_path / "feed.csv"
    p.write_text(_csv_text(ROWS))
    paged_api.register(spark)
    df = (
        spark.read.format("paged_csv")
        .option("url", str(p))
        .option("page_size", page_size)
        .option("partitions", partitions)
        .option("fetcher", "tests.test_sources:serve_file")
        .schema(SCHEMA)
        .load()
    )
    assert sorted(map(tuple, df.collect())) == sorted(ROWS)
