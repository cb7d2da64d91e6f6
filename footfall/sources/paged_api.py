"""Paged CSV feeds read over HTTP, as a Spark data source.

The feed serves a table as pages of ``page_size`` records at
``<url>?$limit=<page_size>&$offset=<offset>``; a page with fewer records
than asked for is the last one.  The row count is not known in advance,
so with P partitions, partition i reads pages i, i + P, i + 2P, ... until
its own first short page.  No count is needed and at most P - 1 requests
are wasted.  Offsets are only meaningful while the feed keeps a stable
order, so pass a sort key in ``order`` when the feed supports one.

Usage::

    register(spark)
    df = (spark.read.format("paged_csv")
          .option("url", "https://example.org/resource/counts.csv")
          .option("page_size", 50000).option("partitions", 16)
          .schema("id bigint, date_time string, hourly_counts bigint")
          .load())

The fetch function is replaceable (``fetcher`` = ``"module:function"``
taking url, limit, offset, timeout and returning CSV text), which is how
recorded pages are served in tests.
"""

from __future__ import annotations

import csv
import importlib
import io
import time
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType


def http_fetch(url: str, limit: int, offset: int, timeout: float, order: str | None = None) -> str:
    """GET one page of the feed as CSV text."""
    query = {"$limit": limit, "$offset": offset}
    if order:
        query["$order"] = order
    sep = "&" if "?" in url else "?"
    with urllib.request.urlopen(f"{url}{sep}{urllib.parse.urlencode(query)}", timeout=timeout) as resp:
        return resp.read().decode("utf-8")


def _resolve(spec: str | None):
    if not spec:
        return http_fetch
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def _converter(data_type):
    if isinstance(data_type, (LongType, IntegerType)):
        return int
    if isinstance(data_type, DoubleType):
        return float
    return str


class PagedCsvReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", 50000))
        self.partitions_n = int(options.get("partitions", 1))
        self.timeout = float(options.get("timeout", 60))
        self.retries = int(options.get("retries", 3))
        self.order = options.get("order")
        self.fetcher = options.get("fetcher")
        self.schema = schema

    def partitions(self):
        return [InputPartition(i) for i in range(self.partitions_n)]

    def _fetch(self, fetch, offset: int) -> str:
        for attempt in range(self.retries + 1):
            try:
                if fetch is http_fetch:
                    return fetch(self.url, self.page_size, offset, self.timeout, self.order)
                return fetch(self.url, self.page_size, offset, self.timeout)
            except OSError:
                if attempt == self.retries:
                    raise
                time.sleep(2**attempt)
        raise RuntimeError("unreachable")

    def read(self, partition) -> Iterator[tuple]:
        fetch = _resolve(self.fetcher)
        names = [f.name for f in self.schema.fields]
        convert = [_converter(f.dataType) for f in self.schema.fields]
        page = partition.value
        while True:
            text = self._fetch(fetch, page * self.page_size)
            records = list(csv.reader(io.StringIO(text, newline="")))
            header, body = (records[0], records[1:]) if records else ([], [])
            pos = {h: i for i, h in enumerate(header)}
            for rec in body:
                out = []
                for name, conv in zip(names, convert):
                    i = pos.get(name)
                    v = rec[i] if i is not None and i < len(rec) else ""
                    out.append(None if v == "" else conv(v))
                yield tuple(out)
            if len(body) < self.page_size:
                return
            page += self.partitions_n


class PagedCsvSource(DataSource):
    """``paged_csv``: a CSV feed served in pages, read by parallel partitions."""

    @classmethod
    def name(cls) -> str:
        return "paged_csv"

    def schema(self):
        return self.options["schema"]

    def reader(self, schema: StructType) -> DataSourceReader:
        return PagedCsvReader(self.options, schema)


def register(spark) -> None:
    """Register ``paged_csv`` with the session.

    The source's code travels with the plan, so executors need not have
    this package installed; a custom ``fetcher`` must still be importable
    there.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedCsvSource)
