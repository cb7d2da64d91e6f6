"""Staging area: named Parquet tables under one root folder.

Three write modes mirror the usual table-staging choices:

* ``fail``    -- create the table; raise and leave it untouched if it exists.
* ``replace`` -- the table holds these rows only from now on.
* ``append``  -- add rows, creating the table when absent.

Every write goes to a new folder below the table's name and counts from the
moment that it is complete.  Nothing is deleted or rewritten, so jobs may
stage and read the same tables side by side, and a DataFrame that reads a table
keeps seeing the rows it was made for.  Each staged table is also registered as
a temporary view so SQL can query it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from footfall.session import staging_root

MODES = ("fail", "replace", "append")


class Staging:
    """Named tables below ``root`` (default: the session's staging root)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or staging_root(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _folders(self, name: str) -> list[str]:
        """Complete folders of the table: its last replacement and what was appended since."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/*/_SUCCESS")
        files = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = sorted(f.getPath().getParent().toString() for f in files.globStatus(pattern) or [])
        last = max([i for i, folder in enumerate(found) if folder.endswith("-new")], default=0)
        return found[last:]

    def write(
        self,
        df: DataFrame,
        name: str,
        if_exists: str = "fail",
        partition_by: Iterable[str] | None = None,
        sort_within: Iterable[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as table ``name`` and return the table read back.

        ``sort_within`` sorts each task's rows before writing (no shuffle),
        so Parquet row-group statistics on those columns let later range
        filters skip data.
        """
        if if_exists not in MODES:
            raise ValueError(f"if_exists must be one of {sorted(MODES)}")
        if if_exists == "fail" and self._folders(name):
            raise AnalysisException(f"Table {name} already exists in {self.root}")
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        kind = "more" if if_exists == "append" else "new"
        folder = f"{self.path(name)}/{time.time_ns():020d}-{uuid.uuid4().hex}-{kind}"
        writer.parquet(folder)
        if if_exists == "append":
            return self.register(name)
        written = self.spark.read.parquet(folder)
        written.createOrReplaceTempView(name)
        return written

    def table(self, name: str) -> DataFrame:
        folders = self._folders(name)
        if not folders:
            raise AnalysisException(f"There is no table {name} in {self.root}")
        return self.spark.read.parquet(*folders)

    def register(self, name: str) -> DataFrame:
        """Expose the staged table ``name`` as a temporary view of that name."""
        df = self.table(name)
        df.createOrReplaceTempView(name)
        return df

    def row_count(self, name: str) -> int:
        return self.table(name).count()

    def sql(self, query: str, tables: Iterable[str] = (), args: dict | None = None) -> DataFrame:
        """Run caller-supplied Spark SQL over the named staged tables.

        ``args`` binds named parameter markers (``:name``) so values never
        have to be pasted into the text.
        """
        for name in tables:
            self.register(name)
        return self.spark.sql(query, args=args or None)
