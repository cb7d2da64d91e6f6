"""Declared schemas of the raw inputs and the staged tables.

Inputs are read with these types; columns a source adds beyond them pass
through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOURLY_COUNTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("mdate", T.IntegerType()),
        T.StructField("day", T.StringType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("hourly_counts", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

# The counts feed carries every fact column except the publication time.
FEED_COUNTS = T.StructType([f for f in HOURLY_COUNTS.fields if f.name != "published_at"])

SENSOR_LOCATIONS = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("sensor_description", T.StringType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("installation_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("direction_1", T.StringType()),
        T.StructField("direction_2", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("location", T.StringType()),
    ]
)

RESTRICTION_PERIODS = T.StructType(
    [
        T.StructField("period_id", T.LongType()),
        T.StructField("start_key", T.StringType()),
        T.StructField("end_key", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

FEED_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

STAGED_FACT_EXTRA = [
    T.StructField("date_key", T.StringType()),
    T.StructField("day_type", T.StringType()),
]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns to their declared types; keep other columns.

    Missing declared columns are an error: a job should fail loudly on a
    source that lost a column rather than produce silent nulls.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    declared = {f.name: f.dataType for f in schema.fields}
    current = dict(df.dtypes)
    cols = []
    for name in df.columns:
        want = declared.get(name)
        if want is not None and current[name] != want.simpleString():
            cols.append(F.col(name).cast(want).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
