"""CSV files with a header, quoted commas and line breaks inside fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, infer: bool = False) -> DataFrame:
    """Read header CSV files; records may span lines inside quoted fields.

    Declare ``schema`` wherever possible: inference needs an extra pass over
    the files and turns timestamp-like text into timestamps.  Without a
    schema and without ``infer`` every column is read as text.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Append batches, matching columns by name; columns missing in a batch are null."""
    if not batches:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
