"""CSV export that reads back to the same rows.

Fields holding a comma, quote or line break are quoted, quotes inside are
doubled, a null is an empty field and an empty string is ``""``.  Leading
and trailing spaces are kept.  Doubles are written with enough digits to
round-trip exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` (or any header CSV) with a declared schema.

    Records may span lines inside quoted fields.
    """
    # An unquoted empty field reads as null on its own; moving the null
    # marker to a character that never occurs in text keeps a quoted empty
    # field ("") as the empty string instead of turning it into null too.
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("nullValue", "\u0001")
    return reader.schema(schema).csv(path)
