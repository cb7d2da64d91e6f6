"""A profile that grows month by month from stored partial profiles.

Each month leaves one small row per column: counts, range and a sketch of its
distinct values.  Sketches merge, so the number of distinct values over all
months so far needs no earlier reading again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.plans.staging import Staging

#: Log2 of a sketch's registers; the standard error is 0.8 %.
REGISTERS = 14


def _hashable(df: DataFrame, name: str) -> Column:
    """A column as a type that sketches take, equal values alike."""
    kind = dict(df.dtypes)[name]
    if kind in ("int", "bigint", "string"):
        return F.col(name)
    return F.col(name).cast("string")


def month_profiles(df: DataFrame, month: Column, numeric: Sequence[str]) -> DataFrame:
    """One row per month and column: rows, missing values, range of the ``numeric`` columns and a sketch of the values."""
    parts = []
    for c in df.columns:
        value = F.col(c).cast("bigint") if c in numeric else F.lit(None).cast("bigint")
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count("*").alias("n_rows"),
                F.count_if(F.col(c).isNull()).alias("n_missing"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                F.hll_sketch_agg(_hashable(df, c), REGISTERS).alias("sketch"),
            )
        )
    wide = df.groupBy(month.alias("month_key")).agg(F.array(*parts).alias("columns"))
    return wide.select("month_key", F.inline("columns"))


def add_months(staging: Staging, name: str, df: DataFrame, month: Column, numeric: Sequence[str]) -> DataFrame:
    """Profile the months that the staged table ``name`` lacks and append them; returns all its months."""
    try:
        # One value per month.
        held = [r["month_key"] for r in staging.table(name).select("month_key").distinct().collect()]
        df = df.where(~month.isin(held))
    except AnalysisException:
        pass
    return staging.write(month_profiles(df, month, numeric), name, "append")


def running_profile(months: DataFrame) -> DataFrame:
    """Each month's profile beside the distinct values of all months up to it."""
    so_far = Window.partitionBy("column_name").orderBy("month_key")
    union = F.hll_union_agg("sketch").over(so_far)
    return months.select(
        "month_key",
        "column_name",
        "n_rows",
        "n_missing",
        "min_value",
        "max_value",
        F.hll_sketch_estimate("sketch").cast("double").alias("distinct_in_month"),
        F.hll_sketch_estimate(union).cast("double").alias("distinct_so_far"),
    )
