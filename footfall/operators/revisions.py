"""How totals move while late and re-issued readings come in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import text


def _next_load(moment: Column, day: int) -> Column:
    """Date of the first monthly load after a moment; a load knows what was published before its midnight."""
    load = F.date_add(F.trunc(moment, "month"), day - 1)
    return F.when(moment < load.cast("timestamp_ntz"), load).otherwise(F.date_add(F.add_months(F.trunc(moment, "month"), 1), day - 1))


def monthly_revisions(readings: DataFrame, day: int = 15) -> DataFrame:
    """Each month's readings and total in the first load after its end, and in every later one that changes them.

    Loads are made on the given ``day`` of each month.  Of several readings of
    one sensor and hour the last published counts.  Every version subtracts the one
    before it, so a month's totals are running sums over its few loads.
    """
    rows = readings.withColumn("hour", text.hour_of("date_time")).where("hour is not null and sensor_id is not null")
    after_month = F.date_add(F.add_months(F.trunc("hour", "month"), 1), day - 1)
    rows = rows.withColumn("load", F.greatest(_next_load(F.col("published_at"), day), after_month))
    # A load sees the last version before it.
    last = rows.groupBy("sensor_id", "hour", "load").agg(F.max_by("hourly_counts", F.struct("published_at", "id")).alias("n"))
    versions = Window.partitionBy("sensor_id", "hour").orderBy("load")
    old, first = F.lag("n").over(versions), F.row_number().over(versions) == 1
    changes = last.select(
        F.date_format("hour", "yyyyMM").alias("month_key"),
        "load",
        first.cast("long").alias("readings"),
        (F.coalesce("n", F.lit(0)) - F.coalesce(old, F.lit(0))).alias("total"),
        (F.col("n").isNotNull().cast("long") - old.isNotNull().cast("long")).alias("counted"),
    )
    loads = changes.groupBy("month_key", "load").agg(*[F.sum(c).alias(c) for c in ("readings", "total", "counted")])
    month = Window.partitionBy("month_key").orderBy("load")
    sums = loads.select("month_key", "load", *[F.sum(c).over(month).alias(c) for c in ("readings", "total", "counted")])
    sums = sums.select("month_key", "load", "readings", F.when(F.col("counted") > 0, F.col("total")).alias("total_count"))
    now, before = F.struct("readings", "total_count"), F.lag(F.struct("readings", "total_count")).over(month)
    shown = sums.withColumn("moved", ~now.eqNullSafe(before)).where("moved")
    final = F.last("total_count").over(month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.try_divide(F.col("total_count").cast("double"), final.cast("double"))
    return shown.select("month_key", F.date_format("load", "yyyyMMdd").alias("load_key"), "readings", "total_count", share.alias("share_of_final"))
