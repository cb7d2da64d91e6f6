"""Streams that follow time itself: hours that are complete, and sensors that fall silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import text
from footfall.plans.published import Published

#: Alerts of silences that have ended, by month, open ones, and the last sign of life of each sensor.
ENDED, OPEN, SEEN = "ended_silences", "open_silences", "last_seen"
EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _event_time(wall_clock: Column) -> Column:
    """A wall-clock time as event time, the same in every session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(EPOCH), wall_clock))


def _wall_clock(event_time: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(event_time), F.expr(EPOCH))


def complete_hours(stream: DataFrame, late_days: int = 90) -> DataFrame:
    """Citywide total and readings of each hour, emitted once when no reading ``late_days`` late can still arrive.

    Readings that are published before their hour, or later than that after it, don't count, and neither do those without a
    sensor or a readable hour.  Copies of an id count once.
    """
    hour = text.hour_of("date_time")
    rows = stream.withColumn("hour", hour).where("hour is not null and sensor_id is not null")
    rows = rows.where(F.col("published_at").between(F.col("hour"), F.col("hour") + F.expr(f"INTERVAL {24 * late_days} HOURS")))
    timed = rows.select("id", "hourly_counts", _event_time(F.col("hour")).alias("hour")).withWatermark("hour", f"{late_days} days")
    hours = timed.dropDuplicatesWithinWatermark(["id"]).groupBy(F.window("hour", "1 hour"))
    totals = hours.agg(F.sum("hourly_counts").alias("total_count"), F.count("*").alias("readings"))
    return totals.select(_wall_clock(F.col("window.start")).alias("hour"), "total_count", "readings")


def write_once(rows: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append what the stream emits to Parquet files, each row exactly once whatever stops in between."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", target).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def note_silences(published: Published, batch: DataFrame, batch_id: int, hours: int = 24) -> None:
    """Bring the silences up to date with a batch of readings.

    A silence is a span of more than ``hours`` without any row of a sensor.  It is open
    until the sensor sends again.  All tables change together with the number of the
    batch, so one that runs again after a stop changes nothing.
    """
    before = published.current()
    if batch_id <= before.notes.get("batch", -1):
        return
    signs = batch.select("sensor_id", "published_at").distinct()
    if SEEN in before.tables:
        signs = signs.unionByName(before.table(SEEN))
    order = Window.partitionBy("sensor_id").orderBy("published_at")
    longest = F.expr(f"INTERVAL {hours} HOURS")
    spans = signs.where("sensor_id is not null").select("sensor_id", F.lag("published_at").over(order).alias("silent_since"), F.col("published_at").alias("ended_at"))
    ended = spans.where(F.col("ended_at") > F.col("silent_since") + longest).withColumn("month", F.date_format("ended_at", "yyyyMM"))
    # A row without a sensor keeps the time of the newest one, which moves the clock too.
    seen = published.write(signs.groupBy("sensor_id").agg(F.max("published_at").alias("published_at")), SEEN)
    tables = {SEEN: seen}
    last = type(before)(published.spark, 0, {"tables": tables}).table(SEEN)
    now = last.agg(F.max("published_at")).scalar()
    silent = last.where("sensor_id is not null").where(now > F.col("published_at") + longest)
    tables[OPEN] = published.write(silent.select("sensor_id", F.col("published_at").alias("silent_since")), OPEN)
    new = published.write(ended, ENDED, "month")
    parts = dict(before.tables.get(ENDED, new)["parts"])
    for month, folder in new["parts"].items():
        if month in parts and ENDED in before.tables:
            both = before.table(ENDED, [month]).unionByName(published.spark.read.schema(before.schema(ENDED)).parquet(folder))
            folder = published.write(both, ENDED)["parts"]["all"]
        parts[month] = folder
    tables[ENDED] = {"schema": new["schema"], "parts": parts}
    published.publish(before, tables, {"batch": batch_id})


def watch_silences(stream: DataFrame, published: Published, checkpoint: str) -> StreamingQuery:
    """Follow the readings and keep the silences of all sensors published."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: note_silences(published, batch, batch_id))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def silences(published: Published) -> DataFrame:
    """All silences so far; ``ended_at`` is null while the sensor is silent."""
    now = published.current()
    still = now.table(OPEN).withColumn("ended_at", F.lit(None).cast("timestamp_ntz"))
    return now.table(ENDED).unionByName(still)
