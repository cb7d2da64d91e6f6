"""Cleaning and enrichment of the raw inputs.

* :func:`sensor_dimension` -- one row per sensor with the location cleaned.
* :func:`enrich_counts` -- adds ``date_key`` and ``day_type`` to readings.
* :func:`distinct_readings` -- one row per feed id (copies removed).
* :func:`registered_only` -- readings of sensors found in the register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import text

# Columns a summary copies from the sensor table.
ATTRS = ("sensor_description", "latitude", "longitude", "location")
LOCATION_PREFIX = 5


def clean_location(sensors: DataFrame, prefix: int = LOCATION_PREFIX) -> DataFrame:
    """Drop the fixed junk prefix of ``location``, keeping every row and column."""
    return sensors.withColumn("location", text.drop_prefix("location", prefix))


def sensor_dimension(sensors: DataFrame, prefix: int = LOCATION_PREFIX) -> DataFrame:
    """One row per ``sensor_id`` with a cleaned location.

    Rows sharing a sensor id are identical copies, so keeping any one is
    exact.  The de-duplication is a hash aggregate on the key with a
    map-side partial step, so copies collapse before the shuffle.
    """
    return clean_location(sensors.dropDuplicates(["sensor_id"]), prefix)


def enrich_counts(counts: DataFrame) -> DataFrame:
    """Readings plus ``date_key`` (yyyymmdd or null) and ``day_type``.

    Each is added when its source column (``date_time``, ``day``) is present.
    """
    derived = {}
    if "date_time" in counts.columns:
        derived["date_key"] = text.date_key("date_time")
    if "day" in counts.columns:
        derived["day_type"] = text.day_type("day")
    return counts.withColumns(derived)


def distinct_readings(counts: DataFrame, columns=None) -> DataFrame:
    """One row per feed id.  Rows sharing an id are identical copies.

    With ``columns`` only ``id`` and those columns are kept, and the
    de-duplication is a hash aggregate over them: identical copies are
    identical in any projection, so this equals de-duplicating by id, and
    the shuffle carries only the columns the caller needs.  Without
    ``columns`` every column is kept, and readings are dealt by id before copies
    are looked for: copies are few, so looking in each part of the input first
    would hold it in memory for nothing.  Either way rows are spread by the evenly
    distributed id, so no hot key forms.
    """
    if columns is None:
        return counts.repartition("id").distinct()
    keep = ["id"] + [c for c in columns if c != "id"]
    return counts.select(*keep).distinct()


def registered_ids(sensors: DataFrame) -> DataFrame:
    """Distinct sensor ids of the register."""
    return sensors.select("sensor_id").where(F.col("sensor_id").isNotNull()).distinct()


def registered_only(df: DataFrame, sensors: DataFrame) -> DataFrame:
    """Rows whose ``sensor_id`` is in the register (a left-semi join).

    Callers should aggregate to sensor grain first where they can, so the
    semi join meets a small input; Spark broadcasts the id list when its
    estimated size is under the broadcast threshold and shuffles otherwise.
    """
    return df.join(registered_ids(sensors), "sensor_id", "left_semi")
