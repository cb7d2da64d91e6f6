"""Intermediate tables in storage that every executor can read.

An operator with several passes writes what one pass found and reads it back
for the next, so a lost executor costs a task and not the whole lineage.  The
tables go to the folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from footfall.session import staging_root

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a fresh folder in shared storage; only without a configured one below the staging root."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or staging_root(spark) + "/_checkpoints"
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return a DataFrame that reads it.

    The shuffle files behind ``df`` go as soon as it is written, since nothing
    reads them again.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
    return spark.read.schema(df.schema).parquet(path)
