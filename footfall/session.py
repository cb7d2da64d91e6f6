"""Session-level settings the jobs rely on.

Jobs never hard-code a storage location.  Staged tables live under the
folder named by the ``spark.footfall.staging.dir`` setting; when that is unset
they go below the session's warehouse folder, which on a cluster is shared
storage.  Lineage is cut with reliable checkpoints in the folder the
cluster names in ``spark.checkpoint.dir``; only when the session names none
is a folder below the staging root used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STAGING_DIR_KEY = "spark.footfall.staging.dir"

#: Readings take about 16 bytes each in Parquet and as many in a shuffle, but over 200 in a task's memory.  With
#: Spark's own sizes of 128 and 64 MB a task would sort or group about 1 GB of them.
READING_PARTS = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def staging_root(spark: SparkSession) -> str:
    """Folder that holds staged tables for this session."""
    configured = spark.conf.get(STAGING_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/footfall"


def checkpoint_dir(spark: SparkSession) -> str:
    """Reliable checkpoint folder, read from the session and set only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    path = configured or staging_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def smaller_parts(spark: SparkSession) -> None:
    """Deal readings to tasks in parts that fit in memory, unless the session has sizes of its own."""
    for key, size in READING_PARTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the staging root for one run of a job."""
    return f"{staging_root(spark)}/_runs/{purpose}-{uuid.uuid4().hex[:12]}"
