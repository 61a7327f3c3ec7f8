"""Session settings the jobs rely on, and the shared folder for job output."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime settings every job needs. Times are UTC throughout; AQE re-plans
# joins (broadcasting a side only when its measured size is under
# spark.sql.autoBroadcastJoinThreshold), coalesces small shuffle partitions
# and splits skewed ones. Partition-replacing writes ask for dynamic
# overwrite per write, so the session's own default is left alone.
_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # MIN/MAX/COUNT without filters are answered from Parquet footers, so
    # finding the newest date of a table does not scan its rows.
    "spark.sql.parquet.aggregatePushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session the caller owns."""
    for key, value in _SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    If neither is set, a local session gets a fresh local folder. On a cluster
    that is an error: executors would each write to a disk of their own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="marketspark-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/marketspark/{name}-{uuid.uuid4().hex[:12]}"
