"""Table sinks for Parquet folders: insert-if-absent and keyed upserts.

Parquet has no MERGE, so an upsert is written in three steps, each a plain
Spark write that survives lost executors through task retries:

1. the new rows are staged in a hidden ``_staging`` folder beside the table,
   which materialises them once and cuts their lineage;
2. the touched partitions of the table are merged with the staged rows and the
   result is staged too (never overwrite a path while reading it);
3. the merged partitions replace the table's partitions with a dynamic
   partition overwrite, leaving every other partition untouched.

A failed run leaves the table as it was or with some partitions replaced by
their merged content; rerunning the same upsert repairs it, because the merge
is idempotent. The staging folder is removed once the table is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# An empty file in the folder of a table whose first write has ended.
WRITTEN = "_WRITTEN"

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table's first write has ended.

    ``overwrite`` leaves a marker when a write succeeds; Spark's own may be
    switched off on a cluster. Without one, the folder is what a killed first
    write left behind, and the next write starts afresh.
    """
    return path_exists(spark, f"{path}/{WRITTEN}") or path_exists(spark, f"{path}/_SUCCESS")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table, or an empty frame of ``schema`` if there is none yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The rebalance hint lets AQE split a partition value with many rows into
    several tasks and merge small ones, so each table partition gets a few
    right-sized files instead of one file per task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = _rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{WRITTEN}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


def overwrite_partitions(df: DataFrame, path: str, schema: StructType, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite)."""
    (
        _rebalanced(df.select(*schema.fieldNames()), partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows; insert-only dimension loads pass only absent rows here.

    A table that doesn't exist yet is written afresh, without what a killed first write may have left.
    """
    if not table_exists(df.sparkSession, path):
        overwrite(df, path, partition_by)
        return
    writer = _rebalanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created earlier in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def replace_keeping(keys: Sequence[str], keep: Sequence[str] = ()) -> Merge:
    """Merge where new rows replace old rows of the same key.

    Columns in ``keep`` (such as ``created_at``) keep the old row's value when
    the key already exists. Old rows without a new row stay unchanged.
    """

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        cols = new.columns
        untouched = old.join(new.select(*keys), list(keys), "left_anti")
        if keep:
            kept = old.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in keep])
            replaced = new.join(kept, list(keys), "left").select(
                *[F.coalesce(F.col(f"_old_{c}"), F.col(c)).alias(c) if c in keep else F.col(c) for c in cols]
            )
        else:
            replaced = new
        return untouched.select(*cols).unionByName(replaced.select(*cols))

    return merge


def _in_partitions_of(old: DataFrame, new: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Old rows in the partitions that new rows touch, however many these are.

    The range of the first partition column prunes the scan; a join with the
    touched partitions does the rest.
    """
    lead = F.col(partition_by[0])
    low, high = new.agg(F.min(lead), F.max(lead)).first()
    touched = new.select(*[F.col(c).alias(f"_touched_{c}") for c in partition_by]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_touched_{c}")) for c in partition_by]
    near = lead.isNull() if low is None else lead.between(F.lit(low), F.lit(high)) | lead.isNull()
    return old.where(near).join(touched, same, "left_semi")


def upsert(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    schema: StructType,
    merge: Merge,
    partition_by: Sequence[str] = (),
    initial: DataFrame | None = None,
) -> None:
    """Merge ``new`` into the table at ``path``, rewriting only touched partitions.

    When the table does not exist yet it is created from ``initial`` (rows
    the table starts from, default none) merged with ``new``, in one write
    with no staging.
    """
    names = schema.fieldNames()
    if not table_exists(spark, path):
        # Without rows to start from, there is nothing to merge with, and the
        # new rows are computed once.
        first = new.select(*names) if initial is None else merge(initial.select(*names), new.select(*names))
        overwrite(first.select(*names), path, partition_by)
        return
    base, _, name = path.rstrip("/").rpartition("/")
    run = f"{base}/_staging/{name}-{uuid.uuid4().hex}"
    staged_path = f"{run}/new"
    overwrite(new.select(*names), staged_path)
    staged = spark.read.schema(schema).parquet(staged_path)
    if staged.isEmpty():
        _remove_tree(spark, run)
        return

    old = read_or_empty(spark, path, schema)
    if partition_by:
        old = _in_partitions_of(old, staged, partition_by)

    merged_path = f"{run}/merged"
    overwrite(merge(old, staged).select(*schema.fieldNames()), merged_path, partition_by)
    merged = spark.read.schema(schema).parquet(merged_path).select(*schema.fieldNames())
    if partition_by:
        overwrite_partitions(merged, path, schema, partition_by)
    else:
        overwrite(merged, path)
    _remove_tree(spark, run)
