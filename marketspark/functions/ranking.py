"""Numbering rows in a global order without funnelling them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.session import shared_dir


def global_row_number(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order.

    The rows are range-partitioned and sorted on ``order``; each partition's
    row count (one row per partition) gives its offset, and a row's number is
    that offset plus its place inside the partition.
    """
    return grouped_row_number(df, [], order, name)


def grouped_row_number(df: DataFrame, groups: list[str], order: list[Column | str], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group following ``order``.

    Unlike a window partitioned by the group, a group holding a large share
    of the rows is spread over several tasks: rows are range-partitioned on
    (group, order), each partition's run of a group is counted (one row per
    partition and group), and a row's number is the count of its group in
    earlier partitions plus its place in its own run.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col(c) for c in groups]
    cols = keys + [F.col(c) if isinstance(c, str) else c for c in order]
    # Range boundaries come from a sample, so the partitioned rows are
    # checkpointed once to the shared folder: the counts and the positions
    # below must read the very same partitions.
    shared_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    runs = ranged.groupBy("_pid", *groups).agg(F.min("_mid").alias("_first"), F.count("*").alias("_n"))
    spec = Window.partitionBy(*groups) if groups else Window
    before = spec.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        "_pid", *groups, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    return (
        ranged.join(F.broadcast(offsets) if not groups else offsets, ["_pid", *groups])
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int"))
        .drop("_pid", "_mid", "_first", "_off")
    )
