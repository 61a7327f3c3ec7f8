"""Distributed numberings equal the single-window ones, also with a hot group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketspark.functions.ranking import global_row_number, grouped_row_number


def _rows(spark):
    rng = random.Random(7)
    # Made-up rows for the test: group "hot" holds about a third of them.
    rows = []
    for i in range(3000):
        group = "hot" if rng.random() < 0.35 else f"g{rng.randrange(20)}"
        rows.append((group, rng.randrange(1000), f"k{i:05d}"))
    return spark.createDataFrame(rows, "grp string, v int, k string")


def test_grouped_row_number_matches_window(spark):
    df = _rows(spark)
    order = [F.col("v").desc(), F.col("k")]
    got = grouped_row_number(df, ["grp"], order, "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("int"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_global_row_number_matches_window(spark):
    df = _rows(spark)
    got = global_row_number(df, ["k"], "n")
    want = df.withColumn("n", F.row_number().over(Window.orderBy("k")).cast("int"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
