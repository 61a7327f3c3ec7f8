"""Joins with a very frequent key: its rows are spread over tasks, or not moved at all."""

from __future__ import annotations

import contextlib

import pytest
from pyspark.sql import functions as F

from marketspark.llm import groups, mixing, warc
from marketspark.llm.components import connected_components


@contextlib.contextmanager
def settings(spark, **values):
    """Set options for a test; ``__`` stands for a dot."""
    named = {name.replace("__", "."): value for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in named}
    for name, value in named.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def small_thresholds(spark):
    """Let adaptive execution treat partitions of a few kilobytes as skewed."""
    with settings(
        spark,
        spark__sql__autoBroadcastJoinThreshold="-1",
        spark__sql__adaptive__advisoryPartitionSizeInBytes="16k",
        spark__sql__adaptive__skewJoin__skewedPartitionThresholdInBytes="16k",
        spark__sql__adaptive__skewJoin__skewedPartitionFactor="1.5",
    ):
        yield


def executed(df) -> str:
    """The plan after adaptive execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_of_one_frequent_payload_are_split(spark, small_thresholds):
    records = spark.range(0, 20_000, 1, 16).select(
        F.col("id").alias("record_id"),
        F.lit("http://example.org/").alias("uri"),
        F.when(F.col("id") % 3 > 0, F.lit("the same page")).otherwise(F.col("id").cast("string")).alias("payload"),
    )
    found = warc.deduplicate(records)
    assert "skew=true" in executed(found)
    assert found.where("refers_to IS NOT NULL").count() == 13_332


def test_rows_of_one_frequent_key_are_split(spark, small_thresholds):
    rows = spark.range(0, 20_000, 1, 16).select("id", F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id") % 1_000).alias("key"))
    assert "skew=true" in executed(groups.tiles(rows, "key", "id", 1_000))


def test_components_around_a_node_with_very_many_links(spark, small_thresholds):
    star = spark.range(1, 20_000, 1, 16).select(F.lit(20_000).alias("a"), F.col("id").alias("b"))
    pairs = spark.range(30_000, 31_000).select("id", (F.col("id") + 1_000).alias("b"))
    found = connected_components(star.union(pairs)).groupBy("component").count()
    assert found.where("component = 1").first()["count"] == 20_000
    assert found.where("component >= 30000 AND count = 2").count() == 1_000 == found.count() - 1


def test_texts_stay_where_they_are_while_sources_are_few(spark):
    docs = spark.range(1_000).select(
        F.col("id").alias("doc_id"), F.lit("two words").alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("source")
    )
    plan = executed(mixing.repeats(docs))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
