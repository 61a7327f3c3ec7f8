"""Bursts of trading: runs of a symbol's ticks that follow each other closely.

Ticks within one minute always belong together, as a burst may pause for at least
that long. They are first added up to one row per symbol and minute, which any
number of batches can do apart; rows that are close enough are then joined. So a
hot symbol reaches the shuffle as minutes, and a late tick counts wherever it belongs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 60
GAP_SECONDS = 300


def tick_slices(ticks: DataFrame) -> DataFrame:
    """The ticks of each symbol and minute, added up."""
    tick = F.struct("event_time", "seq", "price")
    return (
        ticks.groupBy("symbol", F.date_trunc("minute", "event_time").alias("minute"))
        .agg(
            F.min(tick).alias("first"),
            F.max(tick).alias("last"),
            F.count("*").alias("ticks"),
            F.sum("volume").alias("volume"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
        )
        .drop("minute")
    )


def trading_bursts(slices: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Join slices into bursts: in one, each tick comes at most ``gap_seconds`` after the tick before it."""
    if gap_seconds < SLICE_SECONDS:
        raise ValueError(f"the gap has to be at least {SLICE_SECONDS} seconds")
    in_order = Window.partitionBy("symbol").orderBy("first", "last")
    reach = F.max("last.event_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first.event_time") - F.unix_micros("reach") > gap_seconds * 1_000_000
    numbered = slices.withColumn("reach", reach).withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("burst", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("symbol", "burst").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("ticks").alias("ticks"),
        F.sum("volume").alias("volume"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
    )
    return joined.select(
        "symbol",
        F.col("first.event_time").alias("burst_start"),
        F.col("last.event_time").alias("burst_end"),
        "ticks",
        "volume",
        F.col("first.price").alias("open_price"),
        "high_price",
        "low_price",
        F.col("last.price").alias("close_price"),
    )
