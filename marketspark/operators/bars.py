"""Operators over stored one-minute bars: day scans, daily roll-up, live bar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.operators.ticks import BAR_COLUMNS


def restrict_symbols(df: DataFrame, symbols: Sequence[str] | None, column: str = "symbol") -> DataFrame:
    """Keep rows whose symbol is in the (already parsed) list; None keeps all.

    An empty list keeps nothing, like a blank configured universe.
    """
    if symbols is None:
        return df
    return df.where(F.col(column).isin(list(symbols)))


def daily_ohlcv(bars: DataFrame) -> DataFrame:
    """One daily bar per (symbol, stored event_date).

    Open comes from the earliest bar, close from the latest; null volumes
    count as 0.
    """
    return bars.groupBy("symbol", "event_date").agg(
        F.min_by("open_price", "window_start").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "window_start").alias("close_price"),
        F.sum(F.coalesce(F.col("volume"), F.lit(0))).cast("bigint").alias("volume"),
    )


def _day_bars(bars: DataFrame, day: Column | object, symbols: Sequence[str] | None) -> DataFrame:
    day_col = day if isinstance(day, Column) else F.lit(day).cast("date")
    return restrict_symbols(bars.where(F.col("event_date") == day_col), symbols)


def scan_day_bars(bars: DataFrame, day, symbols: Sequence[str] | None = None) -> DataFrame:
    """Every bar stored under bar date ``day``, oldest first per symbol."""
    oldest = Window.partitionBy("symbol").orderBy("window_start")
    return (
        _day_bars(bars, day, symbols)
        .select(*BAR_COLUMNS)
        .withColumn("bar_rank", F.row_number().over(oldest).cast("int"))
    )


def intraday_bars(bars: DataFrame, day, k: int, symbols: Sequence[str] | None = None) -> DataFrame:
    """Each symbol's newest ``k`` bars of bar date ``day``, newest first."""
    newest = Window.partitionBy("symbol").orderBy(F.col("window_start").desc())
    return (
        _day_bars(bars, day, symbols)
        .select(*BAR_COLUMNS)
        .withColumn("bar_rank", F.row_number().over(newest).cast("int"))
        .where(F.col("bar_rank") <= k)
    )


def append_live_bar(bars: DataFrame, quotes: DataFrame, day, stamp) -> DataFrame:
    """The bar series of ``day`` plus, per symbol, a live bar stamped ``stamp``
    when the latest quote is more than 0.001 away from the last close."""
    series = _day_bars(bars, day, None).select(*BAR_COLUMNS).withColumn("is_live", F.lit(False))
    stamp_col = stamp if isinstance(stamp, Column) else F.lit(stamp).cast("timestamp")
    last = series.groupBy("symbol").agg(
        F.max_by(F.struct(*BAR_COLUMNS[1:]), "window_start").alias("b")
    )
    live = (
        last.join(quotes.select("symbol", F.col("price").alias("p")), "symbol", "inner")
        .where(F.col("p").isNotNull() & (F.abs(F.col("p") - F.col("b.close_price")) > 0.001))
        .select(
            "symbol",
            F.col("b.event_date").alias("event_date"),
            stamp_col.alias("window_start"),
            F.col("b.window_end").alias("window_end"),
            F.col("b.close_price").alias("open_price"),
            F.greatest(F.col("b.high_price"), F.col("p")).alias("high_price"),
            F.least(F.col("b.low_price"), F.col("p")).alias("low_price"),
            F.col("p").alias("close_price"),
            F.col("b.volume").alias("volume"),
            F.lit(True).alias("is_live"),
        )
    )
    return series.unionByName(live)


def intraday_trend(series: DataFrame) -> DataFrame:
    """Range, first and last close and direction of each symbol's series.

    Series order is stored bars by window_start, then the live bar.
    """
    order = F.struct(F.col("is_live").cast("int"), F.col("window_start"))
    return (
        series.groupBy("symbol")
        .agg(
            F.count("*").cast("int").alias("n_bars"),
            F.min("close_price").alias("min_close"),
            F.max("close_price").alias("max_close"),
            F.min_by("close_price", order).alias("first_close"),
            F.max_by("close_price", order).alias("last_close"),
        )
        .withColumn("trend", F.when(F.col("last_close") >= F.col("first_close"), "UP").otherwise("DOWN"))
    )
