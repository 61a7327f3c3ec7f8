"""The live board and market-wide summaries over current quotes and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.operators.directory import display_key

from marketspark.functions.expressions import EXACT, whole_percent
from marketspark.operators.directory import search_stocks

# Fixed texts that consumers of these results match on: the source and message
# of a placeholder quote, and the source label of the market summary.
PLACEHOLDER_SOURCE = "placeholder"
PLACEHOLDER_MESSAGE = "No latest price found in ScyllaDB yet."
SUMMARY_SOURCE = "ScyllaDB latest price store"
LEADER_COUNT = 8

BOARD_COLUMNS = (
    "symbol",
    "price",
    "volume",
    "ref",
    "high",
    "low",
    "change",
    "change_percent",
    "ceiling",
    "floor",
    "status",
)


def live_board(stocks: DataFrame, live: DataFrame) -> DataFrame:
    """One row per directory stock from its quote and recent price history.

    ``live`` has one row per symbol with price, volume and the prices array
    (see ``ticks.live_state``).
    """
    state = live.select("symbol", "price", "volume", F.col("prices").alias("_h"))
    joined = stocks.select("symbol").join(state, "symbol", "left")
    hist = F.coalesce(F.col("_h"), F.array().cast("array<double>"))
    ref = F.try_element_at(hist, F.lit(1))
    change = F.col("price") - F.col("ref")
    return (
        joined.withColumn("ref", ref)
        .withColumn("high", F.coalesce(F.array_max(hist), F.col("price")))
        .withColumn("low", F.coalesce(F.array_min(hist), F.col("price")))
        .withColumn("change", change)
        .withColumn(
            "change_percent",
            F.when(F.col("ref") != 0, F.col("change") / F.col("ref") * 100),
        )
        .withColumn("ceiling", F.col("ref") * 1.07)
        .withColumn("floor", F.col("ref") * 0.93)
        .withColumn("status", F.when(F.col("price").isNotNull(), "LIVE").otherwise("WAITING"))
        .select(*BOARD_COLUMNS)
    )


def history_change(stocks: DataFrame, live: DataFrame) -> DataFrame:
    """The stock widget's change across the history, with its fallbacks."""
    state = live.select("symbol", F.col("price").alias("_p"), F.col("prices").alias("_h"))
    joined = stocks.select("symbol").join(state, "symbol", "left")
    first = F.coalesce(F.try_element_at(F.col("_h"), F.lit(1)), F.col("_p"), F.lit(0.0))
    last = F.coalesce(F.try_element_at(F.col("_h"), F.lit(-1)), F.col("_p"), F.lit(0.0))
    pct = F.when(F.col("first_price") == 0, F.lit(0.0)).otherwise(
        (F.col("last_price") - F.col("first_price")) / F.col("first_price") * 100
    )
    return (
        joined.withColumn("first_price", first)
        .withColumn("last_price", last)
        .withColumn("change_percent", pct)
        .select(
            "symbol",
            "first_price",
            "last_price",
            "change_percent",
            (F.col("change_percent") >= 0).alias("positive"),
            F.col("_p").isNotNull().alias("has_data"),
        )
    )


def market_summary(stocks: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row: tracked and live counts, exact average price, last-tick volume."""
    tracked = stocks.select(F.count("*")).scalar()
    mean = F.avg(F.col("price").cast(EXACT))
    return quotes.agg(
        tracked.cast("bigint").alias("tracked_symbols"),
        F.count("*").cast("bigint").alias("live_symbols"),
        F.round(mean, 2).cast("double").alias("average_price"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume"),
        F.lit(SUMMARY_SOURCE).alias("source"),
    )


def market_breadth(stocks: DataFrame, board: DataFrame, query: str = "", sector: str = "All Sectors") -> DataFrame:
    """Counts and shares over the board rows the search keeps."""
    tracked = stocks.select(F.count("*")).scalar()
    kept = search_stocks(stocks, query, sector).select("symbol")
    rows = board.join(kept, "symbol", "left_semi")
    live = F.col("status") == "LIVE"
    pct = F.coalesce(F.col("change_percent"), F.lit(0.0))
    counts = rows.agg(
        F.count("*").alias("rows"),
        F.count_if(live).alias("live"),
        F.count_if(live & (pct > 0)).alias("bullish"),
        F.count_if(live & (pct < 0)).alias("bearish"),
        F.avg(F.when(live, pct)).alias("average_change"),
    )
    return counts.select(
        tracked.cast("bigint").alias("tracked"),
        F.col("rows").cast("bigint"),
        F.col("live").cast("bigint"),
        (F.col("rows") - F.col("live")).cast("bigint").alias("waiting"),
        F.col("bullish").cast("bigint"),
        F.col("bearish").cast("bigint"),
        "average_change",
        whole_percent(F.col("bullish"), F.greatest(F.col("live"), F.lit(1))).alias("bullish_share"),
        whole_percent(F.col("bearish"), F.greatest(F.col("live"), F.lit(1))).alias("bearish_share"),
        whole_percent(F.col("rows") - F.col("live"), F.greatest(F.col("rows"), F.lit(1))).alias("waiting_share"),
    )


def volume_leaders(stocks: DataFrame, quotes: DataFrame) -> DataFrame:
    """The eight live stocks with the largest last-tick volume and their share.

    The share is of all quotes, listed or not; equal volumes go by the display
    order. ``quotes`` is read twice: each task passes on a partial sum, and its
    own eight largest.
    """
    vol = F.coalesce(F.col("volume"), F.lit(0)).cast("bigint")
    total = quotes.select(F.greatest(F.coalesce(F.sum("volume"), F.lit(0)), F.lit(1))).scalar()
    rank = F.row_number().over(Window.orderBy(vol.desc(), "_key"))
    listed = quotes.join(stocks.select("symbol", display_key().alias("_key")), "symbol")
    leaders = listed.withColumn("rank", rank.cast("int")).where(F.col("rank") <= LEADER_COUNT)
    return leaders.select("rank", "symbol", vol.alias("volume"), (vol / total).cast("double").alias("volume_share"))


def latest_price(requested: DataFrame, quotes: DataFrame) -> DataFrame:
    """Quotes of requested symbols (upper-cased); misses get a placeholder row."""
    wanted = requested.select(F.upper("symbol").alias("symbol")).where(F.col("symbol").isNotNull()).distinct()
    q = quotes.select("symbol", "price", "volume", "event_time", "source", F.lit(True).alias("_hit"))
    hit = F.col("_hit").isNotNull()
    return wanted.join(q, "symbol", "left").select(
        "symbol",
        "price",
        "volume",
        "event_time",
        F.when(hit, F.col("source")).otherwise(F.lit(PLACEHOLDER_SOURCE)).alias("source"),
        F.when(hit, F.lit(None).cast("string")).otherwise(F.lit(PLACEHOLDER_MESSAGE)).alias("message"),
    )


def list_latest(quotes: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.orderBy("symbol"))
    return (
        quotes.withColumn("position", rank.cast("int"))
        .where(F.col("position") <= k)
        .select("position", "symbol", "price", "volume", "event_time", "source")
    )
