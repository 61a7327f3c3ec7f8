"""Session analytics over daily facts: change, newest session, movers, history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.expressions import percent_change
from marketspark.operators.bars import daily_ohlcv, restrict_symbols

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def daily_change(daily: DataFrame) -> DataFrame:
    """Open-to-close percent change of every daily row (exact, 4 decimals)."""
    return daily.select(
        "symbol", "price_date", percent_change(F.col("close_price"), F.col("open_price")).alias("change_percent")
    )


def latest_session(daily: DataFrame, known: DataFrame, day=None) -> DataFrame:
    """Daily rows of the newest price_date in the whole table, for known stocks.

    ``day`` is that newest date when the caller already knows it (a literal
    lets the date filter reach the Parquet scan); otherwise it is a scalar
    subquery. The known-stock side (one row per listed symbol) is joined by
    the planner, which broadcasts it only while its measured size is under
    the broadcast threshold.
    """
    newest = daily.select(F.max("price_date")).scalar() if day is None else F.lit(day).cast("date")
    names = known.select("symbol", F.col("company_name").alias("name"))
    return (
        daily.where(F.col("price_date") == newest)
        .join(names, "symbol", "inner")
        .select(
            "symbol",
            "name",
            "price_date",
            *[F.col(c).cast("double").alias(c) for c in PRICE_COLUMNS],
            "volume",
        )
    )


MOVER_COLUMNS = ("rank", "symbol", "name", "open_price", "close_price", "volume", "change_percent")


def _with_change(rows: DataFrame) -> DataFrame:
    return rows.withColumn("change_percent", percent_change(F.col("close_price"), F.col("open_price")))


def top_movers(rows: DataFrame, k: int, gainers: bool = True) -> DataFrame:
    """Rank rows by change_percent (desc for gainers, asc for losers), nulls
    last, then symbol; keep ranks 1..k.

    The filtered row_number becomes a map-side WindowGroupLimit, so only k
    rows per partition reach the single final ranking task.
    """
    change = F.col("change_percent")
    first = change.desc_nulls_last() if gainers else change.asc_nulls_last()
    rank = F.row_number().over(Window.orderBy(first, F.col("symbol")))
    return (
        _with_change(rows)
        .withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= k)
        .select(*MOVER_COLUMNS)
    )


def high_volume(rows: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.orderBy(F.col("volume").desc_nulls_last(), F.col("symbol")))
    return (
        rows.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "symbol", "name", "close_price", "volume")
    )


def daily_history(daily: DataFrame, known: DataFrame, k: int, symbols: Sequence[str] | None = None) -> DataFrame:
    """Each known stock's newest ``k`` daily rows, newest first."""
    newest = Window.partitionBy("symbol").orderBy(F.col("price_date").desc())
    rows = restrict_symbols(daily.join(known.select("symbol"), "symbol", "left_semi"), symbols)
    return (
        rows.withColumn("rank", F.row_number().over(newest).cast("int"))
        .where(F.col("rank") <= k)
        .select(
            "symbol",
            "rank",
            "price_date",
            *[F.col(c).cast("double").alias(c) for c in PRICE_COLUMNS],
            "volume",
        )
    )


def session_movers_from_ticks(bars: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """Top gainers of the newest bar date, computed from tick-built bars.

    Bars roll up per (symbol, event_date) as the daily load does; only known
    stocks count, and the newest event_date among them is the session.
    """
    names = known.select("symbol", F.col("company_name").alias("name"))
    daily = _with_change(daily_ohlcv(bars).join(names, "symbol", "inner"))
    # Newest date first: the leading k rows hold the top k of that date, or
    # all of it, so the bars are built once.
    order = Window.orderBy(F.col("event_date").desc(), F.col("change_percent").desc_nulls_last(), F.col("symbol"))
    leading = daily.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return (
        leading.withColumn("_newest", F.max("event_date").over(Window.partitionBy()))
        .where(F.col("event_date") == F.col("_newest"))
        .select(*MOVER_COLUMNS)
    )


def sector_movers(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Per sector on the session: stocks, mean change, best and worst stock.

    ``rows`` are latest_session rows; the sector comes from the known-stock
    listing. Stocks without a change (open 0 or null) count in n_stocks but
    not in the mean or the best/worst pick; ties go to the smaller symbol.
    """
    sectors = known.select("symbol", F.col("sector_name").alias("sector")).distinct()
    changed = _with_change(rows).join(sectors, "symbol", "inner")
    change = F.col("change_percent")
    has = change.isNotNull()
    best_key = F.when(has, F.struct((-change).alias("c"), F.col("symbol").alias("s")))
    worst_key = F.when(has, F.struct(change.alias("c"), F.col("symbol").alias("s")))
    return changed.groupBy("sector").agg(
        F.count("*").alias("n_stocks"),
        F.round(F.avg(change.cast("decimal(20,4)")), 4).cast("double").alias("average_change"),
        F.min_by("symbol", best_key).alias("best_symbol"),
        F.min_by("symbol", worst_key).alias("worst_symbol"),
    )


def market_rollup(daily: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per date, how the market, each exchange and each sector did, in one pass over the facts.

    ``stocks`` has symbol, exchange and sector of the stocks that count.
    """
    rows = daily.join(stocks.select("symbol", "exchange", "sector"), "symbol")
    rows = rows.withColumn("change", percent_change(F.col("close_price"), F.col("open_price")))
    date, exchange, sector = (F.col(c) for c in ("price_date", "exchange", "sector"))
    level = (
        F.when(F.grouping("exchange") == 0, "exchange").when(F.grouping("sector") == 0, "sector").otherwise("market")
    )
    grouped = rows.groupingSets([[date], [date, exchange], [date, sector]], date, exchange, sector).agg(
        level.alias("level"),
        F.count("*").alias("stocks"),
        F.count_if(F.col("change") > 0).alias("rising"),
        F.count_if(F.col("change") < 0).alias("falling"),
        F.avg("change").alias("mean_change_percent"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
    )
    figures = ("stocks", "rising", "falling", "mean_change_percent", "volume")
    return grouped.select("price_date", "level", F.coalesce("exchange", "sector", F.lit("all")).alias("group_name"), *figures)


def trading_gaps(daily: DataFrame, known: DataFrame) -> DataFrame:
    """The runs of market dates on which a known stock that has traded before has no facts.

    Market dates are numbered once; a stock misses as many as lie between the
    numbers of two of its dates, so no stock is paired with dates it lacks. The
    numbering passes one row per market date through a task.
    """
    calendar = Window.orderBy("price_date")
    dates = daily.select("price_date").distinct().select(
        "price_date",
        F.row_number().over(calendar).alias("number"),
        F.lag("price_date").over(calendar).alias("date_before"),
        F.lead("price_date").over(calendar).alias("date_after"),
    )
    last = dates.agg(F.max(F.struct("number", "price_date")).alias("last")).select("last.*")
    newest, newest_number = last.select("price_date").scalar(), last.select("number").scalar()
    traded = daily.join(known.select("symbol"), "symbol", "left_semi").select("symbol", "price_date").distinct()
    own = Window.partitionBy("symbol").orderBy("price_date")
    rows = traded.join(dates, "price_date").select(
        "symbol",
        F.col("date_after").alias("first_missed"),
        F.coalesce(F.lead("date_before").over(own), newest).alias("last_missed"),
        (F.coalesce(F.lead("number").over(own), newest_number + 1) - F.col("number") - 1).cast("long").alias("missed_dates"),
        F.lead("price_date").over(own).alias("resumed_on"),
    )
    return rows.where("missed_dates > 0")
