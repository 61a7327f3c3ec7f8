"""What prices did after a forecast or an article, and how good forecasts were.

Lookups of the close before or after a date run once per distinct (symbol,
date), so a window holds at most one row per calendar day of a symbol however
many forecasts or articles name it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark import schemas


def closes_around(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """For each (symbol, day) of ``dates``: that day's close and its nearest neighbours.

    ``previous`` and ``next`` are the nearest non-null closes dated before and
    after the day; a close that doesn't exist is null.
    """
    closes = daily.where(F.col("close_price").isNotNull()).select(
        "symbol", F.col("price_date").alias("day"), F.col("close_price").alias("close"), F.lit(False).alias("asked")
    )
    asked = dates.select("symbol", "day", F.lit(None).cast(schemas.PRICE).alias("close"), F.lit(True).alias("asked"))
    days = closes.unionByName(asked).groupBy("symbol", "day").agg(F.max("close").alias("close"), F.max("asked").alias("asked"))
    # Both frames end before the current row, so each row is visited once.
    before = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("symbol").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.withColumn("previous", F.last("close", ignorenulls=True).over(before))
        .withColumn("next", F.last("close", ignorenulls=True).over(after))
        .where("asked")
        .drop("asked")
    )


def _percent(part: Column, whole: Column) -> Column:
    """part / whole * 100 in double precision, null where ``whole`` is 0."""
    return part.cast("double") / F.nullif(whole.cast("double"), F.lit(0.0)) * 100


def forecast_accuracy(predictions: DataFrame, daily: DataFrame) -> DataFrame:
    """Errors of each model version against the first close on or after the target date."""
    actual = closes_around(daily, predictions.select("symbol", F.col("target_date").alias("day"))).select(
        "symbol", F.col("day").alias("target_date"), F.coalesce("close", "next").alias("actual")
    )
    error = F.col("predicted_close") - F.col("actual")
    return (
        predictions.join(actual, ["symbol", "target_date"], "left")
        .groupBy("model_name", "model_version")
        .agg(
            F.count("*").alias("forecasts"),
            F.count("actual").alias("scored"),
            F.avg(error.cast("double")).alias("mean_error"),
            F.avg(F.abs(error).cast("double")).alias("mean_abs_error"),
            F.avg(_percent(F.abs(error), F.col("actual"))).alias("mean_abs_pct_error"),
            F.avg(F.when(F.col("actual").isNotNull(), F.col("confidence").cast("double"))).alias("mean_confidence"),
        )
    )


def forecast_backtest(daily: DataFrame, known: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Errors of the moving-average forecast per window length, over all past closes.

    The mean of the N closes before a row is the difference of two running
    totals, so all lengths share one sort, and one aggregate without keys gives
    a row per length even when there is nothing to forecast.
    """
    order = Window.partitionBy("symbol").orderBy("price_date")
    closes = daily.where(F.col("close_price").isNotNull()).join(known.select("symbol").distinct(), "symbol", "left_semi")
    totals = closes.select(
        "symbol",
        "price_date",
        "close_price",
        (F.row_number().over(order) - 1).alias("earlier"),
        F.sum("close_price").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("total"),
    )
    sums = [(F.col("total") - F.coalesce(F.lag("total", n).over(order), F.lit(0))).alias(f"sum_{n}") for n in windows]
    targets = totals.select("close_price", "earlier", *sums).where("earlier > 0")
    close = F.col("close_price").cast("double")

    def errors(n: int) -> Column:
        error = F.abs(F.col(f"sum_{n}").cast("double") / F.least(F.col("earlier"), F.lit(n)) - close)
        return F.struct(
            F.lit(n).cast("int").alias("window_length"),
            F.count("*").alias("targets"),
            F.avg(error).alias("mean_abs_error"),
            F.avg(_percent(error, close)).alias("mean_abs_pct_error"),
        )

    return targets.agg(F.array(*[errors(n) for n in windows]).alias("rows")).select(F.inline("rows"))


def news_price_reaction(news: DataFrame, daily: DataFrame) -> DataFrame:
    """How prices moved across the publication day, per sentiment score."""
    articles = news.select("symbol", "url", "published_at", "sentiment_score").distinct()
    articles = articles.withColumn("day", F.to_date("published_at"))
    moves = closes_around(daily, articles.select("symbol", "day")).where("previous <> 0 AND next IS NOT NULL")
    change = _percent(F.col("next") - F.col("previous"), F.col("previous"))
    return (
        articles.join(moves.select("symbol", "day", "previous", "next"), ["symbol", "day"], "left")
        .groupBy("sentiment_score")
        .agg(
            F.count("*").alias("articles"),
            F.count("previous").alias("measured"),
            F.avg(change).alias("mean_change_percent"),
            F.count_if(F.col("next") > F.col("previous")).alias("rising"),
        )
    )


def technical_indicators(daily: DataFrame, known: DataFrame) -> DataFrame:
    """Moving averages over 5 and 20 closes and relative strength over 14 changes.

    Windows count rows with a close, not calendar days. An indicator has no row
    until its window is full. Relative strength is 50 when nothing changed.
    """
    order = Window.partitionBy("symbol").orderBy("price_date")
    closes = daily.where(F.col("close_price").isNotNull()).join(known.select("symbol").distinct(), "symbol", "left_semi")
    change = F.col("close_price") - F.lag("close_price").over(order)
    rows = closes.select("symbol", "price_date", "close_price", F.row_number().over(order).alias("n"), change.alias("change"))
    last14 = order.rowsBetween(-13, 0)
    gains = F.sum(F.greatest(F.col("change"), F.lit(0))).over(last14).cast("double")
    losses = F.sum(F.greatest(-F.col("change"), F.lit(0))).over(last14).cast("double")

    def mean(size: int) -> Column:
        return F.sum("close_price").over(order.rowsBetween(1 - size, 0)).cast("double") / size

    values = rows.withColumns({"sma_5": mean(5), "sma_20": mean(20), "gains": gains, "losses": losses})
    moved = F.col("gains") + F.col("losses")
    strength = F.when(moved == 0, F.lit(50.0)).otherwise(F.col("gains") * 100 / F.nullif(moved, F.lit(0.0)))

    def indicator(name: str, value: Column, rows_needed: int) -> Column:
        full = F.when(F.col("n") >= rows_needed, value)
        return F.struct(F.lit(name).alias("indicator_name"), full.alias("indicator_value"))

    found = F.array(
        indicator("sma_5", F.col("sma_5"), 5), indicator("sma_20", F.col("sma_20"), 20), indicator("rsi_14", strength, 15)
    )
    return values.select("symbol", "price_date", F.inline(found)).where("indicator_value IS NOT NULL")
