"""Moving-average close forecast with a volatility-based confidence.

The forecast of a stock as of date ``a`` is the mean of its newest N non-null
daily closes dated on or before ``a`` (N rows, however far apart), rounded to
4 decimals, for target date a + 1. Confidence is 0.55 with fewer than two
closes, 0.5 for a zero mean, else 0.9 - stddev_pop / mean clamped to
[0.5, 0.95], rounded to 4 decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketspark.operators.bars import restrict_symbols

MODEL_NAME = "moving_average_baseline"
MODEL_VERSION = "v1"
DEFAULT_WINDOW = 5
PREDICTION_KEY = ("symbol", "prediction_date", "target_date", "model_name", "model_version")


def window_size(n: int | None) -> int:
    return max(1, DEFAULT_WINDOW if n is None else int(n))


def _closes(daily: DataFrame, known: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    rows = daily.where(F.col("close_price").isNotNull()).join(known.select("symbol"), "symbol", "left_semi")
    return restrict_symbols(rows, symbols)


def recent_closes(
    daily: DataFrame, known: DataFrame, as_of, n: int | None = None, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Each known stock's newest N non-null closes on or before ``as_of``."""
    size = window_size(n)
    newest = Window.partitionBy("symbol").orderBy(F.col("price_date").desc())
    return (
        _closes(daily, known, symbols)
        .where(F.col("price_date") <= F.lit(as_of).cast("date"))
        .withColumn("close_rank", F.row_number().over(newest).cast("int"))
        .where(F.col("close_rank") <= size)
        .select("symbol", "price_date", "close_price", "close_rank")
    )


def predicted_close(mean: Column) -> Column:
    return F.round(mean, 4).cast("double")


def confidence(n: Column, mean: Column, stddev: Column) -> Column:
    raw = F.lit(0.9) - stddev / mean.cast("double")
    clamped = F.least(F.lit(0.95), F.greatest(F.lit(0.5), raw))
    return (
        F.when(n < 2, F.lit(0.55))
        .when(mean == 0, F.lit(0.5))
        .otherwise(F.round(clamped, 4))
        .cast("double")
    )


def _window_stats(closes: DataFrame) -> DataFrame:
    return closes.groupBy("symbol").agg(
        F.count("close_price").cast("int").alias("n_closes"),
        F.avg("close_price").alias("_mean"),
        F.stddev_pop(F.col("close_price").cast("double")).alias("_sd"),
    )


def forecast_close(closes: DataFrame, as_of) -> DataFrame:
    stats = _window_stats(closes)
    a = F.lit(as_of).cast("date")
    return stats.select(
        "symbol",
        a.alias("prediction_date"),
        F.date_add(a, 1).alias("target_date"),
        predicted_close(F.col("_mean")).alias("predicted_close"),
        "n_closes",
        F.lit(MODEL_NAME).alias("model_name"),
        F.lit(MODEL_VERSION).alias("model_version"),
    )


def forecast_confidence(closes: DataFrame) -> DataFrame:
    stats = _window_stats(closes)
    return stats.select("symbol", "n_closes", confidence(F.col("n_closes"), F.col("_mean"), F.col("_sd")).alias("confidence"))


def forecasts(closes: DataFrame, as_of) -> DataFrame:
    """Forecast rows (predict_all columns) from one window per stock."""
    stats = _window_stats(closes)
    a = F.lit(as_of).cast("date")
    return stats.select(
        "symbol",
        a.alias("prediction_date"),
        F.date_add(a, 1).alias("target_date"),
        predicted_close(F.col("_mean")).alias("predicted_close"),
        confidence(F.col("n_closes"), F.col("_mean"), F.col("_sd")).alias("confidence"),
        F.lit(MODEL_NAME).alias("model_name"),
        F.lit(MODEL_VERSION).alias("model_version"),
    )


def forecast_backfill(daily: DataFrame, known: DataFrame, first, last, n: int | None = None) -> DataFrame:
    """Forecasts as of every calendar day in [first, last].

    Each close row ends one rolling window (itself and the N-1 closes before
    it). That window is the forecast input for every as-of day from its date
    until the day before the stock's next close, so rows are produced by
    exploding that validity range clipped to [first, last]: work and output
    grow with stocks x days, and no close is ever joined to every day.
    """
    size = window_size(n)
    lo = F.lit(first).cast("date")
    hi = F.lit(last).cast("date")
    by_date = Window.partitionBy("symbol").orderBy("price_date")
    rolling = by_date.rowsBetween(-(size - 1), 0)
    closes = _closes(daily, known, None).where(F.col("price_date") <= hi)
    stats = closes.select(
        "symbol",
        "price_date",
        F.count("close_price").over(rolling).cast("int").alias("_n"),
        F.avg("close_price").over(rolling).alias("_mean"),
        F.stddev_pop(F.col("close_price").cast("double")).over(rolling).alias("_sd"),
        F.lead("price_date").over(by_date).alias("_next"),
    )
    valid_from = F.greatest(F.col("price_date"), lo)
    valid_to = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), hi), hi)
    days = F.sequence(valid_from, valid_to, F.expr("INTERVAL 1 DAY"))
    return (
        stats.where(valid_from <= valid_to)
        .select("*", F.explode(days).alias("prediction_date"))
        .select(
            "symbol",
            "prediction_date",
            F.date_add("prediction_date", 1).alias("target_date"),
            predicted_close(F.col("_mean")).alias("predicted_close"),
            confidence(F.col("_n"), F.col("_mean"), F.col("_sd")).alias("confidence"),
            F.lit(MODEL_NAME).alias("model_name"),
            F.lit(MODEL_VERSION).alias("model_version"),
        )
    )


def prediction_rows(forecast: DataFrame, created_at) -> DataFrame:
    """Forecasts in the stored prediction layout (decimals, created_at)."""
    return forecast.select(
        "symbol",
        "prediction_date",
        "target_date",
        F.col("predicted_close").cast(DecimalType(18, 6)).alias("predicted_close"),
        F.col("confidence").cast(DecimalType(18, 6)).alias("confidence"),
        "model_name",
        "model_version",
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )


def prediction_history(
    predictions: DataFrame, known: DataFrame, k: int, symbols: Sequence[str] | None = None
) -> DataFrame:
    newest = Window.partitionBy("symbol").orderBy(
        F.col("prediction_date").desc(),
        F.col("target_date").desc(),
        F.col("created_at").desc(),
        F.col("model_name"),
        F.col("model_version"),
    )
    rows = restrict_symbols(predictions.join(known.select("symbol"), "symbol", "left_semi"), symbols)
    return (
        rows.withColumn("rank", F.row_number().over(newest).cast("int"))
        .where(F.col("rank") <= k)
        .select(
            "symbol",
            "rank",
            "prediction_date",
            "target_date",
            F.col("predicted_close").cast("double").alias("predicted_close"),
            F.col("confidence").cast("double").alias("confidence"),
            "model_name",
            "model_version",
            "created_at",
        )
    )
