"""Checks of the fact tables: which rules their rows break, for whom and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _broken(table: str, rows: DataFrame, known: DataFrame, day: str, rules: dict[str, Column]) -> DataFrame:
    """One row per (rule, symbol) that ``rows`` break; a row counts under each rule it breaks.

    ``rows`` may stand for several facts each: ``copies`` says how many, and
    ``day`` and ``last_day`` span their dates.
    """
    listed = known.select("symbol", F.lit(True).alias("listed")).distinct()
    rules = {"unknown_stock": F.col("listed").isNull(), **rules}
    broken = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in rules.items()]))
    return (
        rows.join(listed, "symbol", "left")
        .select("symbol", "copies", day, "last_day", F.explode(broken).alias("rule"))
        .groupBy(F.lit(table).alias("table_name"), "rule", "symbol")
        .agg(F.sum("copies").alias("bad_rows"), F.min(day).alias("first_date"), F.max("last_day").alias("last_date"))
    )


def warehouse_audit(daily: DataFrame, predictions: DataFrame, news: DataFrame, known: DataFrame) -> DataFrame:
    """Offending rows of the price, forecast and news facts per rule and symbol.

    ``unknown_stock`` applies to all three tables; ``missing_value``,
    ``zero_open`` and ``out_of_range`` to prices; ``bad_target`` (a target date
    not after the forecast's own) to forecasts; ``repeated`` (the same stock and
    URL more than once) to news.
    """
    once = F.lit(1).cast("bigint").alias("copies")
    low, high = F.col("low_price"), F.col("high_price")
    outside = [(F.col(c) < low) | (F.col(c) > high) for c in ("open_price", "close_price")]
    prices = _broken(
        "daily_prices",
        daily.withColumns({"copies": once, "last_day": F.col("price_date")}),
        known,
        "price_date",
        {
            "missing_value": F.col("open_price").isNull() | F.col("close_price").isNull() | F.col("volume").isNull(),
            "zero_open": F.col("open_price") == 0,
            "out_of_range": (low > high) | outside[0] | outside[1],
        },
    )
    forecasts = _broken(
        "predictions",
        predictions.withColumns({"copies": once, "last_day": F.col("prediction_date")}),
        known,
        "prediction_date",
        {"bad_target": F.col("target_date") <= F.col("prediction_date")},
    )
    published = F.to_date("published_at")
    articles = news.groupBy("symbol", "url").agg(
        F.count("*").alias("copies"), F.min(published).alias("first_day"), F.max(published).alias("last_day")
    )
    return prices.unionByName(forecasts).unionByName(
        _broken("news_facts", articles, known, "first_day", {"repeated": F.col("copies") > 1})
    )
