"""Jobs that bring the whole warehouse up to date from ticks, bars and crawled news.

Every step is an upsert or an insert of absent rows into the tables under
``store``, so rerunning a job after a failure at any point repairs it, and a
rerun without new input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import market
from marketspark.operators.directory import directory
from marketspark.plans import forecast, news, prices
from marketspark.plans.common import KNOWN_STOCKS_SQL, inputs, known, newest, run_time, written
from marketspark.plans.directory import seed_listings
from marketspark.plans.ticks import MINUTE_BARS_FROM_TICKS_SQL
from marketspark.session import run_dir
from marketspark.sources.warehouse import Warehouse
from marketspark.streaming.ingest import stream_ingest

DAILY_COLUMNS = ("symbol", "price_date", *market.PRICE_COLUMNS, "volume")


def ticks_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    created_at=None,
    store: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Continue the stored bars with the tick stream and load every bar date.

    Returns all daily facts after the load. Without ``created_at``, new facts
    carry midnight after the newest bar date.
    """
    root = store or run_dir(spark, "ticks-to-warehouse")
    stream_ingest(spark, data_dir, root, max_files_per_trigger)
    bars = written(inputs(spark, data_dir, root).minute_bars(), "continued-bars")
    data, wh = inputs(spark, data_dir), Warehouse(spark, root)
    days = bars.select(F.col("event_date").alias("d")).distinct()
    listed = bars.join(known(data).select("symbol"), "symbol", "left_semi")
    prices.load_bars(data, wh, listed, days, run_time(newest(bars, "event_date"), created_at))
    return wh.read("fact_stock_daily_prices").select(*DAILY_COLUMNS)


def refresh_warehouse(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load ticks, bars and news, forecast from the new closes, and return a sheet per stock.

    The sheet holds each known stock's quote, newest daily fact, news and
    forecast as the updated tables serve them; what a stock lacks is null.
    """
    root = store or run_dir(spark, "refresh")
    seed_listings(spark, data_dir, store=root)
    ticks_to_warehouse(spark, data_dir, store=root)
    news.news_etl_backfill(spark, data_dir, store=root)
    forecasts = forecast.predict_all(spark, data_dir, store=root)

    data, wh = inputs(spark, data_dir, root), Warehouse(spark, root)
    quotes = wh.read("stock_latest_prices").select("symbol", "price")
    fact = F.max_by(F.struct("price_date", "open_price", "close_price", "volume"), "price_date").alias("fact")
    facts = data.daily_prices().groupBy("symbol").agg(fact).select("symbol", "fact.*")
    changes = market.daily_change(facts).select("symbol", "change_percent")
    articles = data.news_facts().groupBy("symbol").agg(
        F.count_distinct("url").alias("news_count"), F.max("published_at").alias("last_news_at")
    )
    sheet = directory(known(data)).select("symbol", "name")
    for part in (quotes, facts, changes, articles, forecasts.select("symbol", "predicted_close", "confidence")):
        sheet = sheet.join(part, "symbol", "left")
    return sheet.select(
        "symbol",
        "name",
        "price",
        "price_date",
        F.col("close_price").cast("double").alias("close_price"),
        "volume",
        "change_percent",
        F.coalesce("news_count", F.lit(0)).cast("bigint").alias("news_count"),
        "last_news_at",
        "predicted_close",
        "confidence",
    )


# Reference SQL (DuckDB) over the input tables, used by the tests.

CONTINUED_DAILY_FACTS_SQL = f"""
WITH {KNOWN_STOCKS_SQL},
stored AS (
    SELECT symbol, event_date, timezone('UTC', window_start) AS window_start, open_price, high_price, low_price,
           close_price, coalesce(volume, 0) AS volume
    FROM minute_bars
),
streamed AS ({MINUTE_BARS_FROM_TICKS_SQL}),
bars AS (
    SELECT symbol, event_date, window_start, coalesce(b.open_price, s.open_price) AS open_price,
           greatest(b.high_price, s.high_price) AS high_price, least(b.low_price, s.low_price) AS low_price,
           coalesce(s.close_price, b.close_price) AS close_price,
           coalesce(b.volume, 0) + coalesce(s.volume, 0) AS volume
    FROM stored b FULL JOIN streamed s USING (symbol, event_date, window_start)
),
loaded AS (
    SELECT symbol, event_date AS price_date, arg_min(open_price, window_start), max(high_price), min(low_price),
           arg_max(close_price, window_start), CAST(sum(volume) AS BIGINT)
    FROM bars WHERE symbol IN (SELECT symbol FROM known) GROUP BY symbol, event_date
)
SELECT * FROM loaded
UNION ALL
SELECT symbol, price_date, open_price, high_price, low_price, close_price, volume FROM daily_prices d
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.symbol = d.symbol AND l.price_date = d.price_date)
"""
