"""Review jobs: forecast quality, price reaction to news, indicators, fact checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators import audit, evaluation
from marketspark.plans.common import KNOWN_STOCKS_SQL, inputs, known, warehouse
from marketspark.sources import writers

BACKTEST_WINDOWS = tuple(range(1, 21))
INDICATOR_MERGE = writers.replace_keeping(["symbol", "price_date", "indicator_name"])


def forecast_accuracy(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Score saved forecasts per model version against the closes that followed."""
    data = inputs(spark, data_dir, store)
    return evaluation.forecast_accuracy(data.predictions(), data.daily_prices())


def forecast_backtest(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = BACKTEST_WINDOWS, store: str | None = None
) -> DataFrame:
    """Replay the moving-average forecast for several window lengths, to choose one."""
    data = inputs(spark, data_dir, store)
    return evaluation.forecast_backtest(data.daily_prices(), known(data), windows)


def news_price_reaction(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Price moves across the day of publication, per sentiment score."""
    data = inputs(spark, data_dir, store)
    return evaluation.news_price_reaction(data.news_facts(), data.daily_prices())


def technical_indicators(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert moving averages and relative strength of every known stock; return the table."""
    data = inputs(spark, data_dir, store)
    wh = warehouse(spark, store, "indicators")
    rows = evaluation.technical_indicators(data.daily_prices(), known(data))
    wh.upsert("fact_technical_indicators", rows, INDICATOR_MERGE)
    return wh.read("fact_technical_indicators")


def warehouse_audit(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Count fact rows that break a rule, per table, rule and symbol; changes no table."""
    data = inputs(spark, data_dir, store)
    return audit.warehouse_audit(data.daily_prices(), data.predictions(), data.news_facts(), known(data))


# Reference SQL (DuckDB) over the input tables, used by the tests.

FORECAST_ACCURACY_SQL = """
WITH scored AS (
    SELECT p.*, (SELECT arg_min(d.close_price, d.price_date) FROM daily_prices d
                 WHERE d.symbol = p.symbol AND d.price_date >= p.target_date AND d.close_price IS NOT NULL) AS actual
    FROM predictions p
)
SELECT model_name, model_version, count(*) AS forecasts, count(actual) AS scored,
       avg(CAST(predicted_close - actual AS DOUBLE)) AS mean_error,
       avg(CAST(abs(predicted_close - actual) AS DOUBLE)) AS mean_abs_error,
       avg(CASE WHEN actual <> 0 THEN CAST(abs(predicted_close - actual) AS DOUBLE) / CAST(actual AS DOUBLE) * 100 END)
           AS mean_abs_pct_error,
       avg(CASE WHEN actual IS NOT NULL THEN CAST(confidence AS DOUBLE) END) AS mean_confidence
FROM scored GROUP BY model_name, model_version
"""

FORECAST_BACKTEST_SQL = f"""
WITH {KNOWN_STOCKS_SQL},
history AS (
    SELECT CAST(close_price AS DOUBLE) AS close,
           list(CAST(close_price AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY price_date
                                                   ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS earlier
    FROM daily_prices WHERE close_price IS NOT NULL AND symbol IN (SELECT symbol FROM known)
),
errors AS (
    SELECT n, close, abs(list_avg(list_slice(earlier, greatest(1, len(earlier) - n + 1), len(earlier))) - close) AS error
    FROM history, range(1, 21) r(n) WHERE len(earlier) > 0
)
SELECT CAST(r.n AS INTEGER) AS window_length, count(error) AS targets, avg(error) AS mean_abs_error,
       avg(CASE WHEN close <> 0 THEN error / close * 100 END) AS mean_abs_pct_error
FROM range(1, 21) r(n) LEFT JOIN errors e ON e.n = r.n GROUP BY r.n
"""

NEWS_PRICE_REACTION_SQL = """
WITH articles AS (
    SELECT DISTINCT symbol, url, published_at, sentiment_score,
           CAST(timezone('UTC', published_at) AS DATE) AS day
    FROM news_facts
),
moves AS (
    SELECT a.*,
           (SELECT arg_max(close_price, price_date) FROM daily_prices d
            WHERE d.symbol = a.symbol AND d.price_date < a.day AND close_price IS NOT NULL) AS before,
           (SELECT arg_min(close_price, price_date) FROM daily_prices d
            WHERE d.symbol = a.symbol AND d.price_date > a.day AND close_price IS NOT NULL) AS after
    FROM articles a
)
SELECT sentiment_score, count(*) AS articles,
       count(*) FILTER (before <> 0 AND after IS NOT NULL) AS measured,
       avg(CAST(after - before AS DOUBLE) / CAST(before AS DOUBLE) * 100) FILTER (before <> 0) AS mean_change_percent,
       count(*) FILTER (before <> 0 AND after > before) AS rising
FROM moves GROUP BY sentiment_score
"""

TECHNICAL_INDICATORS_SQL = f"""
WITH {KNOWN_STOCKS_SQL},
closes AS (
    SELECT symbol, price_date, close_price, row_number() OVER w AS n, close_price - lag(close_price) OVER w AS change
    FROM daily_prices WHERE close_price IS NOT NULL AND symbol IN (SELECT symbol FROM known)
    WINDOW w AS (PARTITION BY symbol ORDER BY price_date)
),
sums AS (
    SELECT *, sum(close_price) OVER (w ROWS 4 PRECEDING) AS five, sum(close_price) OVER (w ROWS 19 PRECEDING) AS twenty,
           sum(greatest(change, 0)) OVER (w ROWS 13 PRECEDING) AS gains,
           sum(greatest(-change, 0)) OVER (w ROWS 13 PRECEDING) AS losses
    FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY price_date)
)
SELECT symbol, price_date, 'sma_5', CAST(five AS DOUBLE) / 5 FROM sums WHERE n >= 5
UNION ALL SELECT symbol, price_date, 'sma_20', CAST(twenty AS DOUBLE) / 20 FROM sums WHERE n >= 20
UNION ALL SELECT symbol, price_date, 'rsi_14',
                 CASE WHEN gains + losses = 0 THEN 50 ELSE 100 * CAST(gains AS DOUBLE) / CAST(gains + losses AS DOUBLE) END
          FROM sums WHERE n >= 15
"""

WAREHOUSE_AUDIT_SQL = f"""
WITH {KNOWN_STOCKS_SQL},
news AS (
    SELECT symbol, CAST(timezone('UTC', published_at) AS DATE) AS day, count(*) OVER (PARTITION BY symbol, url) AS copies
    FROM news_facts
),
broken AS (
    SELECT 'daily_prices' AS table_name, 'unknown_stock' AS rule, symbol, price_date AS day FROM daily_prices
    WHERE symbol NOT IN (SELECT symbol FROM known)
    UNION ALL SELECT 'daily_prices', 'missing_value', symbol, price_date FROM daily_prices
    WHERE open_price IS NULL OR close_price IS NULL OR volume IS NULL
    UNION ALL SELECT 'daily_prices', 'zero_open', symbol, price_date FROM daily_prices WHERE open_price = 0
    UNION ALL SELECT 'daily_prices', 'out_of_range', symbol, price_date FROM daily_prices
    WHERE low_price > high_price OR open_price NOT BETWEEN low_price AND high_price
          OR close_price NOT BETWEEN low_price AND high_price
    UNION ALL SELECT 'predictions', 'unknown_stock', symbol, prediction_date FROM predictions
    WHERE symbol NOT IN (SELECT symbol FROM known)
    UNION ALL SELECT 'predictions', 'bad_target', symbol, prediction_date FROM predictions
    WHERE target_date <= prediction_date
    UNION ALL SELECT 'news_facts', 'unknown_stock', symbol, day FROM news WHERE symbol NOT IN (SELECT symbol FROM known)
    UNION ALL SELECT 'news_facts', 'repeated', symbol, day FROM news WHERE copies > 1
)
SELECT table_name, rule, symbol, count(*) AS bad_rows, min(day) AS first_date, max(day) AS last_date
FROM broken GROUP BY table_name, rule, symbol
"""
