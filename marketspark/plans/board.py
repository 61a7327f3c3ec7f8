"""Live board jobs: quotes, histories and market-wide summaries from the tick log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketspark.functions.expressions import clamp_limit
from marketspark.operators import board as board_ops
from marketspark.operators import directory as dir_ops
from marketspark.operators import ticks as tick_ops
from marketspark.plans.common import (
    KNOWN_STOCKS_SQL,
    current_quotes,
    decoded,
    inputs,
    maintained,
    micro_units_sql,
    rounded_ratio_sql,
    written,
)
from marketspark.plans.directory import directory
from marketspark.plans.ticks import DECODED_MESSAGES_SQL
from marketspark.sources.tables import MarketData


def _live(data: MarketData) -> tuple[DataFrame, DataFrame]:
    """The directory, and each symbol's quote with its last prices."""
    wh = maintained(data, "stock_latest_prices", "price_history_rows")
    if wh:
        history = tick_ops.collect_history(wh.read("price_history_rows")).select("symbol", "prices")
        return directory(data), current_quotes(data).join(history, "symbol")
    return directory(data), tick_ops.live_state(decoded(data))


def live_board(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return board_ops.live_board(*_live(inputs(spark, data_dir, store)))


def history_change(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return board_ops.history_change(*_live(inputs(spark, data_dir, store)))


def market_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    data = inputs(spark, data_dir, store)
    return board_ops.market_summary(directory(data), current_quotes(data))


def market_breadth(
    spark: SparkSession, data_dir: str, query: str = "", sector: str = dir_ops.ALL_SECTORS, store: str | None = None
) -> DataFrame:
    stocks, live = _live(inputs(spark, data_dir, store))
    return board_ops.market_breadth(stocks, board_ops.live_board(stocks, live), query, sector)


def volume_leaders(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    data = inputs(spark, data_dir, store)
    quotes = written(current_quotes(data).select("symbol", "volume"), "quotes")
    return board_ops.volume_leaders(directory(data), quotes)


def latest_price(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None, store: str | None = None
) -> DataFrame:
    """Quotes of requested symbols; by default every directory symbol."""
    data = inputs(spark, data_dir, store)
    if symbols is None:
        requested = directory(data).select("symbol")
    else:
        requested = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    return board_ops.latest_price(requested, current_quotes(data))


def list_latest(spark: SparkSession, data_dir: str, k: int | None = None, store: str | None = None) -> DataFrame:
    return board_ops.list_latest(current_quotes(inputs(spark, data_dir, store)), clamp_limit(k, 200, 500))


# Reference SQL (DuckDB) over the input tables, used by the tests.

_LIVE_SQL = f"""
{DECODED_MESSAGES_SQL}, {KNOWN_STOCKS_SQL},
stocks AS (SELECT DISTINCT symbol, exchange FROM known),
quotes AS (
    SELECT symbol, arg_max(price, seq) AS price, arg_max(volume, seq) AS volume,
           arg_max(event_time, seq) AS event_time, arg_max(source, seq) AS source
    FROM ticks GROUP BY symbol
),
newest AS (
    SELECT symbol, seq, price FROM ticks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) <= 40
),
history AS (SELECT symbol, list(price ORDER BY seq) AS h FROM newest GROUP BY symbol),
board AS (
    SELECT s.symbol, q.price, q.volume, h.h[1] AS ref,
           coalesce(list_max(h.h), q.price) AS high, coalesce(list_min(h.h), q.price) AS low,
           q.price - h.h[1] AS change,
           CASE WHEN h.h[1] <> 0 THEN (q.price - h.h[1]) / h.h[1] * 100 END AS change_percent,
           h.h[1] * 1.07 AS ceiling, h.h[1] * 0.93 AS floor,
           CASE WHEN q.price IS NOT NULL THEN 'LIVE' ELSE 'WAITING' END AS status,
           h.h, s.exchange
    FROM stocks s LEFT JOIN quotes q ON q.symbol = s.symbol LEFT JOIN history h ON h.symbol = s.symbol
)"""

LIVE_BOARD_SQL = f"WITH {_LIVE_SQL} SELECT * EXCLUDE (h, exchange) FROM board"

HISTORY_CHANGE_SQL = f"""
WITH {_LIVE_SQL},
ends AS (
    SELECT symbol, coalesce(h[1], price, 0.0) AS first_price, coalesce(h[-1], price, 0.0) AS last_price,
           price IS NOT NULL AS has_data
    FROM board
),
pct AS (
    SELECT *, CASE WHEN first_price = 0 THEN 0.0 ELSE (last_price - first_price) / first_price * 100 END
               AS change_percent
    FROM ends
)
SELECT symbol, first_price, last_price, change_percent, change_percent >= 0 AS positive, has_data FROM pct
"""

MARKET_SUMMARY_SQL = f"""
WITH {_LIVE_SQL}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM stocks) AS tracked_symbols,
       CAST(count(*) AS BIGINT) AS live_symbols,
       CASE WHEN count(price) > 0 THEN {rounded_ratio_sql(f"sum({micro_units_sql('price')})", "count(price) * 1000000", 2)} END
           AS average_price,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
       '{board_ops.SUMMARY_SOURCE}' AS source
FROM quotes
"""

_SHARE = "CAST(floor(({part} * 200 + {whole}) / ({whole} * 2)) AS INTEGER)"

MARKET_BREADTH_SQL = f"""
WITH {_LIVE_SQL},
counts AS (
    SELECT count(*) AS rows, count_if(status = 'LIVE') AS live,
           count_if(status = 'LIVE' AND coalesce(change_percent, 0) > 0) AS bullish,
           count_if(status = 'LIVE' AND coalesce(change_percent, 0) < 0) AS bearish,
           avg(CASE WHEN status = 'LIVE' THEN coalesce(change_percent, 0) END) AS average_change
    FROM board
)
SELECT CAST(rows AS BIGINT) AS tracked, CAST(rows AS BIGINT) AS rows, CAST(live AS BIGINT) AS live,
       CAST(rows - live AS BIGINT) AS waiting, CAST(bullish AS BIGINT) AS bullish, CAST(bearish AS BIGINT) AS bearish,
       average_change,
       {_SHARE.format(part="bullish", whole="greatest(live, 1)")} AS bullish_share,
       {_SHARE.format(part="bearish", whole="greatest(live, 1)")} AS bearish_share,
       {_SHARE.format(part="(rows - live)", whole="greatest(rows, 1)")} AS waiting_share
FROM counts
"""

VOLUME_LEADERS_SQL = f"""
WITH {_LIVE_SQL},
ordered AS (
    SELECT symbol, row_number() OVER (ORDER BY CASE WHEN exchange = 'HOSE' THEN 0 ELSE 1 END, symbol) AS display_rank
    FROM stocks
),
total AS (SELECT coalesce(sum(volume), 0) AS v FROM quotes)
SELECT CAST(row_number() OVER (ORDER BY coalesce(b.volume, 0) DESC, o.display_rank) AS INTEGER) AS rank,
       b.symbol, CAST(coalesce(b.volume, 0) AS BIGINT) AS volume,
       coalesce(b.volume, 0) / greatest((SELECT v FROM total), 1) AS volume_share
FROM board b JOIN ordered o ON o.symbol = b.symbol
WHERE b.status = 'LIVE'
QUALIFY rank <= 8
"""

DIRECTORY_QUOTES_SQL = f"""
WITH {_LIVE_SQL}
SELECT s.symbol, q.price, q.volume, q.event_time,
       CASE WHEN q.symbol IS NOT NULL THEN q.source ELSE '{board_ops.PLACEHOLDER_SOURCE}' END AS source,
       CASE WHEN q.symbol IS NULL THEN '{board_ops.PLACEHOLDER_MESSAGE}' END AS message
FROM stocks s LEFT JOIN quotes q ON q.symbol = s.symbol
"""

QUOTE_PAGE_SQL = f"""
WITH {_LIVE_SQL}
SELECT CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS position, symbol, price, volume, event_time, source
FROM quotes QUALIFY position <= 200
"""
