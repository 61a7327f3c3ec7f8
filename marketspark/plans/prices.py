"""Price jobs: bar scans and roll-ups, the price ETL into the warehouse, movers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark import schemas
from marketspark.functions.expressions import clamp_limit, parse_list
from marketspark.operators import bars as bar_ops
from marketspark.operators import dimensions as dim
from marketspark.operators import market
from marketspark.plans.common import (
    KNOWN_STOCKS_SQL,
    as_date,
    current_quotes,
    inputs,
    known,
    newest,
    oldest,
    percent_change_sql,
    rounded_ratio_sql,
    run_time,
    scalar,
    warehouse,
)
from marketspark.plans.ticks import DECODED_MESSAGES_SQL
from marketspark.session import shared_dir
from marketspark.sources import writers
from marketspark.sources.tables import MarketData
from marketspark.sources.warehouse import Warehouse, intraday_rows

def _decimal_prices() -> list:
    return [F.col(c).cast(schemas.PRICE).alias(c) for c in market.PRICE_COLUMNS]


def _bar_date(data: MarketData, day) -> dt.date | None:
    return as_date(day) if day is not None else newest(data.minute_bars(), "event_date")


def daily_ohlcv(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return bar_ops.daily_ohlcv(inputs(spark, data_dir, store).minute_bars())


def scan_day_bars(
    spark: SparkSession, data_dir: str, day=None, symbols: str | None = None, store: str | None = None
) -> DataFrame:
    """Every stored bar of bar date ``day`` (default: the newest), oldest first."""
    data = inputs(spark, data_dir, store)
    universe = None if symbols is None else parse_list(symbols)
    return bar_ops.scan_day_bars(data.minute_bars(), _bar_date(data, day), universe)


def intraday_bars(
    spark: SparkSession,
    data_dir: str,
    day=None,
    k: int | None = None,
    symbols: Sequence[str] | None = None,
    store: str | None = None,
) -> DataFrame:
    data = inputs(spark, data_dir, store)
    wanted = None if symbols is None else [s.upper() for s in symbols]
    return bar_ops.intraday_bars(data.minute_bars(), _bar_date(data, day), clamp_limit(k, 120, 500), wanted)


def restrict_universe(
    spark: SparkSession, data_dir: str, symbols: str = " kxq, ZVB,,abcd ", store: str | None = None
) -> DataFrame:
    """Stored bars of a configured symbol list given as settings text."""
    data = inputs(spark, data_dir, store)
    return bar_ops.restrict_symbols(data.minute_bars(), parse_list(symbols))


def _live_inputs(data: MarketData, day, stamp):
    bars = data.minute_bars()
    d = _bar_date(data, day)
    if stamp is None:
        stamp = scalar(bars.where(F.col("event_date") == F.lit(d)).select(F.max("window_end")))
    return bars, current_quotes(data), d, stamp


def append_live_bar(spark: SparkSession, data_dir: str, day=None, stamp=None, store: str | None = None) -> DataFrame:
    """Bar series of ``day`` plus live bars stamped ``stamp``.

    Defaults: the newest bar date, stamped at the end of its last bar.
    """
    bars, quotes, d, t = _live_inputs(inputs(spark, data_dir, store), day, stamp)
    return bar_ops.append_live_bar(bars, quotes, d, t)


def intraday_trend(spark: SparkSession, data_dir: str, day=None, stamp=None, store: str | None = None) -> DataFrame:
    bars, quotes, d, t = _live_inputs(inputs(spark, data_dir, store), day, stamp)
    return bar_ops.intraday_trend(bar_ops.append_live_bar(bars, quotes, d, t))


# Warehouse loads -----------------------------------------------------------


def _known_bars(data: MarketData, first: dt.date, last: dt.date, symbols: str | None) -> DataFrame:
    bars = data.minute_bars().where(F.col("event_date").between(F.lit(first), F.lit(last)))
    bars = bars.join(known(data).select("symbol"), "symbol", "left_semi")
    if symbols is not None:
        bars = bar_ops.restrict_symbols(bars, parse_list(symbols))
    return bars


def _intraday_source(bars: DataFrame, created_at) -> DataFrame:
    """Fact rows keyed (symbol, event_time = window_start); when one key is
    stored under two bar dates, the later bar date wins."""
    ranked = bars.groupBy("symbol", "window_start").agg(
        F.max_by(F.struct(*market.PRICE_COLUMNS, "volume"), "event_date").alias("_b")
    )
    return intraday_rows(
        ranked.select(
            "symbol",
            F.col("window_start").alias("event_time"),
            *[F.col(f"_b.{c}").cast(schemas.PRICE).alias(c) for c in market.PRICE_COLUMNS],
            F.col("_b.volume").alias("volume"),
            F.lit(created_at).cast("timestamp").alias("created_at"),
        )
    )


def _daily_source(bars: DataFrame, created_at) -> DataFrame:
    return bar_ops.daily_ohlcv(bars).select(
        "symbol",
        F.col("event_date").alias("price_date"),
        *_decimal_prices(),
        "volume",
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )


_INTRADAY_MERGE = writers.replace_keeping(["symbol", "event_time"], keep=["created_at"])
_DAILY_MERGE = writers.replace_keeping(["symbol", "price_date"], keep=["created_at"])


def load_bars(data: MarketData, wh: Warehouse, bars: DataFrame, days: DataFrame, created_at) -> DataFrame:
    """Upsert the intraday and daily facts of ``bars`` and the calendar rows of ``days``.

    Returns the bars as loaded: facts of both kinds and any counts come from
    the same rows, computed once.
    """
    wh.append("dim_date", dim.new_dates(days, wh.read("dim_date")))
    shared_dir(data.spark)
    bars = bars.checkpoint()
    wh.upsert("fact_stock_intraday_prices", _intraday_source(bars, created_at), _INTRADAY_MERGE)
    wh.upsert("fact_stock_daily_prices", _daily_source(bars, created_at), _DAILY_MERGE, data.daily_prices())
    return bars


def _price_load(data: MarketData, wh: Warehouse, first, last, created_at, symbols) -> DataFrame:
    """Load the bar dates [first, last]; return per-date counts."""
    days = data.spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("d")
    )
    bars = load_bars(data, wh, _known_bars(data, first, last, symbols), days, created_at)
    counts = bars.groupBy("event_date").agg(
        F.countDistinct("symbol").alias("symbols"), F.count("*").alias("intraday_rows")
    )
    return (
        days.join(counts, days["d"] == counts["event_date"], "left")
        .select(
            F.col("d").alias("run_date"),
            F.coalesce(F.col("symbols"), F.lit(0)).cast("bigint").alias("symbols"),
            F.coalesce(F.col("intraday_rows"), F.lit(0)).cast("bigint").alias("intraday_rows"),
            F.coalesce(F.col("symbols"), F.lit(0)).cast("bigint").alias("daily_rows"),
        )
    )


def price_etl(
    spark: SparkSession,
    data_dir: str,
    day=None,
    created_at=None,
    symbols: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Load one bar date into the intraday and daily facts; report the counts."""
    data = inputs(spark, data_dir)
    d = _bar_date(data, day)
    wh = warehouse(spark, store, "price-etl")
    return _price_load(data, wh, d, d, run_time(d, created_at), symbols)


def price_etl_backfill(
    spark: SparkSession, data_dir: str, first=None, last=None, created_at=None, store: str | None = None
) -> DataFrame:
    """Load every bar date of [first, last] at once, as day-by-day runs would.

    Defaults to the whole span of stored bar dates.
    """
    data = inputs(spark, data_dir)
    bars = data.minute_bars()
    d1 = as_date(first) if first is not None else oldest(bars, "event_date")
    d2 = as_date(last) if last is not None else newest(bars, "event_date")
    wh = warehouse(spark, store, "price-etl")
    return _price_load(data, wh, d1, d2, run_time(d2, created_at), None)


def load_intraday_facts(
    spark: SparkSession, data_dir: str, day=None, created_at=None, store: str | None = None
) -> DataFrame:
    """Upsert one bar date's bars of known stocks into the intraday facts."""
    data = inputs(spark, data_dir)
    d = _bar_date(data, day)
    wh = warehouse(spark, store, "price-etl")
    bars = _known_bars(data, d, d, None)
    wh.upsert("fact_stock_intraday_prices", _intraday_source(bars, run_time(d, created_at)), _INTRADAY_MERGE)
    return wh.read("fact_stock_intraday_prices").drop("event_day")


def load_daily_facts(
    spark: SparkSession, data_dir: str, day=None, created_at=None, store: str | None = None
) -> DataFrame:
    """Upsert one day's daily OHLCV of known stocks into the daily facts."""
    data = inputs(spark, data_dir)
    d = _bar_date(data, day)
    wh = warehouse(spark, store, "price-etl")
    bars = _known_bars(data, d, d, None)
    wh.upsert("fact_stock_daily_prices", _daily_source(bars, run_time(d, created_at)), _DAILY_MERGE, data.daily_prices())
    return wh.read("fact_stock_daily_prices")


# Session analytics -----------------------------------------------------------


def daily_change(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return market.daily_change(inputs(spark, data_dir, store).daily_prices())


def _session_rows(data: MarketData) -> DataFrame:
    """The newest session's daily rows; its date is read from file footers."""
    daily = data.daily_prices()
    return market.latest_session(daily, known(data), newest(daily, "price_date"))


def latest_session(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return _session_rows(inputs(spark, data_dir, store))


def top_gainers(spark: SparkSession, data_dir: str, k: int | None = None, store: str | None = None) -> DataFrame:
    rows = _session_rows(inputs(spark, data_dir, store))
    return market.top_movers(rows, clamp_limit(k, 5, 20), gainers=True)


def top_losers(spark: SparkSession, data_dir: str, k: int | None = None, store: str | None = None) -> DataFrame:
    rows = _session_rows(inputs(spark, data_dir, store))
    return market.top_movers(rows, clamp_limit(k, 5, 20), gainers=False)


def high_volume(spark: SparkSession, data_dir: str, k: int | None = None, store: str | None = None) -> DataFrame:
    rows = _session_rows(inputs(spark, data_dir, store))
    return market.high_volume(rows, clamp_limit(k, 5, 20))


def daily_history(
    spark: SparkSession,
    data_dir: str,
    k: int | None = None,
    symbols: Sequence[str] | None = None,
    store: str | None = None,
) -> DataFrame:
    data = inputs(spark, data_dir, store)
    wanted = None if symbols is None else [s.upper() for s in symbols]
    return market.daily_history(data.daily_prices(), known(data), clamp_limit(k, 30, 365), wanted)



def sector_movers(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per sector on the newest session: stocks, mean change, best and worst stock."""
    data = inputs(spark, data_dir, store)
    return market.sector_movers(_session_rows(data), known(data))

# Reference SQL (DuckDB) over the input tables, used by the tests. Dates
# default as the jobs do: the newest bar date, or the newest price date.

BARS_SQL = """
bars AS (
    SELECT symbol, event_date, timezone('UTC', window_start) AS window_start,
           timezone('UTC', window_end) AS window_end,
           open_price, high_price, low_price, close_price, volume
    FROM minute_bars
)"""

DAILY_OHLCV_SQL = f"""
WITH {BARS_SQL}
SELECT symbol, event_date, arg_min(open_price, window_start) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, window_start) AS close_price,
       CAST(sum(coalesce(volume, 0)) AS BIGINT) AS volume
FROM bars GROUP BY symbol, event_date
"""

DAY_BAR_SCAN_SQL = f"""
WITH {BARS_SQL}
SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS INTEGER) AS bar_rank
FROM bars WHERE event_date = (SELECT max(event_date) FROM minute_bars)
"""

NEWEST_DAY_BARS_SQL = f"""
WITH {BARS_SQL}
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS INTEGER) AS bar_rank
    FROM bars WHERE event_date = (SELECT max(event_date) FROM minute_bars)
) WHERE bar_rank <= 120
"""

UNIVERSE_BARS_SQL = f"""
WITH {BARS_SQL}
SELECT * FROM bars WHERE symbol IN ('KXQ', 'ZVB', 'ABCD')
"""

LIVE_SERIES_SQL = f"""
{DECODED_MESSAGES_SQL}, {BARS_SQL},
quotes AS (SELECT symbol, arg_max(price, seq) AS p FROM ticks GROUP BY symbol),
series AS (
    SELECT *, false AS is_live FROM bars WHERE event_date = (SELECT max(event_date) FROM minute_bars)
),
stamp AS (SELECT max(window_end) AS t FROM series),
last_bar AS (
    SELECT symbol, arg_max(event_date, window_start) AS event_date, arg_max(window_end, window_start) AS window_end,
           arg_max(high_price, window_start) AS high_price, arg_max(low_price, window_start) AS low_price,
           arg_max(close_price, window_start) AS close_price, arg_max(volume, window_start) AS volume
    FROM series GROUP BY symbol
),
live AS (
    SELECT l.symbol, l.event_date, (SELECT t FROM stamp) AS window_start, l.window_end,
           l.close_price AS open_price, greatest(l.high_price, q.p) AS high_price,
           least(l.low_price, q.p) AS low_price, q.p AS close_price, l.volume, true AS is_live
    FROM last_bar l JOIN quotes q ON q.symbol = l.symbol
    WHERE q.p IS NOT NULL AND abs(q.p - l.close_price) > 0.001
),
full_series AS (SELECT * FROM series UNION ALL SELECT * FROM live)"""

LIVE_BAR_SERIES_SQL = f"WITH {LIVE_SERIES_SQL} SELECT * FROM full_series"

INTRADAY_TREND_SQL = f"""
WITH {LIVE_SERIES_SQL}
SELECT symbol, CAST(count(*) AS INTEGER) AS n_bars, min(close_price) AS min_close, max(close_price) AS max_close,
       arg_min(close_price, (is_live, window_start)) AS first_close,
       arg_max(close_price, (is_live, window_start)) AS last_close,
       CASE WHEN arg_max(close_price, (is_live, window_start)) >= arg_min(close_price, (is_live, window_start))
            THEN 'UP' ELSE 'DOWN' END AS trend
FROM full_series GROUP BY symbol
"""

DAILY_CHANGE_SQL = f"""
SELECT symbol, price_date, {percent_change_sql("close_price", "open_price")} AS change_percent FROM daily_prices
"""

SESSION_ROWS_SQL = f"""
{KNOWN_STOCKS_SQL},
session AS (
    SELECT d.symbol, k.company_name AS name, d.price_date,
           CAST(open_price AS DOUBLE) AS open_price, CAST(high_price AS DOUBLE) AS high_price,
           CAST(low_price AS DOUBLE) AS low_price, CAST(close_price AS DOUBLE) AS close_price, volume,
           {percent_change_sql("d.close_price", "d.open_price")} AS change_percent
    FROM daily_prices d JOIN known k ON k.symbol = d.symbol
    WHERE d.price_date = (SELECT max(price_date) FROM daily_prices)
)"""

NEWEST_SESSION_SQL = f"""
WITH {SESSION_ROWS_SQL}
SELECT symbol, name, price_date, open_price, high_price, low_price, close_price, volume FROM session
"""

TOP_GAINERS_SQL = f"""
WITH {SESSION_ROWS_SQL}
SELECT CAST(row_number() OVER (ORDER BY change_percent DESC NULLS LAST, symbol) AS INTEGER) AS rank,
       symbol, name, open_price, close_price, volume, change_percent
FROM session QUALIFY rank <= 5
"""

TOP_LOSERS_SQL = f"""
WITH {SESSION_ROWS_SQL}
SELECT CAST(row_number() OVER (ORDER BY change_percent ASC NULLS LAST, symbol) AS INTEGER) AS rank,
       symbol, name, open_price, close_price, volume, change_percent
FROM session QUALIFY rank <= 5
"""

HIGH_VOLUME_SQL = f"""
WITH {SESSION_ROWS_SQL}
SELECT CAST(row_number() OVER (ORDER BY volume DESC NULLS LAST, symbol) AS INTEGER) AS rank,
       symbol, name, close_price, volume
FROM session QUALIFY rank <= 5
"""

DAILY_HISTORY_SQL = f"""
WITH {KNOWN_STOCKS_SQL}
SELECT * FROM (
    SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY price_date DESC) AS INTEGER) AS rank,
           price_date, CAST(open_price AS DOUBLE) AS open_price, CAST(high_price AS DOUBLE) AS high_price,
           CAST(low_price AS DOUBLE) AS low_price, CAST(close_price AS DOUBLE) AS close_price, volume
    FROM daily_prices WHERE symbol IN (SELECT symbol FROM known)
) WHERE rank <= 30
"""

PRICE_LOAD_COUNTS_SQL = f"""
WITH {KNOWN_STOCKS_SQL},
days AS (
    SELECT CAST(d AS DATE) AS run_date
    FROM generate_series(CAST((SELECT min(event_date) FROM minute_bars) AS TIMESTAMP),
                         CAST((SELECT max(event_date) FROM minute_bars) AS TIMESTAMP), INTERVAL 1 DAY) t(d)
),
counts AS (
    SELECT event_date, count(DISTINCT symbol) AS symbols, count(*) AS intraday_rows
    FROM minute_bars WHERE symbol IN (SELECT symbol FROM known) GROUP BY event_date
)
SELECT run_date, CAST(coalesce(symbols, 0) AS BIGINT) AS symbols,
       CAST(coalesce(intraday_rows, 0) AS BIGINT) AS intraday_rows,
       CAST(coalesce(symbols, 0) AS BIGINT) AS daily_rows
FROM days LEFT JOIN counts ON counts.event_date = days.run_date
"""

NEWEST_DAY_PRICE_LOAD_SQL = f"""
WITH {KNOWN_STOCKS_SQL}
SELECT (SELECT max(event_date) FROM minute_bars) AS run_date,
       CAST(count(DISTINCT symbol) AS BIGINT) AS symbols, CAST(count(*) AS BIGINT) AS intraday_rows,
       CAST(count(DISTINCT symbol) AS BIGINT) AS daily_rows
FROM minute_bars
WHERE event_date = (SELECT max(event_date) FROM minute_bars) AND symbol IN (SELECT symbol FROM known)
"""

INTRADAY_FACTS_SQL = f"""
WITH {KNOWN_STOCKS_SQL}
SELECT symbol, timezone('UTC', window_start) AS event_time,
       CAST(open_price AS DECIMAL(18,6)) AS open_price, CAST(high_price AS DECIMAL(18,6)) AS high_price,
       CAST(low_price AS DECIMAL(18,6)) AS low_price, CAST(close_price AS DECIMAL(18,6)) AS close_price,
       volume, CAST((SELECT max(event_date) FROM minute_bars) + INTERVAL 1 DAY AS TIMESTAMP) AS created_at
FROM minute_bars
WHERE event_date = (SELECT max(event_date) FROM minute_bars) AND symbol IN (SELECT symbol FROM known)
"""

DAILY_FACTS_AFTER_LOAD_SQL = f"""
WITH {KNOWN_STOCKS_SQL},
run AS (SELECT max(event_date) AS d FROM minute_bars),
source AS (
    SELECT symbol, event_date AS price_date,
           CAST(arg_min(open_price, window_start) AS DECIMAL(18,6)) AS open_price,
           CAST(max(high_price) AS DECIMAL(18,6)) AS high_price,
           CAST(min(low_price) AS DECIMAL(18,6)) AS low_price,
           CAST(arg_max(close_price, window_start) AS DECIMAL(18,6)) AS close_price,
           CAST(sum(coalesce(volume, 0)) AS BIGINT) AS volume
    FROM minute_bars
    WHERE event_date = (SELECT d FROM run) AND symbol IN (SELECT symbol FROM known)
    GROUP BY symbol, event_date
)
SELECT d.symbol, d.price_date, d.open_price, d.high_price, d.low_price, d.close_price, d.volume,
       timezone('UTC', d.created_at) AS created_at
FROM daily_prices d
WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.symbol = d.symbol AND s.price_date = d.price_date)
UNION ALL
SELECT s.symbol, s.price_date, s.open_price, s.high_price, s.low_price, s.close_price, s.volume,
       coalesce(timezone('UTC', d.created_at), CAST((SELECT d FROM run) + INTERVAL 1 DAY AS TIMESTAMP)) AS created_at
FROM source s LEFT JOIN daily_prices d ON d.symbol = s.symbol AND d.price_date = s.price_date
"""

SECTOR_MOVERS_SQL = f"""
WITH {SESSION_ROWS_SQL},
sectored AS (
    SELECT s.*, k.sector_name AS sector FROM session s JOIN (SELECT DISTINCT symbol, sector_name FROM known) k
    ON k.symbol = s.symbol
)
SELECT sector, count(*) AS n_stocks,
       CASE WHEN count(change_percent) > 0 THEN {rounded_ratio_sql(
           "sum(CAST(round(change_percent * 10000) AS HUGEINT))", "count(change_percent) * 10000", 4)} END
           AS average_change,
       arg_min(symbol, (-change_percent, symbol)) FILTER (WHERE change_percent IS NOT NULL) AS best_symbol,
       arg_min(symbol, (change_percent, symbol)) FILTER (WHERE change_percent IS NOT NULL) AS worst_symbol
FROM sectored GROUP BY sector
"""
