"""Jobs over the tick log: decoding, quarantine, bars, quotes, raw ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.expressions import clamp_limit
from marketspark.operators import market
from marketspark.operators import ticks as tick_ops
from marketspark.plans.common import (
    KNOWN_STOCKS_SQL,
    as_date,
    decoded,
    inputs,
    known,
    newest,
    percent_change_sql,
    scalar,
    warehouse,
)
from marketspark.sources import writers
from marketspark.sources.messages import write_kafka, write_message_folder
from marketspark.session import run_dir
from marketspark.sources.tables import MarketData
from marketspark.sources.warehouse import Warehouse


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks of every decodable message, repeats included."""
    return decoded(inputs(spark, data_dir))


def _add_load(data: MarketData, wh: Warehouse, table: str, rows: DataFrame) -> None:
    """Add the rows of a whole log as one batch, numbered by its newest message, so that a rerun replaces it."""
    wh.add_batch(table, rows, "whole-log", newest(data.tick_log(), "offset") or 0)


def tick_rejects(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """File undecodable messages in the quarantine table and return them."""
    data = inputs(spark, data_dir)
    wh = warehouse(spark, store, "tick-rejects")
    parsed = tick_ops.parse_messages(data.tick_log())
    _add_load(data, wh, "tick_rejects", tick_ops.reject_rows(parsed))
    return wh.read("tick_rejects").select("seq", "value", "reason")


def ohlcv_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_ops.ohlcv_1m(decoded(inputs(spark, data_dir)))


def ohlcv_1m_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_ops.ohlcv_1m_event_time(decoded(inputs(spark, data_dir)))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_ops.latest_prices(decoded(inputs(spark, data_dir)))


def store_raw_ticks(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Add the log to the raw tick table (later arrival wins per millisecond key)."""
    data = inputs(spark, data_dir)
    wh = warehouse(spark, store, "raw-ticks")
    _add_load(data, wh, "stock_prices_raw", tick_ops.raw_tick_rows(decoded(data)))
    return wh.read("stock_prices_raw").select("symbol", "event_date", "event_time", "price", "volume", "source")


def publish_ticks(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    kafka_servers: str | None = None,
    topic: str = "stock-prices",
) -> DataFrame:
    """Re-publish typed ticks as keyed JSON messages to a folder or a topic."""
    messages = tick_ops.publish_ticks(decoded(inputs(spark, data_dir)))
    if kafka_servers:
        write_kafka(messages, kafka_servers, topic)
        return messages
    path = folder or run_dir(spark, "published-ticks")
    write_message_folder(messages, path)
    return spark.read.parquet(path).select("seq", "key", "value")


def flag_market_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_ops.flag_market_session(decoded(inputs(spark, data_dir)))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_ops.price_history(decoded(inputs(spark, data_dir)))


def merge_latest(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Quotes up to offset ``cut`` overlaid with quotes after it.

    The default cut is the midpoint between the smallest and largest offset.
    """
    data = inputs(spark, data_dir)
    if cut is None:
        cut = scalar(data.tick_log().select(F.floor((F.min("offset") + F.max("offset")) / 2)))
    return tick_ops.merge_latest_at(decoded(data), -1 if cut is None else int(cut))


def session_movers_from_ticks(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Top gainers of the newest session day, from tick-built bars alone."""
    data = inputs(spark, data_dir)
    bars = tick_ops.ohlcv_1m(decoded(data))
    return market.session_movers_from_ticks(bars, known(data), clamp_limit(k, 5, 20))




def tick_lateness(spark: SparkSession, data_dir: str, bound_seconds: int = tick_ops.WATERMARK_SECONDS) -> DataFrame:
    """Per symbol, how late ticks reach the log and how many a watermark of
    ``bound_seconds`` would drop."""
    data = inputs(spark, data_dir)
    return tick_ops.tick_lateness(tick_ops.parse_messages(data.tick_log()), bound_seconds)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the log delivered more than once."""
    return tick_ops.duplicate_deliveries(inputs(spark, data_dir).tick_log())


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages per ingest date and reason."""
    data = inputs(spark, data_dir)
    return tick_ops.reject_summary(tick_ops.parse_messages(data.tick_log()))

def price_distribution(
    spark: SparkSession, data_dir: str, first_date=None, last_date=None, store: str | None = None
) -> DataFrame:
    """The usual price range of each symbol from ``first_date`` to ``last_date`` (default: all dates).

    Without a store that has them, the daily summaries are made from the tick log
    first; the answer comes from the summaries alone.
    """
    data = inputs(spark, data_dir)
    wh = warehouse(spark, store, "price-sketches")
    if not wh.exists("price_sketches"):
        store_price_sketches(data, wh)
    rows = wh.read("price_sketches")
    if first_date is not None:
        rows = rows.where(F.col("event_date") >= F.lit(as_date(first_date)))
    if last_date is not None:
        rows = rows.where(F.col("event_date") <= F.lit(as_date(last_date)))
    return tick_ops.price_distribution(rows)


def store_price_sketches(data: MarketData, wh: Warehouse) -> None:
    """Summarise the log's prices per symbol and date; a summary replaces that of an earlier run."""
    wh.upsert("price_sketches", tick_ops.price_sketches(decoded(data)), writers.replace_keeping(["symbol", "event_date"]))


# Reference SQL (DuckDB) over the input tables, used by the tests to check the
# jobs above. Times are compared as naive UTC timestamps.

DECODED_MESSAGES_SQL = r"""
fields AS (
    SELECT "offset" AS seq, value,
           CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
    FROM tick_log
),
raw AS (
    SELECT seq, value, is_object,
           CASE WHEN is_object THEN json_extract_string(value, '$.symbol') END AS sym,
           CASE WHEN is_object THEN json_extract_string(value, '$.event_time') END AS et,
           CASE WHEN is_object THEN json_extract_string(value, '$.price') END AS pr,
           CASE WHEN is_object THEN json_extract_string(value, '$.volume') END AS vo,
           CASE WHEN is_object THEN json_exists(value, '$.volume') END AS has_vo,
           CASE WHEN is_object THEN json_extract_string(value, '$.source') END AS so
    FROM fields
),
typed AS (
    SELECT seq, value, is_object, upper(sym) AS symbol,
           CASE WHEN regexp_full_match(et, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(et, '(Z|[+-]\d{2}:?\d{2})$') THEN et
                                                   ELSE et || 'Z' END AS TIMESTAMPTZ)) END AS event_time,
           TRY_CAST(substr(et, 1, 10) AS DATE) AS event_date,
           TRY_CAST(pr AS DOUBLE) AS price,
           has_vo,
           CASE WHEN NOT coalesce(has_vo, false) THEN 0
                WHEN regexp_full_match(vo, '-?\d+') THEN TRY_CAST(vo AS BIGINT)
                ELSE TRY_CAST(trunc(TRY_CAST(vo AS DOUBLE)) AS BIGINT) END AS volume,
           coalesce(so, 'unknown') AS source
    FROM raw
),
parsed AS (
    SELECT *, CASE WHEN NOT is_object THEN 'bad_json'
                   WHEN symbol IS NULL THEN 'missing_symbol'
                   WHEN event_time IS NULL OR event_date IS NULL THEN 'bad_event_time'
                   WHEN price IS NULL THEN 'bad_price'
                   WHEN has_vo AND volume IS NULL THEN 'bad_volume' END AS reason
    FROM typed
),
ticks AS (
    SELECT seq, symbol, event_time, event_date, price, volume, source FROM parsed WHERE reason IS NULL
)"""

DECODE_TICKS_SQL = f"WITH {DECODED_MESSAGES_SQL} SELECT * FROM ticks"

TICK_REJECTS_SQL = f"WITH {DECODED_MESSAGES_SQL} SELECT seq, value, reason FROM parsed WHERE reason IS NOT NULL"

MINUTE_BARS_FROM_TICKS_SQL = f"""
WITH {DECODED_MESSAGES_SQL}
SELECT symbol, arg_min(event_date, seq) AS event_date, date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       arg_min(price, seq) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, seq) AS close_price, CAST(sum(volume) AS BIGINT) AS volume
FROM ticks GROUP BY symbol, date_trunc('minute', event_time)
"""

EVENT_TIME_BARS_SQL = f"""
WITH {DECODED_MESSAGES_SQL}
SELECT symbol, arg_min(event_date, (event_time, seq)) AS event_date, date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       arg_min(price, (event_time, seq)) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, (event_time, seq)) AS close_price, CAST(sum(volume) AS BIGINT) AS volume
FROM ticks GROUP BY symbol, date_trunc('minute', event_time)
"""

LATEST_QUOTES_SQL = f"""
WITH {DECODED_MESSAGES_SQL}
SELECT symbol, arg_max(price, seq) AS price, arg_max(volume, seq) AS volume,
       arg_max(event_time, seq) AS event_time, arg_max(source, seq) AS source
FROM ticks GROUP BY symbol
"""

RAW_TICK_TABLE_SQL = f"""
WITH {DECODED_MESSAGES_SQL}
SELECT symbol, event_date, date_trunc('millisecond', event_time) AS event_time,
       arg_max(price, seq) AS price, arg_max(volume, seq) AS volume, arg_max(source, seq) AS source
FROM ticks GROUP BY symbol, event_date, date_trunc('millisecond', event_time)
"""

MARKET_SESSION_FLAGS_SQL = f"""
WITH {DECODED_MESSAGES_SQL}
SELECT seq, symbol, event_time,
       isodow(event_time + INTERVAL 7 HOUR) <= 5
       AND hour(event_time + INTERVAL 7 HOUR) * 60 + minute(event_time + INTERVAL 7 HOUR) BETWEEN 570 AND 900
       AS in_session
FROM ticks
"""

PRICE_HISTORY_SQL = f"""
WITH {DECODED_MESSAGES_SQL},
newest AS (
    SELECT symbol, seq, price, row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) AS n FROM ticks
)
SELECT symbol, list(price ORDER BY seq) AS prices, CAST(count(*) AS INTEGER) AS n_prices,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM newest WHERE n <= 40 GROUP BY symbol
"""

SESSION_MOVERS_FROM_TICKS_SQL = f"""
WITH {DECODED_MESSAGES_SQL}, {KNOWN_STOCKS_SQL},
bars AS (
    SELECT symbol, arg_min(event_date, seq) AS event_date, date_trunc('minute', event_time) AS window_start,
           arg_min(price, seq) AS open_price, arg_max(price, seq) AS close_price, sum(volume) AS volume
    FROM ticks GROUP BY symbol, date_trunc('minute', event_time)
),
daily AS (
    SELECT b.symbol, b.event_date, arg_min(open_price, window_start) AS open_price,
           arg_max(close_price, window_start) AS close_price, CAST(sum(volume) AS BIGINT) AS volume
    FROM bars b JOIN known k ON k.symbol = b.symbol GROUP BY b.symbol, b.event_date
),
session AS (
    SELECT d.*, k.company_name AS name,
           {percent_change_sql("close_price", "open_price")} AS change_percent
    FROM daily d JOIN known k ON k.symbol = d.symbol
    WHERE d.event_date = (SELECT max(event_date) FROM daily)
)
SELECT CAST(row_number() OVER (ORDER BY change_percent DESC NULLS LAST, symbol) AS INTEGER) AS rank,
       symbol, name, open_price, close_price, volume, change_percent
FROM session QUALIFY rank <= 5
"""

TICK_LATENESS_SQL = f"""
WITH {DECODED_MESSAGES_SQL},
timed AS (
    SELECT p.symbol, p.event_time, timezone('UTC', t.ingest_time) AS ingest_time
    FROM parsed p JOIN tick_log t ON t."offset" = p.seq
    WHERE p.reason IS NULL AND t.ingest_time IS NOT NULL
),
delays AS (SELECT symbol, (epoch_us(ingest_time) - epoch_us(event_time)) / 1000000.0 AS delay FROM timed)
SELECT symbol, count(*) AS n_ticks, count_if(delay > 600) AS late_ticks, max(delay) AS max_delay_seconds,
       count_if(delay > 86400) AS days_late_ticks
FROM delays GROUP BY symbol
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT key, min("offset") AS first_seq, max("offset") AS last_seq, count(*) AS deliveries
FROM tick_log GROUP BY key, value HAVING count(*) > 1
"""

REJECT_SUMMARY_SQL = f"""
WITH {DECODED_MESSAGES_SQL}
SELECT CAST(timezone('UTC', t.ingest_time) AS DATE) AS ingest_date, p.reason, count(*) AS messages
FROM parsed p JOIN tick_log t ON t."offset" = p.seq
WHERE p.reason IS NOT NULL GROUP BY 1, 2
"""

TICK_MESSAGES_SQL = """
SELECT "offset" AS seq, "partition", key, value, timezone('UTC', ingest_time) AS ingest_time FROM tick_log
"""

TRADING_BURSTS_SQL = f"""
WITH {DECODED_MESSAGES_SQL},
pauses AS (
    SELECT *, lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time, seq) AS before FROM ticks
),
numbered AS (
    SELECT *, count(*) FILTER (before IS NULL OR event_time > before + INTERVAL 5 MINUTE)
              OVER (PARTITION BY symbol ORDER BY event_time, seq) AS burst
    FROM pauses
)
SELECT symbol, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS ticks,
       CAST(sum(volume) AS BIGINT) AS volume, arg_min(price, (event_time, seq)) AS open_price,
       max(price) AS high_price, min(price) AS low_price, arg_max(price, (event_time, seq)) AS close_price
FROM numbered GROUP BY symbol, burst
"""

_ARRIVED_TICKS_SQL = f"""
{DECODED_MESSAGES_SQL},
arrived AS (
    SELECT p.*, timezone('UTC', t.ingest_time) AS ingest_time
    FROM parsed p JOIN tick_log t ON t."offset" = p.seq WHERE p.reason IS NULL
)"""

SILENT_SYMBOLS_SQL = f"""
WITH {_ARRIVED_TICKS_SQL},
openings AS (
    SELECT CAST(d AS DATE) + INTERVAL 150 MINUTE AS opening
    FROM (SELECT DISTINCT date_trunc('day', timezone('UTC', ingest_time)) AS d FROM tick_log) WHERE isodow(d) <= 5
),
starts AS (
    SELECT symbol, ingest_time AS silent_since FROM arrived
    UNION
    SELECT symbol, opening FROM (SELECT symbol, min(ingest_time) AS first FROM arrived GROUP BY symbol), openings
    WHERE first <= opening
),
due AS (SELECT *, silent_since + INTERVAL 15 MINUTE AS alert_at FROM starts)
SELECT symbol, silent_since, alert_at FROM due
WHERE isodow(silent_since) <= 5 AND CAST(silent_since AS TIME) >= '02:30:00' AND CAST(alert_at AS TIME) < '08:01:00'
  AND CAST(silent_since AS DATE) = CAST(alert_at AS DATE)
  AND alert_at <= (SELECT max(timezone('UTC', ingest_time)) FROM tick_log)
  AND NOT EXISTS (
    SELECT 1 FROM arrived a
    WHERE a.symbol = due.symbol AND a.ingest_time > due.silent_since AND a.ingest_time <= due.alert_at
  )
"""

TRADES_AFTER_ARTICLES_SQL = f"""
WITH {_ARRIVED_TICKS_SQL},
named AS (
    SELECT DISTINCT url, timezone('UTC', published_at) AS published_at, upper(s.symbol) AS symbol
    FROM news_raw, unnest(symbols) AS s(symbol)
    WHERE s.symbol IS NOT NULL AND fetched_at <= published_at + INTERVAL 7 DAY
)
SELECT url, published_at, symbol, count(*) AS ticks, CAST(sum(volume) AS BIGINT) AS volume,
       min(price) AS low_price, max(price) AS high_price
FROM named JOIN arrived USING (symbol)
WHERE event_time >= published_at AND event_time < published_at + INTERVAL 30 MINUTE
  AND ingest_time <= event_time + INTERVAL 7 DAY
GROUP BY ALL
"""
