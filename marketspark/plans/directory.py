"""Listing seed, dimension loads and the stock directory views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import dimensions as dim
from marketspark.operators import directory as dir_ops
from marketspark.plans.common import KNOWN_STOCKS_SQL, current_quotes, inputs, known, newest, run_time, warehouse
from marketspark.plans.ticks import DECODED_MESSAGES_SQL
from marketspark.sources.tables import MarketData
from marketspark.sources.warehouse import Warehouse


def _load_sectors(data: MarketData, wh: Warehouse) -> DataFrame:
    existing = wh.read("dim_sector")
    wh.append("dim_sector", dim.new_sectors(data.sector_list(), existing))
    return wh.read("dim_sector")


def _load_companies(data: MarketData, wh: Warehouse, created_at) -> DataFrame:
    sectors = wh.read("dim_sector")
    existing = wh.read("dim_company")
    wh.append("dim_company", dim.new_companies(data.listings(), sectors, existing, created_at))
    return wh.read("dim_company")


def _load_stocks(data: MarketData, wh: Warehouse) -> DataFrame:
    companies = wh.read("dim_company")
    existing = wh.read("dim_stock")
    wh.append("dim_stock", dim.new_stocks(data.listings(), companies, existing))
    return wh.read("dim_stock")


def seed_dimensions(data: MarketData, wh: Warehouse, created_at) -> DataFrame:
    """Load sectors, companies and stocks in that order; return stock rows with ids."""
    _load_sectors(data, wh)
    _load_companies(data, wh, created_at)
    _load_stocks(data, wh)
    return dim.stock_directory_from_dims(wh.read("dim_stock"), wh.read("dim_company"), wh.read("dim_sector"))


def load_sectors(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Add configured sectors missing from the sector dimension."""
    data = inputs(spark, data_dir)
    return _load_sectors(data, warehouse(spark, store, "dims"))


def _seed_time(data: MarketData, created_at):
    """Run time of a listing load: as given, else midnight after the newest session."""
    return run_time(newest(data.daily_prices(), "price_date"), created_at)


def load_companies(spark: SparkSession, data_dir: str, store: str | None = None, created_at=None) -> DataFrame:
    """Add listed companies whose sector resolves (sectors are loaded first)."""
    data = inputs(spark, data_dir)
    wh = warehouse(spark, store, "dims")
    _load_sectors(data, wh)
    return _load_companies(data, wh, _seed_time(data, created_at))


def load_stocks(spark: SparkSession, data_dir: str, store: str | None = None, created_at=None) -> DataFrame:
    """Add listed symbols whose company resolves: the known stocks."""
    data = inputs(spark, data_dir)
    wh = warehouse(spark, store, "dims")
    _load_sectors(data, wh)
    _load_companies(data, wh, _seed_time(data, created_at))
    return _load_stocks(data, wh)


def seed_listings(spark: SparkSession, data_dir: str, store: str | None = None, created_at=None) -> DataFrame:
    """Load the listing seed into all three dimensions; return the stock directory."""
    data = inputs(spark, data_dir)
    return seed_dimensions(data, warehouse(spark, store, "dims"), _seed_time(data, created_at))


def load_dates(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Add calendar rows for every date the price and news loads touch."""
    data = inputs(spark, data_dir)
    wh = warehouse(spark, store, "dims")
    dates = (
        data.daily_prices().select(F.col("price_date").alias("d"))
        .unionByName(data.minute_bars().select(F.col("event_date").alias("d")))
        .unionByName(data.news_raw().select(F.to_date("published_at").alias("d")))
    )
    wh.append("dim_date", dim.new_dates(dates, wh.read("dim_date")))
    return wh.read("dim_date")


def load_news_sources(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Get or create the id of every configured news source."""
    data = inputs(spark, data_dir)
    wh = warehouse(spark, store, "dims")
    ensure_news_sources(data, wh)
    configured = data.news_sources().select("source_name")
    return wh.read("dim_news_source").join(configured, "source_name", "left_semi")


def ensure_news_sources(data: MarketData, wh: Warehouse) -> DataFrame:
    wh.append("dim_news_source", dim.new_news_sources(data.news_sources(), wh.read("dim_news_source")))
    return wh.read("dim_news_source")


def resolve_stock_ids(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Map every symbol in bars and news to its stock id; unknown ones get null."""
    data = inputs(spark, data_dir)
    stocks = seed_dimensions(data, warehouse(spark, store, "dims"), _seed_time(data, None))
    symbols = data.minute_bars().select("symbol").unionByName(
        data.news_raw().select(F.explode("symbols").alias("symbol"))
    )
    return dim.resolve_stock_ids(symbols, stocks)


def directory(data: MarketData) -> DataFrame:
    return dir_ops.directory(known(data))


def list_stocks(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return dir_ops.list_stocks(directory(inputs(spark, data_dir, store)))


def stock_profile(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None, store: str | None = None
) -> DataFrame:
    """Profiles of requested symbols; by default every symbol seen in ticks."""
    data = inputs(spark, data_dir, store)
    if symbols is None:
        requested = current_quotes(data).select("symbol")
    else:
        requested = data.spark.createDataFrame([(s,) for s in symbols], "symbol string")
    return dir_ops.stock_profile(directory(data), requested)


def display_order(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return dir_ops.display_order(directory(inputs(spark, data_dir, store)))


def search_stocks(
    spark: SparkSession, data_dir: str, query: str = "", sector: str = dir_ops.ALL_SECTORS, store: str | None = None
) -> DataFrame:
    return dir_ops.search_stocks(directory(inputs(spark, data_dir, store)), query, sector)


def list_sectors(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return dir_ops.list_sectors(directory(inputs(spark, data_dir, store)))


# Reference SQL (DuckDB) over the input tables, used by the tests.

DIRECTORY_SQL = f"""
{KNOWN_STOCKS_SQL},
directory AS (
    SELECT symbol, company_name AS name, exchange, sector_name AS sector, industry FROM known
)"""

STOCK_DIRECTORY_SQL = f"""
WITH {DIRECTORY_SQL}
SELECT CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS position, * FROM directory
"""

DISPLAY_ORDER_SQL = f"""
WITH {DIRECTORY_SQL}
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN exchange = 'HOSE' THEN 0 ELSE 1 END, symbol) AS INTEGER)
           AS display_rank, *,
       row_number() OVER (ORDER BY CASE WHEN exchange = 'HOSE' THEN 0 ELSE 1 END, symbol) <= 5 AS featured
FROM directory
"""

ALL_STOCKS_SEARCH_SQL = f"WITH {DIRECTORY_SQL} SELECT * FROM directory"

SECTOR_CHOICES_SQL = f"""
WITH {DIRECTORY_SQL},
ordered AS (
    SELECT sector, row_number() OVER (ORDER BY CASE WHEN exchange = 'HOSE' THEN 0 ELSE 1 END, symbol) AS display_rank
    FROM directory
)
SELECT CAST(row_number() OVER (ORDER BY min(display_rank)) AS INTEGER) AS sector_rank, sector
FROM ordered WHERE sector IS NOT NULL AND sector <> '' GROUP BY sector
"""

TICK_SYMBOL_PROFILES_SQL = f"""
WITH {DECODED_MESSAGES_SQL}, {DIRECTORY_SQL}
SELECT r.symbol, d.name, d.exchange, d.sector, d.industry, d.symbol IS NOT NULL AS found
FROM (SELECT DISTINCT upper(symbol) AS symbol FROM ticks) r LEFT JOIN directory d ON d.symbol = r.symbol
"""

CALENDAR_SQL = """
WITH dates AS (
    SELECT price_date AS d FROM daily_prices
    UNION SELECT event_date FROM minute_bars
    UNION SELECT CAST(timezone('UTC', published_at) AS DATE) FROM news_raw
)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS full_date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year, CAST(isodow(d) AS INTEGER) AS day_of_week
FROM dates WHERE d IS NOT NULL
"""
