"""Declared schemas of the input tables and of the tables the jobs write.

Every read names its schema: nothing is inferred. Warehouse prices are
decimal(18,6), online prices double, and all times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(18, 6)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw tick messages as read from the keyed log.
TICK_LOG = _schema(
    ("offset", LongType()),
    ("partition", IntegerType()),
    ("key", StringType()),
    ("value", StringType()),
    ("ingest_time", TimestampType()),
)

# One-minute bars as kept in the online store.
MINUTE_BARS = _schema(
    ("symbol", StringType()),
    ("event_date", DateType()),
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("open_price", DoubleType()),
    ("high_price", DoubleType()),
    ("low_price", DoubleType()),
    ("close_price", DoubleType()),
    ("volume", LongType()),
)

NEWS_RAW = _schema(
    ("source", StringType()),
    ("crawl_date", DateType()),
    ("published_at", TimestampType()),
    ("url", StringType()),
    ("title", StringType()),
    ("content", StringType()),
    ("symbols", ArrayType(StringType())),
    ("fetched_at", TimestampType()),
)

LISTINGS = _schema(
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("exchange", StringType()),
    ("industry", StringType()),
    ("sector_name", StringType()),
)

SECTOR_LIST = _schema(("sector_name", StringType()), ("display_rank", IntegerType()))

NEWS_SOURCES = _schema(
    ("source_name", StringType()),
    ("config_position", IntegerType()),
    ("source_url", StringType()),
)

DAILY_PRICES = _schema(
    ("symbol", StringType()),
    ("price_date", DateType()),
    ("open_price", PRICE),
    ("high_price", PRICE),
    ("low_price", PRICE),
    ("close_price", PRICE),
    ("volume", LongType()),
    ("created_at", TimestampType()),
)

PREDICTIONS = _schema(
    ("symbol", StringType()),
    ("prediction_date", DateType()),
    ("target_date", DateType()),
    ("predicted_close", PRICE),
    ("confidence", PRICE),
    ("model_name", StringType()),
    ("model_version", StringType()),
    ("created_at", TimestampType()),
)

NEWS_FACTS = _schema(
    ("symbol", StringType()),
    ("source_name", StringType()),
    ("published_at", TimestampType()),
    ("title", StringType()),
    ("content", StringType()),
    ("url", StringType()),
    ("sentiment_score", PRICE),
    ("created_at", TimestampType()),
)

COMPANY_REPORTS = _schema(
    ("report_id", LongType()),
    ("published_at", TimestampType()),
    ("title", StringType()),
    ("body", StringType()),
)

INPUT_TABLES = {
    "tick_log": TICK_LOG,
    "minute_bars": MINUTE_BARS,
    "news_raw": NEWS_RAW,
    "listings": LISTINGS,
    "sector_list": SECTOR_LIST,
    "news_sources": NEWS_SOURCES,
    "daily_prices": DAILY_PRICES,
    "predictions": PREDICTIONS,
    "news_facts": NEWS_FACTS,
    "company_reports": COMPANY_REPORTS,
}

# Typed ticks after decoding; seq is the log offset (arrival order).
TICK = _schema(
    ("seq", LongType()),
    ("symbol", StringType()),
    ("event_time", TimestampType()),
    ("event_date", DateType()),
    ("price", DoubleType()),
    ("volume", LongType()),
    ("source", StringType()),
)

TICK_REJECT = _schema(("seq", LongType()), ("value", StringType()), ("reason", StringType()))

# Warehouse dimensions.
DIM_SECTOR = _schema(("sector_id", IntegerType()), ("sector_name", StringType()))
DIM_COMPANY = _schema(
    ("company_id", IntegerType()),
    ("company_name", StringType()),
    ("exchange", StringType()),
    ("industry", StringType()),
    ("sector_id", IntegerType()),
    ("sector_name", StringType()),
    ("created_at", TimestampType()),
)
DIM_STOCK = _schema(
    ("stock_id", IntegerType()),
    ("symbol", StringType()),
    ("company_id", IntegerType()),
    ("company_name", StringType()),
    ("exchange", StringType()),
)
DIM_DATE = _schema(
    ("date_id", IntegerType()),
    ("full_date", DateType()),
    ("day", IntegerType()),
    ("month", IntegerType()),
    ("quarter", IntegerType()),
    ("year", IntegerType()),
    ("day_of_week", IntegerType()),
)
DIM_NEWS_SOURCE = _schema(
    ("source_id", IntegerType()),
    ("source_name", StringType()),
    ("source_url", StringType()),
)

TECHNICAL_INDICATORS = _schema(
    ("symbol", StringType()),
    ("price_date", DateType()),
    ("indicator_name", StringType()),
    ("indicator_value", DoubleType()),
)

INTRADAY_FACTS = _schema(
    ("symbol", StringType()),
    ("event_time", TimestampType()),
    ("open_price", PRICE),
    ("high_price", PRICE),
    ("low_price", PRICE),
    ("close_price", PRICE),
    ("volume", LongType()),
    ("created_at", TimestampType()),
)
