"""Shared plumbing for the jobs: session settings, inputs, defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import dimensions, ticks
from marketspark.session import configure, run_dir
from marketspark.sources.tables import MarketData
from marketspark.sources.warehouse import MaintainedData, Warehouse
from marketspark.sources.writers import overwrite


def inputs(spark: SparkSession, data_dir: str, store: str | None = None) -> MarketData:
    """The input tables; with ``store``, those that the loads maintain are read from there."""
    configure(spark)
    return MaintainedData(spark, data_dir, Warehouse(spark, store)) if store else MarketData(spark, data_dir)


def warehouse(spark: SparkSession, root: str | None, job: str) -> Warehouse:
    return Warehouse(spark, root or run_dir(spark, job))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write rows that are read more than once to the shared folder, so they are worked out once."""
    path = run_dir(df.sparkSession, name)
    overwrite(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scalar(df: DataFrame):
    """Collect the single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def newest(df: DataFrame, column: str):
    return scalar(df.select(F.max(column)))


def oldest(df: DataFrame, column: str):
    return scalar(df.select(F.min(column)))


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def run_time(day: dt.date | None, value=None) -> dt.datetime:
    """The job's run time: as given, else midnight UTC after ``day``."""
    if value is not None:
        stamp = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
        return stamp if stamp.tzinfo else stamp.replace(tzinfo=dt.timezone.utc)
    base = day or dt.date(1970, 1, 1)
    return dt.datetime.combine(base + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)


def decoded(data: MarketData) -> DataFrame:
    return ticks.decode_ticks(data.tick_log())


def maintained(data: MarketData, *tables: str) -> Warehouse | None:
    """The store that the inputs are read from, if a stream keeps these tables there."""
    wh = data.warehouse if isinstance(data, MaintainedData) else None
    return wh if wh and all(map(wh.exists, tables)) else None


def current_quotes(data: MarketData) -> DataFrame:
    """Current quotes: the table that a stream maintains, else built from the log."""
    wh = maintained(data, "stock_latest_prices")
    if wh:
        return wh.read("stock_latest_prices").select(*ticks.QUOTE_COLUMNS)
    return ticks.latest_prices(decoded(data))


def known(data: MarketData) -> DataFrame:
    """Listed stocks whose sector resolves: the warehouse's known stocks."""
    return dimensions.known_listings(data.listings(), data.sector_list())


# Reference SQL fragments (DuckDB) shared by the tests' reference queries.

KNOWN_STOCKS_SQL = """
known AS (
    SELECT DISTINCT symbol, company_name, exchange, industry, sector_name FROM listings
    WHERE sector_name IN (SELECT sector_name FROM sector_list)
)"""


def percent_change_sql(close: str, open_: str) -> str:
    """(close - open) / open * 100 rounded to 4 decimals, halves away from
    zero, in exact integer arithmetic on micro-units; null when open is 0."""
    c = f"CAST(round(CAST({close} AS DECIMAL(18,6)) * 1000000) AS HUGEINT)"
    o = f"CAST(round(CAST({open_} AS DECIMAL(18,6)) * 1000000) AS HUGEINT)"
    n = f"(({c} - {o}) * 1000000)"
    return (
        f"CASE WHEN {o} <> 0 THEN sign({n}) * sign({o}) * "
        f"((2 * abs({n}) + abs({o})) // (2 * abs({o}))) / 10000.0 END"
    )


def rounded_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """numerator / denominator rounded to ``digits`` decimals, halves away from
    zero, for integer expressions; the result is a DOUBLE."""
    unit = 10**digits
    n = f"(({numerator}) * {unit})"
    d = f"({denominator})"
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) / {unit}.0)"


def micro_units_sql(expr: str) -> str:
    """A price as an exact integer number of millionths."""
    return f"CAST(round(CAST({expr} AS DECIMAL(28,10)) * 1000000) AS HUGEINT)"
