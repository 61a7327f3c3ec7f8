"""Batch readers for a folder of Parquet tables, each with its declared schema.

A data folder holds one Parquet file or directory per table, named
``<table>.parquet``. Reads never infer a schema, so column pruning and filter
pushdown reach the Parquet scan unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    schema = schemas.INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


class MarketData:
    """The input tables of one data folder, read lazily on access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def tick_log(self) -> DataFrame:
        return self._read("tick_log")

    def minute_bars(self) -> DataFrame:
        return self._read("minute_bars")

    def news_raw(self) -> DataFrame:
        return self._read("news_raw")

    def listings(self) -> DataFrame:
        return self._read("listings")

    def sector_list(self) -> DataFrame:
        return self._read("sector_list")

    def news_sources(self) -> DataFrame:
        return self._read("news_sources")

    def daily_prices(self) -> DataFrame:
        return self._read("daily_prices")

    def predictions(self) -> DataFrame:
        return self._read("predictions")

    def news_facts(self) -> DataFrame:
        return self._read("news_facts")

    def company_reports(self) -> DataFrame:
        return self._read("company_reports")


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], column: str, low: int, high: int, parts: int
) -> DataFrame:
    """Read a table of an existing SQL warehouse (needs its JDBC driver jar).

    ``parts`` tasks read ranges of an integer ``column``, which should spread
    the rows evenly between ``low`` and ``high``.
    """
    return spark.read.jdbc(url, table, column, low, high, parts, properties=properties)
