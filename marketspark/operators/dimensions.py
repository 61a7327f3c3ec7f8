"""Warehouse dimensions: insert-if-absent loads with stable surrogate ids.

Each ``new_*`` function returns only the rows to add to a dimension; existing
rows and their ids never change, so a rerun adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.expressions import date_id

# Hash buckets used to number new dimension rows in parallel.
ID_BUCKETS = 64


def max_id(existing: DataFrame, id_col: str) -> Column:
    """The largest id in use (0 when the dimension is empty), as a scalar subquery."""
    return F.coalesce(existing.select(F.max(id_col)).scalar(), F.lit(0))


def assign_ids(rows: DataFrame, keys: Sequence[str], id_col: str, after: Column) -> DataFrame:
    """Number ``rows`` after the id ``after``, without a single-partition sort.

    Rows are hashed into ``ID_BUCKETS`` buckets. The per-bucket counts (one row
    per bucket, a bounded table) give each bucket an offset; a row's id is its
    bucket offset plus its row number inside the bucket, ordered by key. The
    result is deterministic for a given set of rows.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(ID_BUCKETS))
    tagged = rows.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*keys)
    return (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (after + F.col("_offset") + F.row_number().over(within)).cast("int"))
        .drop("_bucket", "_offset")
    )


def new_sectors(sector_list: DataFrame, existing: DataFrame) -> DataFrame:
    names = sector_list.select("sector_name").where(F.col("sector_name").isNotNull()).distinct()
    absent = names.join(existing.select("sector_name"), "sector_name", "left_anti")
    return assign_ids(absent, ["sector_name"], "sector_id", max_id(existing, "sector_id")).select(
        "sector_id", "sector_name"
    )


def listed_companies(listings: DataFrame, sectors: DataFrame) -> DataFrame:
    """Distinct (company_name, exchange) of listings whose sector resolves exactly."""
    resolved = listings.join(sectors.select("sector_name", "sector_id"), "sector_name", "inner")
    return resolved.groupBy("company_name", "exchange").agg(
        F.min("industry").alias("industry"),
        F.min("sector_id").alias("sector_id"),
        F.min("sector_name").alias("sector_name"),
    )


def new_companies(listings: DataFrame, sectors: DataFrame, existing: DataFrame, created_at) -> DataFrame:
    keys = ["company_name", "exchange"]
    absent = listed_companies(listings, sectors).join(existing.select(*keys), keys, "left_anti")
    return assign_ids(absent, keys, "company_id", max_id(existing, "company_id")).select(
        "company_id",
        "company_name",
        "exchange",
        "industry",
        F.col("sector_id").cast("int"),
        "sector_name",
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )


def listed_stocks(listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct listed symbols whose (company_name, exchange) is a company."""
    keys = ["company_name", "exchange"]
    pairs = listings.select("symbol", *keys).where(F.col("symbol").isNotNull()).distinct()
    return pairs.join(companies.select("company_id", *keys), keys, "inner").groupBy("symbol").agg(
        F.min("company_id").alias("company_id"),
        F.min_by("company_name", "company_id").alias("company_name"),
        F.min_by("exchange", "company_id").alias("exchange"),
    )


def new_stocks(listings: DataFrame, companies: DataFrame, existing: DataFrame) -> DataFrame:
    absent = listed_stocks(listings, companies).join(existing.select("symbol"), "symbol", "left_anti")
    return assign_ids(absent, ["symbol"], "stock_id", max_id(existing, "stock_id")).select(
        "stock_id", "symbol", F.col("company_id").cast("int"), "company_name", "exchange"
    )


def stock_directory_from_dims(stocks: DataFrame, companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Full stock rows: symbol, company, exchange, industry, sector and the ids."""
    comp = companies.select("company_id", "industry", "sector_id")
    sect = sectors.select("sector_id", F.col("sector_name").alias("_sector_name"))
    return (
        stocks.join(comp, "company_id", "left")
        .join(sect, "sector_id", "left")
        .select(
            "symbol",
            "company_name",
            "exchange",
            "industry",
            F.col("_sector_name").alias("sector_name"),
            "stock_id",
            "company_id",
            F.col("sector_id").cast("int"),
        )
    )


def known_listings(listings: DataFrame, sector_list: DataFrame) -> DataFrame:
    """The listed stocks the dimension loads accept, without surrogate ids.

    A listing is known when its sector is a configured sector, compared
    exactly.
    """
    configured = sector_list.select("sector_name").distinct()
    return listings.join(configured, "sector_name", "left_semi").select(
        "symbol", "company_name", "exchange", "industry", "sector_name"
    ).distinct()


def calendar_rows(dates: DataFrame, column: str = "d") -> DataFrame:
    d = F.col(column)
    return (
        dates.where(d.isNotNull())
        .select(d.alias("full_date"))
        .distinct()
        .select(
            date_id(F.col("full_date")).alias("date_id"),
            "full_date",
            F.dayofmonth("full_date").alias("day"),
            F.month("full_date").alias("month"),
            F.quarter("full_date").alias("quarter"),
            F.year("full_date").alias("year"),
            (F.weekday("full_date") + 1).alias("day_of_week"),
        )
    )


def new_dates(dates: DataFrame, existing: DataFrame, column: str = "d") -> DataFrame:
    return calendar_rows(dates, column).join(existing.select("date_id"), "date_id", "left_anti")


def new_news_sources(news_sources: DataFrame, existing: DataFrame) -> DataFrame:
    names = news_sources.select("source_name").where(F.col("source_name").isNotNull()).distinct()
    absent = names.join(existing.select("source_name"), "source_name", "left_anti")
    return assign_ids(absent, ["source_name"], "source_id", max_id(existing, "source_id")).select(
        "source_id", "source_name", F.lit(None).cast("string").alias("source_url")
    )


def resolve_stock_ids(symbols: DataFrame, stocks: DataFrame) -> DataFrame:
    """Map upper-cased symbols to stock ids; unknown ones get null."""
    wanted = symbols.select(F.upper("symbol").alias("symbol")).where(F.col("symbol").isNotNull()).distinct()
    return wanted.join(stocks.select("symbol", "stock_id"), "symbol", "left").select(
        "symbol", "stock_id", F.col("stock_id").isNotNull().alias("known")
    )
