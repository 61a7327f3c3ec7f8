"""The online tables and the star-schema warehouse, as Parquet folders under one root.

Online tables, maintained from the tick log. Each micro-batch of a stream is a
plain Parquet folder, ``stream=<name>/batch_id=<n>``, with the batch's own rows
alone; ``Warehouse.read`` gives a table's current rows by one aggregation per key:

    stock_prices_raw      one tick per (symbol, event_date, millisecond)
    stock_latest_prices   one quote per symbol
    stock_ohlcv_1m        one-minute bars, merged from those of each batch
    bounded_ohlcv_1m      one-minute bars without ticks later than a watermark
    tick_rejects          undecodable messages with a reason
    price_history_rows    the last forty (seq, price) rows per symbol
    tick_slices           ticks added up by symbol and minute, for bursts of trading

Other online tables:

    quote_feed            changed quotes of a watchlist, by batch_id
    quote_feed_state      what the feed last emitted per symbol, for the two newest batches
    raw_news              crawled articles, one per key, by crawl_date

Dimensions are unpartitioned and insert-only. Facts are partitioned by date
so an upsert rewrites only the dates it touches:

    dim_sector, dim_company, dim_stock, dim_date, dim_news_source
    fact_stock_daily_prices        partitioned by price_date
    fact_stock_intraday_prices     partitioned by event_day (UTC date of event_time)
    fact_stock_news                partitioned by fact_date
    fact_stock_predictions         partitioned by prediction_date
    fact_technical_indicators      partitioned by price_date
    price_sketches                 one summary of prices per symbol and date, partitioned by event_date

Dimension and fact tables carry symbols and names rather than joining ids at
read time; the surrogate ids stay stable in the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, DoubleType, IntegerType, LongType, StructField, StructType

from marketspark import schemas
from marketspark.operators import reaction, ticks
from marketspark.operators.dimensions import stock_directory_from_dims
from marketspark.sources import writers
from marketspark.sources.tables import MarketData


def _with(schema: StructType, *fields: StructField) -> StructType:
    return StructType(list(schema.fields) + list(fields))


NEWS_FACT_SCHEMA = StructType(
    [
        StructField("symbol", schemas.StringType()),
        StructField("source_name", schemas.StringType()),
        StructField("published_at", schemas.TimestampType()),
        StructField("title", schemas.StringType()),
        StructField("content", schemas.StringType()),
        StructField("url", schemas.StringType()),
        StructField("sentiment_score", schemas.PRICE),
        StructField("created_at", schemas.TimestampType()),
        StructField("fact_date", DateType()),
    ]
)
INTRADAY_SCHEMA = _with(schemas.INTRADAY_FACTS, StructField("event_day", DateType()))

RAW_TICKS_SCHEMA = StructType([f for f in schemas.TICK.fields if f.name != "seq"] + [StructField("seq", LongType())])
PARTIAL_BARS_SCHEMA = _with(schemas.MINUTE_BARS, *[StructField(n, LongType()) for n in ("first_seq", "last_seq", "n_ticks")])
BOUNDED_BARS_SCHEMA = _with(schemas.MINUTE_BARS, StructField("n_ticks", LongType()))
LATEST_SCHEMA = StructType(
    [
        StructField("symbol", schemas.StringType()),
        StructField("price", DoubleType()),
        StructField("volume", LongType()),
        StructField("event_time", schemas.TimestampType()),
        StructField("source", schemas.StringType()),
        StructField("seq", LongType()),
    ]
)
REJECTS_SCHEMA = _with(schemas.TICK_REJECT, StructField("ingest_date", DateType()))
HISTORY_ROWS_SCHEMA = StructType(
    [StructField("symbol", schemas.StringType()), StructField("seq", LongType()), StructField("price", DoubleType())]
)
_SLICE_END = StructType(
    [StructField("event_time", schemas.TimestampType()), StructField("seq", LongType()), StructField("price", DoubleType())]
)
TICK_SLICES_SCHEMA = StructType(
    [
        StructField("symbol", schemas.StringType()),
        StructField("first", _SLICE_END),
        StructField("last", _SLICE_END),
        StructField("ticks", LongType()),
        StructField("volume", LongType()),
        StructField("high_price", DoubleType()),
        StructField("low_price", DoubleType()),
    ]
)
PRICE_SKETCHES_SCHEMA = StructType(
    [
        StructField("symbol", schemas.StringType()),
        StructField("event_date", DateType()),
        StructField("ticks", LongType()),
        StructField("sketch", BinaryType()),
    ]
)
SILENCE_ALERTS_SCHEMA = StructType(
    [
        StructField("symbol", schemas.StringType()),
        StructField("silent_since", schemas.TimestampType()),
        StructField("alert_at", schemas.TimestampType()),
    ]
)
LAST_ARRIVALS_SCHEMA = StructType(
    [
        StructField("symbol", schemas.StringType()),
        StructField("last", schemas.TimestampType()),
        StructField("clock", schemas.TimestampType()),
        StructField("batch_id", LongType()),
        StructField("slot", IntegerType()),
    ]
)
ARTICLE_TRADES_SCHEMA = StructType(
    [
        StructField("url", schemas.StringType()),
        StructField("published_at", schemas.TimestampType()),
        StructField("symbol", schemas.StringType()),
        StructField("ticks", LongType()),
        StructField("volume", LongType()),
        StructField("low_price", DoubleType()),
        StructField("high_price", DoubleType()),
    ]
)
QUOTE_FEED_SCHEMA = _with(LATEST_SCHEMA, StructField("batch_id", LongType()))
QUOTE_FEED_STATE_SCHEMA = _with(QUOTE_FEED_SCHEMA, StructField("slot", IntegerType()))

RAW_NEWS_SCHEMA = StructType([f for f in schemas.NEWS_RAW.fields if f.name != "fetched_at"])

# Names the folders of a stream's micro-batches.
_STREAM = StructField("stream", schemas.StringType())

TABLES = {
    "raw_news": (RAW_NEWS_SCHEMA, ("crawl_date",)),
    "quote_feed": (QUOTE_FEED_SCHEMA, ("batch_id",)),
    "quote_feed_state": (QUOTE_FEED_STATE_SCHEMA, ("slot",)),
    "last_arrivals": (LAST_ARRIVALS_SCHEMA, ("slot",)),
    "dim_sector": (schemas.DIM_SECTOR, ()),
    "dim_company": (schemas.DIM_COMPANY, ()),
    "dim_stock": (schemas.DIM_STOCK, ()),
    "dim_date": (schemas.DIM_DATE, ()),
    "dim_news_source": (schemas.DIM_NEWS_SOURCE, ()),
    "fact_stock_daily_prices": (schemas.DAILY_PRICES, ("price_date",)),
    "fact_stock_intraday_prices": (INTRADAY_SCHEMA, ("event_day",)),
    "fact_stock_news": (NEWS_FACT_SCHEMA, ("fact_date",)),
    "fact_stock_predictions": (schemas.PREDICTIONS, ("prediction_date",)),
    "fact_technical_indicators": (schemas.TECHNICAL_INDICATORS, ("price_date",)),
    "price_sketches": (PRICE_SKETCHES_SCHEMA, ("event_date",)),
}

# Tables that streams add micro-batches to, and how the rows of all batches give
# the current ones. Rows that a batch or another stream repeats change nothing.
STREAMED = {
    "stock_prices_raw": (RAW_TICKS_SCHEMA, lambda rows: ticks.newest_rows(rows, ["symbol", "event_date", "event_time"])),
    "stock_latest_prices": (LATEST_SCHEMA, lambda rows: ticks.newest_rows(rows, ["symbol"])),
    "stock_ohlcv_1m": (PARTIAL_BARS_SCHEMA, ticks.merge_bars),
    "bounded_ohlcv_1m": (BOUNDED_BARS_SCHEMA, lambda rows: ticks.newest_rows(rows, ["symbol", "window_start"], "n_ticks")),
    "tick_rejects": (REJECTS_SCHEMA, lambda rows: ticks.newest_rows(rows, ["seq"])),
    "tick_slices": (TICK_SLICES_SCHEMA, lambda rows: rows),
    "silence_alerts": (SILENCE_ALERTS_SCHEMA, lambda rows: rows),
    "article_trades": (ARTICLE_TRADES_SCHEMA, reaction.merge_sums),
    "price_history_rows": (HISTORY_ROWS_SCHEMA, lambda rows: ticks.history_rows(rows.dropDuplicates(["symbol", "seq"]))),
}


class Warehouse:
    """Read and write the warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> StructType:
        return TABLES[name][0]

    def partitions(self, name: str) -> tuple[str, ...]:
        return TABLES[name][1]

    def read(self, name: str) -> DataFrame:
        """A table's rows; of a table that streams add to, the current ones."""
        if name not in STREAMED:
            return writers.read_or_empty(self.spark, self.path(name), self.schema(name))
        schema, current = STREAMED[name]
        if not self.exists(name):
            return current(self.spark.createDataFrame([], _with(schema, _STREAM))).drop(_STREAM.name)
        rows = self.spark.read.schema(_with(schema, _STREAM)).parquet(self.path(name))
        return current(rows.select(*schema.fieldNames(), _STREAM.name)).drop(_STREAM.name)

    def exists(self, name: str) -> bool:
        if name in STREAMED:
            return writers.path_exists(self.spark, self.path(name))
        return writers.table_exists(self.spark, self.path(name))

    def append(self, name: str, rows: DataFrame) -> None:
        writers.append_rows(rows.select(*self.schema(name).fieldNames()), self.path(name), self.partitions(name))

    def upsert(self, name: str, rows: DataFrame, merge: writers.Merge, initial: DataFrame | None = None) -> None:
        """Upsert rows; a missing table starts from ``initial`` (default empty)."""
        writers.upsert(
            self.spark, rows, self.path(name), self.schema(name), merge, self.partitions(name), initial
        )

    def add_batch(self, name: str, rows: DataFrame, stream: str, batch_id: int) -> None:
        """Add a stream's micro-batch to a table. A replayed batch replaces its own folder."""
        folder = f"{self.path(name)}/{_STREAM.name}={stream}/batch_id={batch_id}"
        rows.select(*STREAMED[name][0].fieldNames()).write.mode("overwrite").parquet(folder)

    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` has; creates a missing table."""
        if not self.exists(name):
            self.seed(name, self.spark.createDataFrame([], self.schema(name)))
        writers.overwrite_partitions(rows, self.path(name), self.schema(name), self.partitions(name))

    def seed(self, name: str, rows: DataFrame) -> None:
        """Create a table from existing rows when the warehouse does not have it."""
        if not self.exists(name):
            writers.overwrite(rows.select(*self.schema(name).fieldNames()), self.path(name), self.partitions(name))


class MaintainedData(MarketData):
    """Input tables, but as the loads and streams have left them in a warehouse.

    A table that none has written yet is read from the inputs. Bars of the inputs
    go on with those that a stream has built since.
    """

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: Warehouse):
        super().__init__(spark, data_dir)
        self.warehouse = warehouse

    def _kept(self, table: str, name: str) -> DataFrame:
        if not self.warehouse.exists(table):
            return self._read(name)
        return self.warehouse.read(table).select(*schemas.INPUT_TABLES[name].fieldNames())

    def daily_prices(self) -> DataFrame:
        return self._kept("fact_stock_daily_prices", "daily_prices")

    def predictions(self) -> DataFrame:
        return self._kept("fact_stock_predictions", "predictions")

    def news_facts(self) -> DataFrame:
        return self._kept("fact_stock_news", "news_facts")

    def minute_bars(self) -> DataFrame:
        stored = self._read("minute_bars")
        if not self.warehouse.exists("stock_ohlcv_1m"):
            return stored
        return ticks.continue_bars(stored, self.warehouse.read("stock_ohlcv_1m"))

    def listings(self) -> DataFrame:
        names = ("dim_stock", "dim_company", "dim_sector")
        if not all(map(self.warehouse.exists, names)):
            return self._read("listings")
        stocks = stock_directory_from_dims(*map(self.warehouse.read, names))
        return stocks.select(*schemas.LISTINGS.fieldNames())

    def news_raw(self) -> DataFrame:
        if not self.warehouse.exists("raw_news"):
            return self._read("news_raw")
        # One row is kept for each article, so any time of fetching does.
        return self.warehouse.read("raw_news").withColumn("fetched_at", F.col("published_at"))


def news_fact_rows(facts: DataFrame) -> DataFrame:
    """Stored news facts with their partition column, the UTC publish date."""
    if "fact_date" in facts.columns:
        return facts
    return facts.withColumn("fact_date", F.to_date("published_at"))


def intraday_rows(facts: DataFrame) -> DataFrame:
    return facts.withColumn("event_day", F.to_date("event_time"))
