"""Streaming ingestion: raw ticks, quotes, bars, history and a quote feed.

Each job reads the tick stream with a declared schema, keeps its progress in a
checkpoint folder and writes through ``foreachBatch`` sinks that are
idempotent: a replayed micro-batch replaces the Parquet folder of its first attempt.

* A batch is parsed once and adds only rows of its own: its raw ticks, rejects,
  quotes, last prices and the bars of its ticks.
* Readers merge the batches by arrival order ``seq``. Bars of several batches add
  up, however late a tick is, so the stream keeps no state for them.
* Only bars with a watermark come from a stateful aggregation in update mode,
  which drops what is later and lets go of finished bars.

``start_*`` functions start a query and return it; the ``(spark, data_dir)``
jobs run the whole tick log with ``availableNow`` and return the result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketspark.operators import board as board_ops
from marketspark.operators import bursts, reaction, silence
from marketspark.operators import ticks as tick_ops
from marketspark.operators.directory import directory
from marketspark.operators.dimensions import known_listings
from marketspark.plans.common import inputs, warehouse
from marketspark.schemas import NEWS_RAW
from marketspark.sources.tables import table_path
from marketspark.sources.tick_stream import read_table_stream, read_tick_stream
from marketspark.sources.warehouse import Warehouse

REJECTS, RAW_TICKS, QUOTES, HISTORY = "tick_rejects", "stock_prices_raw", "stock_latest_prices", "price_history_rows"
BARS, BOUNDED_BARS, SLICES = "stock_ohlcv_1m", "bounded_ohlcv_1m", "tick_slices"
ALERTS, ARTICLE_TRADES = "silence_alerts", "article_trades"
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (on local disk, checkpointed)
    unless the session already chose a state store."""
    if not spark.conf.get(_STATE_PROVIDER, None) or "HDFSBacked" in spark.conf.get(_STATE_PROVIDER):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)


def _checkpoint(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/_checkpoints/{name}"


def _start(stream: DataFrame, wh: Warehouse, name: str, fn: Callable, mode: str, trigger: dict) -> StreamingQuery:
    return (
        stream.writeStream.queryName(f"{name}-{abs(hash(wh.root)) % 10**8}")
        .outputMode(mode)
        .option("checkpointLocation", _checkpoint(wh, name))
        .foreachBatch(fn)
        .trigger(**trigger)
        .start()
    )


def add_ticks(wh: Warehouse, parsed: DataFrame, stream: str, batch_id: int) -> None:
    """Add one batch of parsed messages to rejects, raw ticks, quotes, histories and bars."""
    parsed = parsed.persist()
    try:
        good = parsed.where(F.col("reason").isNull()).select(*tick_ops.TICK_COLUMNS)
        wh.add_batch(REJECTS, tick_ops.reject_rows(parsed), stream, batch_id)
        wh.add_batch(RAW_TICKS, tick_ops.raw_tick_rows(good), stream, batch_id)
        wh.add_batch(QUOTES, tick_ops.latest_with_seq(good), stream, batch_id)
        wh.add_batch(HISTORY, tick_ops.history_rows(good), stream, batch_id)
        wh.add_batch(BARS, tick_ops.partial_bars(good), stream, batch_id)
    finally:
        parsed.unpersist()


# Queries -------------------------------------------------------------------


def _decoded(stream: DataFrame) -> DataFrame:
    return tick_ops.decode_ticks(stream)


def start_tick_tables(stream: DataFrame, wh: Warehouse, trigger: dict) -> StreamingQuery:
    """Rejects, raw ticks, quotes, histories and bars from the message stream, parsed once."""
    name = "tick-tables"
    add = lambda batch, batch_id: add_ticks(wh, batch, name, batch_id)
    return _start(tick_ops.parse_messages(stream), wh, name, add, "append", trigger)


def _start_table(
    stream: DataFrame, wh: Warehouse, trigger: dict, name: str, table: str, rows: Callable[[DataFrame], DataFrame]
) -> StreamingQuery:
    """Keep one table current with the rows that each batch of decoded ticks gives."""
    add = lambda batch, batch_id: wh.add_batch(table, rows(batch), name, batch_id)
    return _start(_decoded(stream), wh, name, add, "append", trigger)


def start_bars(stream: DataFrame, wh: Warehouse, trigger: dict) -> StreamingQuery:
    """One-minute bars that take in every tick, however late."""
    return _start_table(stream, wh, trigger, "bars", BARS, tick_ops.partial_bars)


def start_quotes(stream: DataFrame, wh: Warehouse, trigger: dict) -> StreamingQuery:
    return _start_table(stream, wh, trigger, "quotes", QUOTES, tick_ops.latest_with_seq)


def start_history(stream: DataFrame, wh: Warehouse, trigger: dict) -> StreamingQuery:
    return _start_table(stream, wh, trigger, "history", HISTORY, tick_ops.history_rows)


def start_tick_slices(stream: DataFrame, wh: Warehouse, trigger: dict) -> StreamingQuery:
    """Ticks added up by symbol and minute, from which bursts of trading are joined."""
    return _start_table(stream, wh, trigger, "slices", SLICES, bursts.tick_slices)


def start_bounded_bars(stream: DataFrame, wh: Warehouse, trigger: dict, watermark: str) -> StreamingQuery:
    """One-minute bars without the ticks that come later than ``watermark``."""
    ticks = _decoded(stream).withWatermark("event_time", watermark)
    bars = ticks.groupBy("symbol", F.window("event_time", "1 minute").alias("_w")).agg(
        F.min_by("event_date", "seq").alias("event_date"),
        F.min_by("price", "seq").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "seq").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_ticks"),
    )
    bars = bars.select("*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"))
    name = "bounded-bars"
    return _start(bars, wh, name, lambda b, i: wh.add_batch(BOUNDED_BARS, b, name, i), "update", trigger)


def start_quote_feed(stream: DataFrame, watchlist: DataFrame, wh: Warehouse, trigger: dict) -> StreamingQuery:
    """Emit, per batch, the new quote of each watched symbol whose quote changed.

    The feed compares with what it emitted itself, so other streams may keep
    their tables in the same store. What it has emitted up to each of the two
    newest batches is kept, so a replayed batch compares with the one before it
    and emits the same rows again.
    """
    watched = watchlist.select(F.upper("symbol").alias("symbol")).distinct()
    ticks = _decoded(stream).join(watched, "symbol", "left_semi")
    quote = F.struct(*tick_ops.QUOTE_COLUMNS[1:])

    def emit(batch: DataFrame, batch_id: int) -> None:
        before = wh.read("quote_feed_state").where(
            (F.col("slot") == (batch_id - 1) % 2) & (F.col("batch_id") == batch_id - 1)
        )
        fresh = tick_ops.latest_with_seq(batch).select("symbol", "seq", quote.alias("new"))
        both = fresh.join(before.select("symbol", F.col("seq").alias("old_seq"), quote.alias("old")), "symbol", "full")
        columns = ["symbol", "seq", "quote.*", F.lit(batch_id).cast("long").alias("batch_id")]
        changed = both.where(F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old")))
        wh.replace_partitions("quote_feed", changed.withColumnRenamed("new", "quote").select(*columns))
        state = both.select(
            "symbol", F.coalesce("seq", "old_seq").alias("seq"), F.coalesce("new", "old").alias("quote")
        ).select(*columns, F.lit(batch_id % 2).alias("slot"))
        # Spark can't overwrite a table that it reads, though in another partition.
        wh.replace_partitions("quote_feed_state", state.checkpoint())

    return _start(ticks, wh, "quote-feed", emit, "append", trigger)


def start_silence_alerts(stream: DataFrame, wh: Warehouse, trigger: dict, minutes: int) -> StreamingQuery:
    """Raise an alert for each symbol that stops ticking for ``minutes`` during a session.

    The newest arrival of any message is the clock, so a symbol needs no tick of its
    own for its alert. Messages have to come in order of their arrival time. An alert is
    raised once the clock has passed it: a tick at that very moment may still follow.
    Each symbol's last arrival is kept for the two newest batches, so a replayed batch
    starts from the one before it and raises the same alerts.
    """
    name = "silence"
    parsed = tick_ops.parse_messages(stream).select("symbol", "ingest_time", "reason")

    def watch(batch: DataFrame, batch_id: int) -> None:
        before = wh.read("last_arrivals").where(
            (F.col("slot") == (batch_id - 1) % 2) & (F.col("batch_id") == batch_id - 1)
        )
        batch = batch.persist()
        try:
            times = batch.select(F.col("ingest_time").alias("t")).union(before.select("clock"))
            clock = F.timestamp_micros(F.lit(times.agg(F.max(F.unix_micros("t"))).first()[0]).cast("long"))
            minutes_seen = silence.tick_minutes(batch.where("reason IS NULL"))
            alerts = silence.silences(silence.pauses(minutes_seen, before, clock), minutes)
            wh.add_batch(ALERTS, alerts, name, batch_id)
            last = minutes_seen.select("symbol", "last").union(before.select("symbol", "last"))
            state = last.groupBy("symbol").agg(F.max("last").alias("last")).select(
                "symbol",
                "last",
                clock.alias("clock"),
                F.lit(batch_id).cast("long").alias("batch_id"),
                F.lit(batch_id % 2).alias("slot"),
            )
            # Spark can't overwrite a table that it reads, though in another partition.
            wh.replace_partitions("last_arrivals", state.checkpoint())
        finally:
            batch.unpersist()

    return _start(parsed, wh, name, watch, "append", trigger)


def start_article_trades(articles: DataFrame, messages: DataFrame, wh: Warehouse, trigger: dict) -> StreamingQuery:
    """Collect the trades that follow each article, whichever of the two streams is ahead."""
    ticks = tick_ops.parse_messages(messages).where("reason IS NULL")
    trades = reaction.trades_after_articles(articles, ticks)
    name = "article-trades"
    add = lambda batch, batch_id: wh.add_batch(ARTICLE_TRADES, batch, name, batch_id)
    return _start(trades, wh, name, add, "append", trigger)


# Whole-log jobs ------------------------------------------------------------

_ALL = {"availableNow": True}


def _open(spark: SparkSession, data_dir: str, store: str | None, name: str) -> tuple[Warehouse, str]:
    inputs(spark, data_dir)
    _prepare(spark)
    wh = warehouse(spark, store, name)
    return wh, table_path(data_dir, "tick_log")


def read_tick_stream_job(
    spark: SparkSession, data_dir: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Copy the tick log through a checkpointed stream into a message table."""
    wh, log = _open(spark, data_dir, store, "tick-stream")
    sink = f"{wh.root}/tick_messages"
    q = (
        read_tick_stream(spark, log, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", _checkpoint(wh, "tick-messages"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(sink).select("seq", "partition", "key", "value", "ingest_time")


def stream_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep raw ticks, rejects, quotes, histories and bars current; return the bars."""
    wh, log = _open(spark, data_dir, store, "ingest")
    start_tick_tables(read_tick_stream(spark, log, max_files_per_trigger), wh, _ALL).awaitTermination()
    return wh.read(BARS)


def stream_ohlcv_1m(
    spark: SparkSession, data_dir: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    wh, log = _open(spark, data_dir, store, "bars")
    start_bars(read_tick_stream(spark, log, max_files_per_trigger), wh, _ALL).awaitTermination()
    return wh.read(BARS)


def stream_ohlcv_1m_watermark(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    max_files_per_trigger: int | None = None,
    watermark: str = "10 minutes",
) -> DataFrame:
    wh, log = _open(spark, data_dir, store, "bars-watermark")
    start_bounded_bars(read_tick_stream(spark, log, max_files_per_trigger), wh, _ALL, watermark).awaitTermination()
    return wh.read(BOUNDED_BARS).select(*tick_ops.BAR_COLUMNS)


def stream_latest_prices(
    spark: SparkSession, data_dir: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    wh, log = _open(spark, data_dir, store, "quotes")
    start_quotes(read_tick_stream(spark, log, max_files_per_trigger), wh, _ALL).awaitTermination()
    return wh.read(QUOTES).select(*tick_ops.QUOTE_COLUMNS)


def stream_price_history(
    spark: SparkSession, data_dir: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    wh, log = _open(spark, data_dir, store, "history")
    start_history(read_tick_stream(spark, log, max_files_per_trigger), wh, _ALL).awaitTermination()
    return tick_ops.collect_history(wh.read(HISTORY))


def trading_bursts(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: int = bursts.GAP_SECONDS,
    store: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Split each symbol's trading into bursts, in which ticks are at most ``gap_seconds`` apart."""
    wh, log = _open(spark, data_dir, store, "bursts")
    start_tick_slices(read_tick_stream(spark, log, max_files_per_trigger), wh, _ALL).awaitTermination()
    return bursts.trading_bursts(wh.read(SLICES), gap_seconds)


def silent_symbols(
    spark: SparkSession,
    data_dir: str,
    minutes: int = silence.SILENCE_MINUTES,
    store: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Alerts for symbols that sent no tick for ``minutes`` during a trading session.

    Adds the alerts due at the very end of the log, which the stream raises with the next message.
    """
    wh, log = _open(spark, data_dir, store, "silence")
    start_silence_alerts(read_tick_stream(spark, log, max_files_per_trigger), wh, _ALL, minutes).awaitTermination()
    newest = wh.read("last_arrivals").groupBy("symbol").agg(F.max_by(F.struct("last", "clock"), "batch_id").alias("_s"))
    now = newest.select(
        "symbol",
        F.col("_s.last").alias("since"),
        (F.col("_s.clock") + F.expr("INTERVAL 1 MICROSECOND")).alias("until"),
        F.col("_s.clock").alias("checked"),
    )
    return wh.read(ALERTS).union(silence.silences(now, minutes))


def news_with_ticks_stream(
    spark: SparkSession, data_dir: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """How each named stock traded in the half hour after an article, from both streams."""
    wh, log = _open(spark, data_dir, store, "article-trades")
    articles = read_table_stream(spark, table_path(data_dir, "news_raw"), NEWS_RAW, max_files_per_trigger)
    messages = read_tick_stream(spark, log, max_files_per_trigger)
    start_article_trades(articles, messages, wh, _ALL).awaitTermination()
    return wh.read(ARTICLE_TRADES)


def stream_quote_feed(
    spark: SparkSession,
    data_dir: str,
    watchlist: list[str] | None = None,
    store: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Emit changed quotes of a watchlist (default: every listed symbol) and
    return the last emitted quote per watched symbol, with placeholders."""
    wh, log = _open(spark, data_dir, store, "quote-feed")
    data = inputs(spark, data_dir)
    if watchlist is None:
        watched = directory(known_listings(data.listings(), data.sector_list())).select("symbol")
    else:
        watched = spark.createDataFrame([(s,) for s in watchlist], "symbol string")
    start_quote_feed(read_tick_stream(spark, log, max_files_per_trigger), watched, wh, _ALL).awaitTermination()
    feed = wh.read("quote_feed")
    last = feed.groupBy("symbol").agg(
        F.max_by(F.struct(*tick_ops.QUOTE_COLUMNS[1:]), "seq").alias("_q")
    ).select("symbol", *[F.col(f"_q.{c}").alias(c) for c in tick_ops.QUOTE_COLUMNS[1:]])
    return board_ops.latest_price(watched, last)
