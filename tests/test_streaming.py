"""Streaming jobs across several micro-batches and a restart equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketspark.operators import reaction
from marketspark.operators import ticks as tick_ops
from marketspark.plans import ticks as jobs
from marketspark.sources.warehouse import Warehouse
from marketspark.streaming import ingest
from tests.helpers import assert_same, duck


def _write_parts(folder: str, table: pa.Table, bounds: list[int], start: int) -> None:
    for i in range(start, len(bounds) - 1):
        offsets = table.column("offset")
        mask = pa.compute.and_(
            pa.compute.greater_equal(offsets, bounds[i]), pa.compute.less(offsets, bounds[i + 1])
        )
        pq.write_table(table.filter(mask), os.path.join(folder, f"part-{i:04d}.parquet"))
        time.sleep(0.05)


def _split_log(source_dir: str, parts: int, first_run: int):
    table = pq.read_table(os.path.join(source_dir, "tick_log.parquet"))
    lo, hi = pa.compute.min(table.column("offset")).as_py(), pa.compute.max(table.column("offset")).as_py()
    step = (hi - lo) // parts + 1
    bounds = [lo + i * step for i in range(parts)] + [hi + 1]
    data_dir = tempfile.mkdtemp(prefix="run-")
    folder = os.path.join(data_dir, "tick_log.parquet")
    os.makedirs(folder)
    _write_parts(folder, table, bounds[: first_run + 1], 0)
    return data_dir, folder, table, bounds


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_across_batches_and_restart_equals_batch(spark, sf01):
    data_dir, folder, table, bounds = _split_log(sf01, parts=5, first_run=2)
    store = tempfile.mkdtemp(prefix="run-")
    ingest.stream_ingest(spark, data_dir, store=store, max_files_per_trigger=1)
    _write_parts(folder, table, bounds, 2)
    bars = ingest.stream_ingest(spark, data_dir, store=store, max_files_per_trigger=1)

    assert _same(bars, jobs.ohlcv_1m(spark, sf01))
    wh = Warehouse(spark, store)
    assert _same(wh.read("stock_latest_prices").select(*tick_ops.QUOTE_COLUMNS), jobs.latest_prices(spark, sf01))
    raw = wh.read("stock_prices_raw").select("symbol", "event_date", "event_time", "price", "volume", "source")
    assert _same(raw, jobs.store_raw_ticks(spark, sf01))
    assert _same(wh.read("tick_rejects").select("seq", "value", "reason"), jobs.tick_rejects(spark, sf01))
    history = tick_ops.collect_history(wh.read("price_history_rows"))
    assert _same(history, jobs.price_history(spark, sf01))


def test_replayed_batch_changes_nothing(spark, sf001):
    store = tempfile.mkdtemp(prefix="run-")
    wh = Warehouse(spark, store)
    parsed = tick_ops.parse_messages(jobs.inputs(spark, sf001).tick_log())
    ingest.add_ticks(wh, parsed, "ticks", 0)
    tables = ("stock_prices_raw", "stock_latest_prices", "tick_rejects", "price_history_rows", "stock_ohlcv_1m")
    snapshot = {name: wh.read(name).collect() for name in tables}
    ingest.add_ticks(wh, parsed, "ticks", 0)
    for name, rows in snapshot.items():
        assert sorted(wh.read(name).collect()) == sorted(rows), name


def test_batch_writes_only_its_own_rows(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    columns = "symbol string, seq long, price double, volume long, event_time timestamp, source string"
    at = dt.datetime(2026, 6, 8, 9)

    def add(stream: str, batch_id: int, *rows: tuple[str, int]) -> None:
        quotes = spark.createDataFrame([(s, seq, float(seq), 1, at, "x") for s, seq in rows], columns)
        wh.add_batch("stock_latest_prices", quotes, stream, batch_id)

    assert wh.read("stock_latest_prices").count() == 0
    add("a", 0, *[(f"S{i}", i) for i in range(100)])
    add("a", 1, ("S1", 200), ("new", 201))
    add("a", 2, ("S1", 300))
    add("a", 2, ("S1", 300))  # replayed
    add("b", 2, ("S2", 1))  # another stream, with an older quote than the table has
    add("b", 3)
    # What a killed write leaves counts as nothing.
    os.makedirs(f"{wh.path('stock_latest_prices')}/stream=b/batch_id=4/_temporary/0")
    rows = spark.read.parquet(wh.path("stock_latest_prices")).where("batch_id > 0")
    assert sorted((r.stream, r.batch_id, r.seq) for r in rows.collect()) == [("a", 1, 200), ("a", 1, 201), ("a", 2, 300), ("b", 2, 1)]
    expected = {f"S{i}": i for i in range(100)} | {"S1": 300, "new": 201}
    assert {r.symbol: r.seq for r in wh.read("stock_latest_prices").collect()} == expected


def test_streams_in_one_store_do_not_add_up(spark, sf001, scratch_dir):
    ingest.stream_ohlcv_1m(spark, sf001, store=scratch_dir)
    assert _same(ingest.stream_ingest(spark, sf001, store=scratch_dir), jobs.ohlcv_1m(spark, sf001))
    history = tick_ops.collect_history(Warehouse(spark, scratch_dir).read("price_history_rows"))
    ingest.stream_price_history(spark, sf001, store=scratch_dir)
    assert _same(ingest.stream_price_history(spark, sf001, store=scratch_dir), history)


def _vector_log(spark, data_dir: str) -> None:
    # Made-up ticks for the test: one symbol, the fifth arrives 25 s early
    # for a bar that the watermark has already passed.
    ticks = [
        (1, "2026-06-15T02:30:10Z", 100, 10),
        (2, "2026-06-15T02:30:40Z", 103, 20),
        (3, "2026-06-15T03:30:00Z", 110, 5),
        (4, "2026-06-15T03:31:00Z", 111, 5),
        (5, "2026-06-15T02:30:05Z", 99, 7),
    ]
    folder = os.path.join(data_dir, "tick_log.parquet")
    os.makedirs(folder)
    for batch in ([1, 2], [3], [4], [5]):
        rows = [t for t in ticks if t[0] in batch]
        values = [json.dumps({"symbol": "AAA", "event_time": e, "price": p, "volume": v}) for _, e, p, v in rows]
        part = pa.table(
            {
                "offset": pa.array([r[0] for r in rows], pa.int64()),
                "partition": pa.array([0] * len(rows), pa.int32()),
                "key": pa.array(["AAA"] * len(rows)),
                "value": pa.array(values),
                "ingest_time": pa.array([None] * len(rows), pa.timestamp("us", tz="UTC")),
            }
        )
        pq.write_table(part, os.path.join(folder, f"part-{batch[0]:04d}.parquet"))
        time.sleep(0.05)


def test_watermark_drops_late_tick_and_default_keeps_it(spark):
    data_dir = tempfile.mkdtemp(prefix="run-")
    _vector_log(spark, data_dir)
    bar = F.col("window_start") == F.lit("2026-06-15 02:30:00").cast("timestamp")
    plain = ingest.stream_ohlcv_1m(spark, data_dir, max_files_per_trigger=1).where(bar).first()
    assert (plain.open_price, plain.high_price, plain.low_price, plain.close_price, plain.volume) == (
        100,
        103,
        99,
        99,
        37,
    )
    bounded = ingest.stream_ohlcv_1m_watermark(spark, data_dir, max_files_per_trigger=1).where(bar).first()
    assert (bounded.open_price, bounded.high_price, bounded.low_price, bounded.close_price, bounded.volume) == (
        100,
        103,
        100,
        103,
        30,
    )


def test_quote_feed_final_rows_equal_lookup(spark, sf01):
    from marketspark.plans import board

    watch = ["KXQ", "ZVB", "NOPE"]
    data_dir, folder, table, bounds = _split_log(sf01, parts=3, first_run=3)
    feed = ingest.stream_quote_feed(spark, data_dir, watchlist=watch, max_files_per_trigger=1)
    assert _same(feed, board.latest_price(spark, sf01, symbols=watch))


def test_standalone_streams_resume_after_restart(spark, sf01):
    data_dir, folder, table, bounds = _split_log(sf01, parts=4, first_run=1)
    stores = {name: tempfile.mkdtemp(prefix="run-") for name in ("messages", "quotes", "history")}

    def run():
        return (
            ingest.read_tick_stream_job(spark, data_dir, store=stores["messages"], max_files_per_trigger=1),
            ingest.stream_latest_prices(spark, data_dir, store=stores["quotes"], max_files_per_trigger=1),
            ingest.stream_price_history(spark, data_dir, store=stores["history"], max_files_per_trigger=1),
        )

    run()
    _write_parts(folder, table, bounds, 1)
    messages, quotes, history = run()
    whole = jobs.inputs(spark, sf01).tick_log().withColumnRenamed("offset", "seq")
    assert _same(messages, whole.select("seq", "partition", "key", "value", "ingest_time"))
    assert _same(quotes, jobs.latest_prices(spark, sf01))
    assert _same(history, jobs.price_history(spark, sf01))


def test_bursts_do_not_depend_on_the_split(spark, sf001, scratch_dir):
    data_dir, folder, table, bounds = _split_log(sf001, parts=4, first_run=2)
    ingest.trading_bursts(spark, data_dir, store=scratch_dir, max_files_per_trigger=1)
    _write_parts(folder, table, bounds, 2)
    found = ingest.trading_bursts(spark, data_dir, store=scratch_dir, max_files_per_trigger=1)
    assert _same(found, ingest.trading_bursts(spark, sf001))
    assert found.agg(F.sum("ticks")).first()[0] == jobs.decode_ticks(spark, sf001).count()


def test_silences_do_not_depend_on_the_split(spark, sf001, scratch_dir):
    data_dir, folder, table, bounds = _split_log(sf001, parts=5, first_run=2)
    ingest.silent_symbols(spark, data_dir, store=scratch_dir, max_files_per_trigger=1)
    _write_parts(folder, table, bounds, 2)
    found = ingest.silent_symbols(spark, data_dir, store=scratch_dir, max_files_per_trigger=1)
    assert found.count() > 0
    assert_same(found, duck(sf001), jobs.SILENT_SYMBOLS_SQL)


def test_silence_ends_with_a_tick_at_the_moment_of_the_alert(spark, scratch_dir):
    """The ticks are made up for the test: 2026-06-08 is a Monday, 2026-06-12 a Friday."""
    folder = os.path.join(scratch_dir, "tick_log.parquet")
    os.makedirs(folder)
    store = os.path.join(scratch_dir, "store")

    def alerts(seq: int, *messages: tuple[str | None, str]) -> list[tuple]:
        rows = []
        for symbol, arrival in messages:
            when = dt.datetime.fromisoformat(f"2026-06-{arrival}+00:00")
            value = json.dumps({"symbol": symbol, "event_time": when.isoformat(), "price": 1.0, "volume": 1})
            rows.append({"offset": seq, "partition": 0, "key": symbol, "value": value, "ingest_time": when})
            seq += 1
        schema = pa.schema(
            [("offset", pa.int64()), ("partition", pa.int32()), ("key", pa.string()), ("value", pa.string())]
            + [("ingest_time", pa.timestamp("us", "UTC"))]
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(folder, f"part-{seq:04d}.parquet"))
        found = ingest.silent_symbols(spark, scratch_dir, store=store)
        times = [F.date_format(c, "dd HH:mm") for c in ("silent_since", "alert_at")]
        return sorted(tuple(r) for r in found.select("symbol", *times).collect())

    # At the alert's very moment BBB is silent, until its tick of that moment arrives.
    assert alerts(0, ("AAA", "08 03:00"), ("BBB", "08 03:00"), ("AAA", "08 03:15")) == [("BBB", "08 03:00", "08 03:15")]
    assert alerts(10, ("BBB", "08 03:15")) == []
    # A rejected message moves the clock; a long silence gives one alert a session.
    first = [("AAA", "08 03:15", "08 03:30"), ("BBB", "08 03:15", "08 03:30")]
    assert alerts(20, (None, "08 07:59")) == first
    second = [(s, "09 02:30", "09 02:45") for s in ("AAA", "BBB")]
    assert alerts(30, (None, "09 06:00")) == sorted(first + second)
    # No session on Saturday, and none whose alert would come after its end.
    friday = [(s, f"{d} 02:30", f"{d} 02:45") for s in ("AAA", "BBB") for d in (10, 11, 12)]
    assert alerts(40, ("CCC", "12 07:50"), (None, "13 12:00")) == sorted(first + second + friday)


@pytest.mark.parametrize("ahead", ["news_raw", "tick_log"])
def test_trades_after_articles_do_not_depend_on_the_faster_stream(spark, sf001, scratch_dir, ahead):
    data_dir, folder, table, bounds = _split_log(sf001, parts=3, first_run=3 if ahead == "tick_log" else 1)
    news = pq.read_table(os.path.join(sf001, "news_raw.parquet"))
    articles = os.path.join(data_dir, "news_raw.parquet")
    os.makedirs(articles)
    half = news.num_rows // 2
    pq.write_table(news.slice(0, half), os.path.join(articles, "part-0.parquet"))
    if ahead == "news_raw":
        pq.write_table(news.slice(half), os.path.join(articles, "part-1.parquet"))
    ingest.news_with_ticks_stream(spark, data_dir, store=scratch_dir, max_files_per_trigger=1)
    if ahead == "news_raw":
        _write_parts(folder, table, bounds, 1)
    else:
        pq.write_table(news.slice(half), os.path.join(articles, "part-1.parquet"))
    found = ingest.news_with_ticks_stream(spark, data_dir, store=scratch_dir, max_files_per_trigger=1)
    assert found.count() > 0
    assert_same(found, duck(sf001), jobs.TRADES_AFTER_ARTICLES_SQL)


def test_trades_after_articles_are_summed_without_pairing_them(spark, scratch_dir):
    # Made up for the test: 40 articles and 500 ticks of one symbol, across two half hours.
    at = F.timestamp_seconds(F.lit(1_780_884_000) + 60 * F.col("id"))
    articles = spark.range(40).select(
        F.concat(F.lit("u"), "id").alias("url"), at.alias("published_at"), at.alias("fetched_at"), F.array(F.lit("aaa")).alias("symbols")
    )
    at = F.timestamp_seconds(F.lit(1_780_884_000) + 10 * F.col("id"))
    ticks = spark.range(500).select(
        F.lit("AAA").alias("symbol"),
        at.alias("event_time"),
        at.alias("ingest_time"),
        ((F.col("id") * 37) % 101).cast("double").alias("price"),
        F.col("id").alias("volume"),
    )
    streams = []
    for name, rows in (("articles", articles), ("ticks", ticks)):
        rows.write.parquet(f"{scratch_dir}/{name}")
        streams.append(spark.readStream.schema(rows.schema).parquet(f"{scratch_dir}/{name}"))
    query = reaction.trades_after_articles(*streams).writeStream.queryName("article_sums").format("memory").trigger(availableNow=True)
    query.option("checkpointLocation", f"{scratch_dir}/checkpoint").start().awaitTermination()
    sums = spark.table("article_sums")
    assert sums.count() <= 80
    near = (F.col("event_time") >= F.col("published_at")) & (F.col("event_time") < F.col("published_at") + F.expr("INTERVAL 30 MINUTES"))
    expected = articles.join(ticks, near).groupBy("url", "published_at", "symbol").agg(
        F.count("*"), F.sum("volume"), F.min("price"), F.max("price")
    )
    assert sorted(map(tuple, reaction.merge_sums(sums).collect())) == sorted(map(tuple, expected.collect()))
