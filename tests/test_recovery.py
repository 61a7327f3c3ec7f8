"""Loads after a killed write, upserts over many partitions, and reads of maintained tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketspark import session
from marketspark.operators import market
from marketspark.operators import ticks as tick_ops
from marketspark.plans import board, directory, forecast, prices
from marketspark.sources import writers
from marketspark.sources.warehouse import Warehouse
from marketspark.streaming import ingest
from tests.helpers import spark_rows


@pytest.mark.parametrize(
    "job, table",
    [
        (prices.load_daily_facts, "fact_stock_daily_prices"),
        (forecast.save_predictions, "fact_stock_predictions"),
    ],
)
def test_retry_after_a_killed_first_write(spark, sf001, scratch_dir, job, table):
    os.makedirs(f"{scratch_dir}/retried/{table}/_temporary/0")
    retried = spark_rows(job(spark, sf001, store=f"{scratch_dir}/retried"))
    assert retried == spark_rows(job(spark, sf001, store=f"{scratch_dir}/clean"))


@pytest.mark.parametrize(
    "job, table",
    [
        (directory.load_sectors, "dim_sector"),
        (directory.load_companies, "dim_company"),
        (directory.load_stocks, "dim_stock"),
        (directory.load_dates, "dim_date"),
        (directory.load_news_sources, "dim_news_source"),
    ],
)
def test_dimension_rows_of_a_killed_first_write_are_replaced(spark, sf001, scratch_dir, job, table):
    clean = spark_rows(job(spark, sf001, store=f"{scratch_dir}/clean"))
    # What a killed write leaves: some of its files, and no marker.
    os.makedirs(f"{scratch_dir}/retried/{table}/_temporary/0")
    for name in os.listdir(f"{scratch_dir}/clean/{table}"):
        if name.startswith("part-"):
            shutil.copy(f"{scratch_dir}/clean/{table}/{name}", f"{scratch_dir}/retried/{table}/{name}")
    for _ in range(2):
        assert spark_rows(job(spark, sf001, store=f"{scratch_dir}/retried")) == clean


def test_loads_without_success_markers(spark, sf001, scratch_dir):
    expected = spark_rows(prices.load_daily_facts(spark, sf001, store=f"{scratch_dir}/marked"))
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        assert spark_rows(prices.load_daily_facts(spark, sf001, store=f"{scratch_dir}/unmarked")) == expected
        rows, path = spark.range(10), f"{scratch_dir}/numbers"
        merge = writers.replace_keeping(["id"])
        for part in (rows, rows.select(F.col("id") + 10)):
            writers.upsert(spark, part.toDF("id"), path, rows.schema, merge)
        assert writers.read_or_empty(spark, path, rows.schema).count() == 20
    finally:
        hadoop.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_unreadable_table_is_an_error(spark, sf001, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    os.makedirs(wh.path("dim_sector"))
    for name in ("_SUCCESS", "part-0.parquet"):
        with open(f"{wh.path('dim_sector')}/{name}", "w") as f:
            f.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        wh.read("dim_sector").collect()


def test_upsert_over_two_thousand_partitions(spark, scratch_dir):
    rows = spark.range(2100).select(
        "id", (F.col("id") % 100).cast("int").alias("day"), (F.col("id") / 100).cast("int").alias("hour"), F.lit(1).alias("v")
    )
    path, by = f"{scratch_dir}/table", ["day", "hour"]
    merge = writers.replace_keeping(["id"])
    writers.upsert(spark, rows, path, rows.schema, merge, by)
    untouched = os.listdir(f"{path}/day=7/hour=3")
    changed = rows.where("id != 307").withColumn("v", F.lit(2))
    writers.upsert(spark, changed, path, rows.schema, merge, by)
    assert os.listdir(f"{path}/day=7/hour=3") == untouched
    assert sorted(spark_rows(writers.read_or_empty(spark, path, rows.schema).groupBy("v").count())) == [(1, 1), (2, 2099)]


def test_queries_read_what_loads_wrote(spark, sf001, scratch_dir):
    prices.price_etl(spark, sf001, store=scratch_dir)
    loaded = Warehouse(spark, scratch_dir).read("fact_stock_daily_prices").select(F.max("price_date")).first()[0]
    assert prices.latest_session(spark, sf001, store=scratch_dir).select(F.max("price_date")).first()[0] == loaded
    assert prices.top_gainers(spark, sf001, store=scratch_dir).count() > 0
    ingest.stream_latest_prices(spark, sf001, store=scratch_dir)
    assert spark_rows(board.list_latest(spark, sf001, store=scratch_dir)) == spark_rows(board.list_latest(spark, sf001))


def test_forecast_window(spark, sf001):
    sizes = {n: forecast.forecast_close(spark, sf001, n=n).select(F.max("n_closes")).first()[0] for n in (None, 3)}
    assert sizes == {None: 5, 3: 3}


def _decode(spark, **fields):
    # Made-up messages with one odd field each.
    import json

    body = {"symbol": "A", "event_time": "2026-06-08T09:00:00", "price": 1.5} | fields
    after = body.pop("after", "")
    rows = spark.createDataFrame([(1, json.dumps(body) + after)], "seq long, value string")
    return tick_ops.parse_messages(rows).first()


def test_strict_decoding(spark):
    assert _decode(spark).reason is None
    assert _decode(spark, after=" {} ").reason == "bad_json"
    assert _decode(spark, after=" and more").reason == "bad_json"
    assert _decode(spark, extra={"a": "}{"}).reason is None
    assert _decode(spark, extra={"a": "}{"}, after=" {}").reason == "bad_json"
    assert _decode(spark, volume=None).reason == "bad_volume"
    assert _decode(spark, extra=float("nan")).reason == "bad_json"
    assert _decode(spark, price="1.5d").reason == "bad_price"
    assert _decode(spark, volume="7d").reason == "bad_volume"
    assert _decode(spark, volume="12345678901234567.9").volume == 12345678901234567
    assert _decode(spark, event_time="2026-06-08T09:00:00+07").event_time == dt.datetime(2026, 6, 8, 2)


def test_large_prices_have_a_change(spark):
    rows = spark.createDataFrame([("A", 4e12, 5e12), ("B", 0.0000001, 0.0000002)], "symbol string, o double, c double")
    found = rows.select(market.percent_change(F.col("c"), F.col("o"))).collect()
    assert [r[0] for r in found] == [25.0, 100.0]


def test_quote_feed_emits_changes_only(spark, scratch_dir):
    # Made-up messages: a change, a repeated delivery in a later file, then another change.
    schema = "offset long, partition int, key string, value string, ingest_time timestamp"
    message = '{"symbol": "A", "event_time": "2026-06-08T09:00:0%d", "price": %d}'
    at = dt.datetime(2026, 6, 8, 9)
    for i, second in enumerate((1, 1, 2)):
        row = (i, 0, "A", message % (second, second), at)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/log")
        wh = Warehouse(spark, f"{scratch_dir}/store")
        stream = ingest.read_tick_stream(spark, f"{scratch_dir}/log")
        # another stream maintains the same store's quotes
        ingest.start_quotes(stream, wh, {"availableNow": True}).awaitTermination()
        watched = spark.createDataFrame([("a",)], "symbol string")
        ingest.start_quote_feed(stream, watched, wh, {"availableNow": True}).awaitTermination()
    assert [(r.batch_id, r.price) for r in wh.read("quote_feed").orderBy("batch_id").collect()] == [(0, 1.0), (2, 2.0)]


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    unset = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(unset)


def test_dimension_loads_keep_their_ids(spark, sf001, scratch_dir):
    for job in (directory.load_companies, directory.load_news_sources, directory.resolve_stock_ids):
        first = spark_rows(job(spark, sf001, store=scratch_dir))
        assert first and spark_rows(job(spark, sf001, store=scratch_dir)) == first
    names = {r.source_name for r in spark.read.parquet(f"{sf001}/news_sources.parquet").collect()}
    assert {r.source_name for r in directory.load_news_sources(spark, sf001, store=scratch_dir).collect()} == names
