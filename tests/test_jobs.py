"""Whole jobs with writes: reruns, precedence, upserts and backfills."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from marketspark import schemas
from marketspark.plans import directory, forecast, prices
from marketspark.sources.tables import read_table


def _folder(spark, source_dir: str, **replace) -> str:
    """A new data folder: the tables of ``source_dir`` with some replaced."""
    target = tempfile.mkdtemp(prefix="run-")
    for name, schema in schemas.INPUT_TABLES.items():
        if name in replace:
            rows = replace[name]
            df = rows if hasattr(rows, "write") else spark.createDataFrame(rows, schema)
        else:
            df = read_table(spark, source_dir, name)
        df.write.mode("overwrite").parquet(os.path.join(target, f"{name}.parquet"))
    return target


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dimension_seed_is_idempotent(spark, sf001):
    store = tempfile.mkdtemp(prefix="run-")
    first = directory.seed_listings(spark, sf001, store=store).collect()
    second = directory.seed_listings(spark, sf001, store=store).collect()
    assert sorted(first) == sorted(second)
    ids = [r.stock_id for r in first]
    assert len(ids) == len(set(ids)) and min(ids) >= 1
    known = directory.list_stocks(spark, sf001)
    assert sorted(r.symbol for r in first) == sorted(r.symbol for r in known.collect())


def _news_rows(articles):
    # Made-up crawled articles for the test.
    fetched = dt.datetime(2026, 6, 3, 12, 0)
    return [
        (source, dt.date(2026, 6, 3), published, url, title, None, symbols, fetched)
        for source, published, url, title, symbols in articles
    ]


def test_price_load_rerun_and_correction(spark, sf001):
    store = tempfile.mkdtemp(prefix="run-")
    day = dt.date(2026, 6, 2)
    t1 = dt.datetime(2026, 6, 3, tzinfo=dt.timezone.utc)
    counts = prices.price_etl(spark, sf001, day=day, created_at=t1, store=store).collect()
    facts_path = os.path.join(store, "fact_stock_daily_prices")
    facts = spark.read.parquet(facts_path).collect()
    again = prices.price_etl(spark, sf001, day=day, created_at=t1, store=store).collect()
    assert counts == again and counts[0].symbols > 0
    assert sorted(spark.read.parquet(facts_path).collect()) == sorted(facts)
    assert len(facts) >= read_table(spark, sf001, "daily_prices").count()

    bars = read_table(spark, sf001, "minute_bars")
    target = bars.where(F.col("event_date") == day).orderBy("symbol", "window_start").first()
    corrected = bars.withColumn(
        "close_price",
        F.when(
            (F.col("symbol") == target.symbol) & (F.col("window_start") == target.window_start), F.lit(12345.0)
        ).otherwise(F.col("close_price")),
    )
    folder = _folder(spark, sf001, minute_bars=corrected)
    t2 = dt.datetime(2026, 6, 9, tzinfo=dt.timezone.utc)
    prices.price_etl(spark, folder, day=day, created_at=t2, store=store)
    intraday = (
        prices.load_intraday_facts(spark, folder, day=day, created_at=t2, store=store)
        .where((F.col("symbol") == target.symbol) & (F.col("event_time") == target.window_start))
        .first()
    )
    assert float(intraday.close_price) == 12345.0
    assert intraday.created_at == dt.datetime(2026, 6, 3)


def test_price_backfill_equals_day_by_day(spark, sf001):
    bars = read_table(spark, sf001, "minute_bars")
    first = bars.agg(F.min("event_date")).first()[0]
    last = bars.agg(F.max("event_date")).first()[0]
    run = dt.datetime(2026, 6, 10, tzinfo=dt.timezone.utc)
    by_day = tempfile.mkdtemp(prefix="run-")
    day = first
    while day <= last:
        prices.price_etl(spark, sf001, day=day, created_at=run, store=by_day)
        day += dt.timedelta(days=1)
    at_once = tempfile.mkdtemp(prefix="run-")
    prices.price_etl_backfill(spark, sf001, first=first, last=last, created_at=run, store=at_once)
    for table in ("fact_stock_daily_prices", "fact_stock_intraday_prices"):
        a = spark.read.parquet(os.path.join(by_day, table))
        b = spark.read.parquet(os.path.join(at_once, table))
        assert _same(a.select(sorted(a.columns)), b.select(sorted(b.columns))), table


def test_predictions_upsert_refreshes_created_at(spark, sf001):
    store = tempfile.mkdtemp(prefix="run-")
    t1 = dt.datetime(2026, 6, 6, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 6, 7, tzinfo=dt.timezone.utc)
    first = forecast.predict_all(spark, sf001, created_at=t1, store=store).collect()
    saved = forecast.save_predictions(spark, sf001, created_at=t2, store=store)
    mine = saved.where(F.col("model_version") == "v1").join(
        spark.createDataFrame([(r.symbol, r.prediction_date) for r in first], "symbol string, prediction_date date"),
        ["symbol", "prediction_date"],
        "left_semi",
    )
    assert mine.count() == len(first)
    assert {r.created_at for r in mine.collect()} == {dt.datetime(2026, 6, 7)}
    total = read_table(spark, sf001, "predictions").count()
    assert saved.count() >= total


def test_predict_symbol_without_closes_is_an_error(spark, sf001):
    import pytest

    store = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(ValueError):
        forecast.predict_symbol(spark, sf001, "NOPE", store=store)
    stock = directory.list_stocks(spark, sf001).orderBy("position").first().symbol
    closes = forecast.recent_closes(spark, sf001).where(F.col("symbol") == stock).count()
    if closes:
        assert forecast.predict_symbol(spark, sf001, stock.lower(), store=store).count() == 1


def test_backfill_keeps_the_later_bar_date_for_one_bar_time(spark, sf001):
    symbol = directory.list_stocks(spark, sf001).orderBy("position").first().symbol
    start = dt.datetime(2026, 6, 2, 20, 5)
    # Made-up bars for the test: one bar time stored under two bar dates.
    bars = [
        (symbol, dt.date(2026, 6, 2), start, start + dt.timedelta(minutes=1), 1.0, 2.0, 0.5, 1.5, 10),
        (symbol, dt.date(2026, 6, 3), start, start + dt.timedelta(minutes=1), 3.0, 4.0, 2.5, 3.5, 20),
    ]
    folder = _folder(spark, sf001, minute_bars=bars)
    store = tempfile.mkdtemp(prefix="run-")
    run = dt.datetime(2026, 6, 4, tzinfo=dt.timezone.utc)
    counts = prices.price_etl_backfill(
        spark, folder, first="2026-06-02", last="2026-06-03", created_at=run, store=store
    ).orderBy("run_date").collect()
    assert [(r.symbols, r.intraday_rows, r.daily_rows) for r in counts] == [(1, 1, 1), (1, 1, 1)]
    intraday = spark.read.parquet(os.path.join(store, "fact_stock_intraday_prices")).collect()
    assert len(intraday) == 1 and float(intraday[0].close_price) == 3.5 and intraday[0].volume == 20
