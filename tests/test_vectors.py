"""Sentiment, forecast, movers, board and calendar on small made-up inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketspark.functions.expressions import clamp_limit, parse_list
from marketspark.operators import bars as bar_ops
from marketspark.operators import board as board_ops
from marketspark.operators import dimensions as dim
from marketspark.operators import forecast as fc
from marketspark.operators import market
from marketspark.operators import ticks as tick_ops


def _daily(spark, closes_by_symbol):
    rows = []
    for symbol, closes in closes_by_symbol.items():
        for i, close in enumerate(closes):
            value = None if close is None else Decimal(str(close))
            rows.append((symbol, dt.date(2026, 6, 1) + dt.timedelta(days=i), value))
    return spark.createDataFrame(rows, "symbol string, price_date date, close_price decimal(18,6)")


def test_forecast_vectors(spark):
    daily = _daily(
        spark,
        {
            "A": [50],
            "B": [10, 10],
            "C": [0, 0],
            "D": [1, 100],
            "E": [999, 100, 102, None, 101, 103, 104],
            "F": [None],
        },
    )
    known = daily.select("symbol").distinct()
    as_of = dt.date(2026, 6, 30)
    closes = fc.recent_closes(daily, known, as_of)
    out = {r.symbol: r for r in fc.forecasts(closes, as_of).collect()}
    assert set(out) == {"A", "B", "C", "D", "E"}
    expect = {"A": (50.0, 0.55), "B": (10.0, 0.9), "C": (0.0, 0.5), "D": (50.5, 0.5), "E": (102.0, 0.8861)}
    for symbol, (close, conf) in expect.items():
        assert (out[symbol].predicted_close, out[symbol].confidence) == (close, conf), symbol
    assert out["A"].target_date == dt.date(2026, 7, 1)


def test_forecast_backfill_matches_single_runs(spark):
    daily = _daily(spark, {"A": [10, 12, None, 11, 15, 13, 9, 20], "B": [5, 6]})
    known = daily.select("symbol").distinct()
    first, last = dt.date(2026, 5, 30), dt.date(2026, 6, 10)
    back = {(r.symbol, r.prediction_date): r for r in fc.forecast_backfill(daily, known, first, last).collect()}
    day = first
    while day <= last:
        single = {r.symbol: r for r in fc.forecasts(fc.recent_closes(daily, known, day), day).collect()}
        for symbol in ("A", "B"):
            got = back.get((symbol, day))
            want = single.get(symbol)
            assert (got is None) == (want is None), (symbol, day)
            if got is not None:
                assert (got.predicted_close, got.confidence, got.target_date) == (
                    want.predicted_close,
                    want.confidence,
                    want.target_date,
                )
        day += dt.timedelta(days=1)


def _session(spark):
    rows = [
        ("A", dt.date(2026, 6, 5), Decimal("100"), Decimal("110"), 10),
        ("B", dt.date(2026, 6, 5), Decimal("3"), Decimal("1"), 30),
        ("C", dt.date(2026, 6, 5), Decimal("0"), Decimal("5"), None),
        ("D", dt.date(2026, 6, 4), Decimal("1"), Decimal("9"), 99),
    ]
    daily = spark.createDataFrame(
        rows, "symbol string, price_date date, open_price decimal(18,6), close_price decimal(18,6), volume long"
    )
    daily = daily.withColumn("high_price", F.col("close_price")).withColumn("low_price", F.col("open_price"))
    known = spark.createDataFrame([(s, f"{s} Corp") for s in "ABCD"], "symbol string, company_name string")
    return market.latest_session(daily, known)


def test_movers_vectors(spark):
    rows = _session(spark)
    gainers = [(r.symbol, r.change_percent) for r in market.top_movers(rows, 20, True).orderBy("rank").collect()]
    assert gainers == [("A", 10.0), ("B", -66.6667), ("C", None)]
    losers = [r.symbol for r in market.top_movers(rows, 20, False).orderBy("rank").collect()]
    assert losers == ["B", "A", "C"]
    volume = [r.symbol for r in market.high_volume(rows, 20).orderBy("rank").collect()]
    assert volume == ["B", "A", "C"]
    assert (clamp_limit(0, 5, 20), clamp_limit(99, 5, 20), clamp_limit(None, 5, 20)) == (1, 20, 5)


def test_parse_list():
    assert parse_list(" kxq, ZVB,,abcd , kxq") == ["KXQ", "ZVB", "ABCD"]
    assert parse_list("  ") == []
    assert parse_list("Wire, wire", upper=False) == ["Wire", "wire"]


def _board(spark, quotes, history, stocks):
    q = spark.createDataFrame(quotes, "symbol string, price double, volume long")
    h = spark.createDataFrame(history, "symbol string, prices array<double>")
    s = spark.createDataFrame(
        [(x, x, "HOSE", "S", None) for x in stocks],
        "symbol string, name string, exchange string, sector string, industry string",
    )
    q = q.withColumn("event_time", F.lit(None).cast("timestamp")).withColumn("source", F.lit("s"))
    return s, q, q.join(h, "symbol", "full")


def test_live_board_vector(spark):
    s, q, h = _board(spark, [("A", 102.0, 5)], [("A", [100.0, 104.0, 98.0, 102.0])], ["A", "W"])
    rows = {r.symbol: r for r in board_ops.live_board(s, h).collect()}
    a = rows["A"]
    assert (a.ref, a.high, a.low, a.change, a.change_percent, a.status) == (100, 104, 98, 2, 2, "LIVE")
    assert a.ceiling == pytest.approx(107) and a.floor == pytest.approx(93)
    w = rows["W"]
    assert (w.price, w.ref, w.high, w.change_percent, w.status) == (None, None, None, None, "WAITING")
    hc = {r.symbol: r for r in board_ops.history_change(s, h).collect()}
    assert hc["W"].change_percent == 0.0 and hc["W"].positive and not hc["W"].has_data


def test_market_breadth_vector(spark):
    quotes = [("P", 102.0, 1), ("N", 99.0, 1), ("Z", 100.0, 1), ("U", 7.0, 1)]
    history = [("P", [100.0]), ("N", [100.0]), ("Z", [100.0]), ("U", [0.0])]
    s, q, h = _board(spark, quotes, history, ["P", "N", "Z", "U", "W"])
    board = board_ops.live_board(s, h)
    row = board_ops.market_breadth(s, board).first()
    assert (row.live, row.waiting, row.bullish, row.bearish) == (4, 1, 1, 1)
    assert row.average_change == pytest.approx(0.25)
    assert (row.bullish_share, row.bearish_share, row.waiting_share) == (25, 25, 20)


def test_market_summary_without_quotes(spark):
    s, q, _ = _board(spark, [], [], ["A"])
    row = board_ops.market_summary(s, q).first()
    assert (row.tracked_symbols, row.live_symbols, row.average_price, row.total_volume) == (1, 0, None, 0)


def test_live_bar_vector(spark):
    bars = spark.createDataFrame(
        [("A", dt.date(2026, 6, 5), dt.datetime(2026, 6, 5, 2, 0), dt.datetime(2026, 6, 5, 2, 1), 99.0, 100.5, 98.0, 100.0, 7)],
        "symbol string, event_date date, window_start timestamp, window_end timestamp, open_price double, "
        "high_price double, low_price double, close_price double, volume long",
    )
    stamp = dt.datetime(2026, 6, 5, 2, 5)
    for price, added in ((100.0005, 0), (101.0, 1)):
        quotes = spark.createDataFrame([("A", price)], "symbol string, price double")
        series = bar_ops.append_live_bar(bars, quotes, dt.date(2026, 6, 5), stamp)
        live = series.where("is_live").collect()
        assert len(live) == added
    bar = live[0]
    assert (bar.open_price, bar.close_price, bar.high_price, bar.low_price, bar.volume) == (100, 101, 101, 98, 7)
    trend = bar_ops.intraday_trend(series).first()
    assert (trend.n_bars, trend.first_close, trend.last_close, trend.trend) == (2, 100, 101, "UP")


def test_calendar_vector(spark):
    dates = spark.createDataFrame([(dt.date(2024, 1, 7),)], "d date")
    row = dim.calendar_rows(dates).first()
    assert (row.date_id, row.quarter, row.day_of_week, row.day, row.month, row.year) == (20240107, 1, 7, 7, 1, 2024)


def test_surrogate_ids_are_distinct_and_after_existing(spark):
    names = spark.createDataFrame([(f"n{i}",) for i in range(500)], "sector_name string")
    existing = spark.createDataFrame([(7, "n3")], "sector_id int, sector_name string")
    added = dim.new_sectors(names, existing).collect()
    ids = [r.sector_id for r in added]
    assert len(added) == 499 and len(set(ids)) == 499
    assert min(ids) == 8 and max(ids) == 8 + 498


def test_market_summary_rounds_the_exact_mean_half_up(spark):
    # Made-up quotes for the test: the exact mean is 0.125, a tie at 2 decimals.
    stocks = spark.createDataFrame([("A",), ("B",)], "symbol string")
    quotes = spark.createDataFrame(
        [("A", 0.1, 5), ("B", 0.15, None), ("Z", None, 7)], "symbol string, price double, volume long"
    )
    row = board_ops.market_summary(stocks, quotes).first()
    assert (row.tracked_symbols, row.live_symbols, row.total_volume) == (2, 3, 12)
    assert row.average_price == 0.13
