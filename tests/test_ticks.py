"""Tick decoding, bars, quotes, raw ticks and history on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from marketspark.operators import bars as bar_ops
from marketspark.operators import ticks as tick_ops

UTC = dt.timezone.utc


def _messages(spark, values):
    # Made-up tick messages for the test, one per (seq, value).
    return spark.createDataFrame(list(enumerate(values, start=1)), "seq long, value string")


def _tick(symbol="abc", event_time="2026-06-13T02:30:05Z", price=1.0, **extra):
    body = {"symbol": symbol, "event_time": event_time, "price": price}
    body.update(extra)
    return json.dumps(body)


def _at(h, m, s=0, day=15):
    return dt.datetime(2026, 6, day, h, m, s)


def test_decode_coerces_fields(spark):
    values = [
        _tick("abc"),
        _tick("ABC", "2026-06-13T02:30:05"),
        _tick("ABC", "2026-06-14T01:00:00+07:00", source="feed"),
        _tick("ABC", price="1.5", volume=2.7),
        _tick(" abc", price=0.0, volume=-2.7, source=None),
    ]
    rows = tick_ops.decode_ticks(_messages(spark, values)).orderBy("seq").collect()
    assert [r.symbol for r in rows] == ["ABC", "ABC", "ABC", "ABC", " ABC"]
    assert rows[0].volume == 0 and rows[0].source == "unknown"
    assert rows[0].event_time == dt.datetime(2026, 6, 13, 2, 30, 5)
    assert rows[1].event_time == dt.datetime(2026, 6, 13, 2, 30, 5)
    assert rows[2].event_time == dt.datetime(2026, 6, 13, 18, 0) and rows[2].event_date == dt.date(2026, 6, 14)
    assert rows[3].price == 1.5 and rows[3].volume == 2
    assert rows[4].price == 0.0 and rows[4].volume == -2 and rows[4].source == "unknown"


def test_rejects_name_the_first_failing_check(spark):
    values = [
        '{"symbol": "KXQ", "event_time": "2026-06-09T04:29:02.7453',  # truncated
        "[1, 2]",
        json.dumps({"event_time": "2026-06-13T02:30:05Z", "price": 1}),
        json.dumps({"symbol": None, "event_time": "nope", "price": 1}),
        _tick(event_time="nope"),
        _tick(event_time="20260613T023005"),
        _tick(event_time="2026-06-13"),
        json.dumps({"symbol": "A", "event_time": "2026-06-13T02:30:05Z"}),
        _tick(price="abc"),
        _tick(volume=None),
        _tick(volume="many"),
        _tick(volume=7),
    ]
    parsed = tick_ops.parse_messages(_messages(spark, values)).orderBy("seq").collect()
    assert [r.reason for r in parsed] == [
        "bad_json",
        "bad_json",
        "missing_symbol",
        "missing_symbol",
        "bad_event_time",
        "bad_event_time",
        "bad_event_time",
        "bad_price",
        "bad_price",
        "bad_volume",
        "bad_volume",
        None,
    ]
    rejects = tick_ops.tick_rejects(_messages(spark, values))
    good = tick_ops.decode_ticks(_messages(spark, values))
    assert rejects.count() + good.count() == len(values)
    assert rejects.where("value is null").count() == 0


def _late_tick_case(spark):
    rows = [
        (1, "AAA", _at(2, 30, 10), dt.date(2026, 6, 15), 100.0, 10, "s"),
        (2, "AAA", _at(2, 30, 40), dt.date(2026, 6, 15), 103.0, 20, "s"),
        (3, "AAA", _at(3, 30, 0), dt.date(2026, 6, 15), 110.0, 5, "s"),
        (4, "AAA", _at(3, 31, 0), dt.date(2026, 6, 15), 111.0, 5, "s"),
        (5, "AAA", _at(2, 30, 5), dt.date(2026, 6, 15), 99.0, 7, "s"),
    ]
    schema = "seq long, symbol string, event_time timestamp, event_date date, price double, volume long, source string"
    return spark.createDataFrame(rows, schema)


def test_bars_follow_arrival_order(spark):
    ticks = _late_tick_case(spark)
    bar = tick_ops.ohlcv_1m(ticks).where(F.col("window_start") == _at(2, 30)).first()
    assert (bar.open_price, bar.high_price, bar.low_price, bar.close_price, bar.volume) == (100, 103, 99, 99, 37)
    assert bar.window_end == _at(2, 31)
    by_time = tick_ops.ohlcv_1m_event_time(ticks).where(F.col("window_start") == _at(2, 30)).first()
    assert (by_time.open_price, by_time.close_price, by_time.volume) == (99, 103, 37)
    daily = bar_ops.daily_ohlcv(tick_ops.ohlcv_1m(ticks)).first()
    assert (daily.open_price, daily.high_price, daily.low_price, daily.close_price, daily.volume) == (
        100,
        111,
        99,
        111,
        47,
    )
    quote = tick_ops.latest_prices(ticks).first()
    assert quote.price == 99


def test_bar_laws_hold_on_real_ticks(spark, sf01):
    from marketspark.plans import ticks as jobs

    ticks = jobs.decode_ticks(spark, sf01)
    bars = tick_ops.ohlcv_1m(ticks)
    bad = bars.where(
        (F.col("low_price") > F.col("open_price"))
        | (F.col("low_price") > F.col("close_price"))
        | (F.col("high_price") < F.col("open_price"))
        | (F.col("high_price") < F.col("close_price"))
    )
    assert bad.count() == 0
    assert bars.agg(F.sum("volume")).first()[0] == ticks.agg(F.sum("volume")).first()[0]


def test_raw_ticks_keep_later_arrival_per_millisecond(spark):
    rows = [
        (1, "AAA", dt.datetime(2026, 6, 15, 2, 30, 0, 100400), dt.date(2026, 6, 15), 1.0, 1, "a"),
        (2, "AAA", dt.datetime(2026, 6, 15, 2, 30, 0, 100900), dt.date(2026, 6, 15), 2.0, 2, "b"),
        (3, "AAA", dt.datetime(2026, 6, 15, 2, 30, 0, 101000), dt.date(2026, 6, 15), 3.0, 3, "c"),
    ]
    schema = "seq long, symbol string, event_time timestamp, event_date date, price double, volume long, source string"
    out = tick_ops.store_raw_ticks(spark.createDataFrame(rows, schema)).orderBy("event_time").collect()
    assert [(r.event_time.microsecond, r.price) for r in out] == [(100000, 2.0), (101000, 3.0)]


def test_history_keeps_last_forty_in_arrival_order(spark):
    rows = [(i, "AAA", float(i)) for i in range(1, 51)] + [(100, "BBB", 5.0)]
    ticks = spark.createDataFrame(rows, "seq long, symbol string, price double")
    hist = {r.symbol: r for r in tick_ops.price_history(ticks).collect()}
    assert hist["AAA"].prices == [float(i) for i in range(11, 51)]
    assert (hist["AAA"].n_prices, hist["AAA"].first_seq, hist["AAA"].last_seq) == (40, 11, 50)
    assert hist["BBB"].prices == [5.0] and hist["BBB"].n_prices == 1


def test_market_session_flag(spark):
    times = [_at(2, 29, 59), _at(2, 30, 0), _at(8, 0, 59), _at(8, 1, 0), dt.datetime(2026, 6, 13, 3, 0)]
    rows = [(i, "A", t) for i, t in enumerate(times)]
    ticks = spark.createDataFrame(rows, "seq long, symbol string, event_time timestamp")
    flags = [r.in_session for r in tick_ops.flag_market_session(ticks).orderBy("seq").collect()]
    assert flags == [False, True, True, False, False]


def test_merge_latest_equals_latest_for_any_cut(spark, sf01):
    from marketspark.plans import ticks as jobs

    whole = tick_ops.latest_prices(jobs.decode_ticks(spark, sf01))
    for cut in (-1, 500_000, 10**12):
        merged = jobs.merge_latest(spark, sf01, cut=cut)
        assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_published_ticks_decode_to_the_same_ticks(spark, sf01):
    from marketspark.plans import ticks as jobs

    ticks = jobs.decode_ticks(spark, sf01)
    again = tick_ops.decode_ticks(tick_ops.publish_ticks(ticks))
    cols = ["seq", "symbol", "event_time", "price", "volume", "source"]
    assert again.count() == ticks.count()
    assert again.select(cols).exceptAll(ticks.select(cols)).count() == 0


def test_price_ranges_from_daily_summaries(spark, sf01, scratch_dir):
    from marketspark.plans import ticks as jobs

    dates = [r[0] for r in jobs.decode_ticks(spark, sf01).select("event_date").distinct().orderBy("event_date").collect()]
    for first, last in [(None, None), (dates[1], dates[-2]), (dates[-1], dates[-1])]:
        found = jobs.price_distribution(spark, sf01, first, last, store=scratch_dir).collect()
        prices: dict[str, list[float]] = {}
        for r in jobs.decode_ticks(spark, sf01).collect():
            if (first or dates[0]) <= r.event_date <= (last or dates[-1]):
                prices.setdefault(r.symbol, []).append(r.price)
        assert {r.symbol: r.ticks for r in found} == {s: len(p) for s, p in prices.items()}
        for r in found:
            own = prices[r.symbol]
            assert min(own) <= r.p05 <= r.p50 <= r.p95 <= max(own)
            for share, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
                assert sum(p < value for p in own) <= (share + 0.01) * len(own)
                assert sum(p <= value for p in own) >= (share - 0.01) * len(own)
