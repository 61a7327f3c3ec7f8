"""Randomised checks against brute-force Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketspark.functions.expressions import NEGATIVE_TERMS, POSITIVE_TERMS
from marketspark.operators import bars as bar_ops
from marketspark.operators import ticks as tick_ops

BASE = dt.datetime(2026, 6, 15, 2, 0)
TICK_SCHEMA = "seq long, symbol string, event_time timestamp, event_date date, price double, volume long, source string"

# Made-up ticks for the test: a few symbols, a few minutes, any arrival order.
tick_lists = st.lists(
    st.tuples(
        st.sampled_from(["AAA", "BBB", "kxq"]),
        st.integers(min_value=0, max_value=5 * 60 - 1),
        st.integers(min_value=1, max_value=500),
        st.integers(min_value=0, max_value=50),
    ),
    min_size=1,
    max_size=40,
)


def _brute_bars(rows):
    bars = {}
    for seq, (symbol, offset, price, volume) in enumerate(rows, start=1):
        start = BASE + dt.timedelta(minutes=offset // 60)
        bars.setdefault((symbol, start), []).append((seq, float(price), volume))
    out = {}
    for key, ticks in bars.items():
        ticks.sort()
        prices = [p for _, p, _ in ticks]
        out[key] = (ticks[0][1], max(prices), min(prices), ticks[-1][1], sum(v for _, _, v in ticks))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tick_lists)
def test_bars_match_brute_force(spark, rows):
    data = [
        (seq, symbol, BASE + dt.timedelta(seconds=offset), BASE.date(), float(price), volume, "s")
        for seq, (symbol, offset, price, volume) in enumerate(rows, start=1)
    ]
    ticks = spark.createDataFrame(data, TICK_SCHEMA)
    got = {
        (r.symbol, r.window_start): (r.open_price, r.high_price, r.low_price, r.close_price, r.volume)
        for r in tick_ops.ohlcv_1m(ticks).collect()
    }
    assert got == _brute_bars(rows)
    daily = bar_ops.daily_ohlcv(tick_ops.ohlcv_1m(ticks)).collect()
    assert sum(r.volume for r in daily) == sum(v for *_, v in rows)


words = st.lists(
    st.sampled_from(list(POSITIVE_TERMS + NEGATIVE_TERMS) + ["against", "commission", "Quiet", "GAINS", "day", "x"]),
    max_size=8,
)
