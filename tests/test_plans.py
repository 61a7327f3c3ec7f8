"""Physical plans: no Python UDFs, filters reach the scan, map-side limits."""

from __future__ import annotations

import re

import pytest

from marketspark.plans import board, forecast, prices, review, ticks


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_date_filters_reach_the_scan(spark, sf01, capsys):
    plan = _plan(prices.top_gainers(spark, sf01), capsys)
    assert "EqualTo(price_date," in plan
    plan = _plan(prices.scan_day_bars(spark, sf01), capsys)
    assert "EqualTo(event_date," in plan


def test_last_n_rankings_are_limited_map_side(spark, sf01, capsys):
    for job in (ticks.price_history, prices.daily_history, forecast.recent_closes):
        plan = _plan(job(spark, sf01), capsys)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_the_tick_log_is_scanned_once(spark, sf01, capsys):
    jobs = (ticks.session_movers_from_ticks, ticks.merge_latest, board.live_board)
    for job in jobs:
        plan = _plan(job(spark, sf01), capsys)
        assert len(re.findall(r"Location: .*tick_log", plan)) == 1, job.__name__


def test_volume_leaders_are_limited_before_one_task_ranks_them(spark, sf01, capsys):
    plan = _plan(board.volume_leaders(spark, sf01), capsys)
    # The job has reduced the log to quotes before.
    assert "tick_log" not in plan
    assert "TakeOrderedAndProject" in plan and "partial_sum" in plan


def test_closes_are_looked_up_without_pairing_rows(spark, sf01, capsys):
    for job in (review.forecast_accuracy, review.news_price_reaction, review.forecast_backtest):
        plan = _plan(job(spark, sf01), capsys)
        assert "NestedLoop" not in plan and "Cartesian" not in plan, job.__name__


def test_bars_use_hash_aggregation(spark, sf01, capsys):
    plan = _plan(ticks.ohlcv_1m(spark, sf01), capsys)
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = ticks.ohlcv_1m(spark, sf01).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = ticks.ohlcv_1m(spark, sf01).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(one) == sorted(many)
