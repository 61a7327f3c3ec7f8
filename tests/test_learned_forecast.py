"""The learned forecast against the baselines, and what it must not look at."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketspark.operators import learned_forecast as learned
from marketspark.plans import forecast
from marketspark.sources.warehouse import Warehouse
from tests.helpers import duck


def test_held_out_forecasts(spark, sf01, scratch_dir):
    rows = {(r[0], r[1]): r[2:] for r in forecast.train_forecast_model(spark, sf01, store=scratch_dir).collect()}
    expected = duck(sf01).execute(
        """
        WITH closes AS (
            SELECT symbol, price_date, CAST(close_price AS DOUBLE) AS close,
                   avg(CAST(close_price AS DOUBLE)) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS mean,
                   lag(CAST(close_price AS DOUBLE)) OVER w AS last, row_number() OVER w AS n
            FROM daily_prices WHERE close_price IS NOT NULL AND symbol IN (
                SELECT symbol FROM listings WHERE sector_name IN (SELECT sector_name FROM sector_list))
            WINDOW w AS (PARTITION BY symbol ORDER BY price_date)
        )
        SELECT symbol, price_date, close, mean, last FROM closes
        WHERE n > 5 AND price_date > (SELECT max(price_date) FROM closes) - 60
        """
    ).fetchall()
    assert len(rows) == len(expected) > 100
    errors = []
    for symbol, day, close, mean, last in expected:
        actual, baseline, predicted = rows[symbol, day]
        assert (actual, baseline) == pytest.approx((close, mean))
        if close:
            errors.append([abs(x - close) / close for x in (predicted, mean, last)])
    predicted, mean, last = np.mean(errors, axis=0)
    assert predicted <= 1.1 * min(mean, last)

    saved = Warehouse(spark, scratch_dir).read("fact_stock_predictions").where(F.col("model_name") == learned.MODEL_NAME)
    before = sorted(saved.collect())
    assert len(before) == len({r.symbol for r in before}) >= len({s for s, _ in rows})
    forecast.train_forecast_model(spark, sf01, store=scratch_dir).count()
    assert sorted(saved.sparkSession.read.parquet(f"{scratch_dir}/fact_stock_predictions").where(
        F.col("model_name") == learned.MODEL_NAME).select(*saved.columns).collect()) == before
    assert len(os.listdir(f"{scratch_dir}/models/{learned.MODEL_NAME}")) == 2


@pytest.mark.parametrize("returning", [True, False])
def test_learns_what_prices_follow(spark, returning):
    """Made-up prices that either return to a fixed level or wander."""
    random = np.random.default_rng(5)
    noise = random.normal(0, 0.02, (10, 200))
    prices = 50 * np.exp(noise if returning else noise.cumsum(axis=1))
    first = dt.date(2025, 1, 1)
    table = [(f"S{s}", first + dt.timedelta(days=d), float(p)) for s, line in enumerate(prices) for d, p in enumerate(line)]
    rows = learned.with_recent_closes(spark.createDataFrame(table, "symbol string, price_date date, close double"))
    cut = first + dt.timedelta(days=140)
    model = learned.train(rows.where(F.col("price_date") <= cut))
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("close")) / F.col("close"))
    tested = learned.predict(model, rows.where(F.col("price_date") > cut))
    predicted, mean, last = tested.agg(error("predicted_close"), error("baseline"), error("last")).first()
    assert predicted < 1.03 * min(mean, last)


def test_without_earlier_prices_the_last_close_is_repeated(spark):
    table = [("AAA", dt.date(2025, 1, d), float(d % 3)) for d in range(1, 9)]
    rows = learned.with_recent_closes(spark.createDataFrame(table, "symbol string, price_date date, close double"))
    found = learned.predict(learned.train(rows.where("false")), rows).select("last", "predicted_close").collect()
    assert len(found) == 7 and all(r[0] == r[1] for r in found)
