"""Forecast jobs: recent closes, moving-average forecasts, saving, history."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.functions.expressions import clamp_limit
from marketspark.operators import forecast as fc
from marketspark.operators import learned_forecast as learned
from marketspark.plans.common import (
    KNOWN_STOCKS_SQL,
    as_date,
    inputs,
    known,
    micro_units_sql,
    newest,
    oldest,
    rounded_ratio_sql,
    run_time,
    warehouse,
)
from marketspark.sources import writers
from marketspark.sources.tables import MarketData
from marketspark.sources.warehouse import Warehouse

PREDICTION_MERGE = writers.replace_keeping(list(fc.PREDICTION_KEY))


def _as_of(data: MarketData, as_of) -> dt.date | None:
    return as_date(as_of) if as_of is not None else newest(data.daily_prices(), "price_date")


def _upper(symbols: Sequence[str] | None) -> list[str] | None:
    return None if symbols is None else [s.upper() for s in symbols]


def recent_closes(spark: SparkSession, data_dir: str, as_of=None, n: int | None = None, store: str | None = None) -> DataFrame:
    data = inputs(spark, data_dir, store)
    return fc.recent_closes(data.daily_prices(), known(data), _as_of(data, as_of), n)


def forecast_close(spark: SparkSession, data_dir: str, as_of=None, n: int | None = None, store: str | None = None) -> DataFrame:
    data = inputs(spark, data_dir, store)
    a = _as_of(data, as_of)
    return fc.forecast_close(fc.recent_closes(data.daily_prices(), known(data), a, n), a)


def forecast_confidence(spark: SparkSession, data_dir: str, as_of=None, n: int | None = None, store: str | None = None) -> DataFrame:
    data = inputs(spark, data_dir, store)
    a = _as_of(data, as_of)
    return fc.forecast_confidence(fc.recent_closes(data.daily_prices(), known(data), a, n))


def _save(data: MarketData, wh: Warehouse, rows: DataFrame, created_at) -> None:
    """Upsert forecasts; a new table starts from those saved before the warehouse."""
    wh.upsert("fact_stock_predictions", fc.prediction_rows(rows, created_at), PREDICTION_MERGE, data.predictions())


def _run_forecasts(data: MarketData, a, symbols, n) -> DataFrame:
    closes = fc.recent_closes(data.daily_prices(), known(data), a, n, _upper(symbols))
    return fc.forecasts(closes, a)


def predict_all(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    created_at=None,
    symbols: Sequence[str] | None = None,
    store: str | None = None,
    n: int | None = None,
) -> DataFrame:
    """Forecast every (or each listed) known stock and upsert the forecasts."""
    data = inputs(spark, data_dir, store)
    a = _as_of(data, as_of)
    wh = warehouse(spark, store, "predictions")
    rows = _run_forecasts(data, a, symbols, n)
    _save(data, wh, rows, run_time(a, created_at))
    saved = wh.read("fact_stock_predictions").where(F.col("prediction_date") == F.lit(a))
    keys = rows.select(*fc.PREDICTION_KEY)
    return saved.join(keys, list(fc.PREDICTION_KEY), "left_semi").select(
        "symbol",
        "prediction_date",
        "target_date",
        F.col("predicted_close").cast("double").alias("predicted_close"),
        F.col("confidence").cast("double").alias("confidence"),
        "model_name",
        "model_version",
    )


def predict_symbol(
    spark: SparkSession, data_dir: str, symbol: str, as_of=None, created_at=None, store: str | None = None
) -> DataFrame:
    """Forecast and save one stock; a stock without closes is an error."""
    rows = predict_all(spark, data_dir, as_of, created_at, [symbol], store)
    if rows.limit(1).count() == 0:
        raise ValueError(f"no daily closes for {symbol.upper()}")
    return rows


HELD_OUT_DAYS = 60


def train_forecast_model(
    spark: SparkSession, data_dir: str, held_out_days: int = HELD_OUT_DAYS, created_at=None, store: str | None = None
) -> DataFrame:
    """Train a next-close model, save it and its forecasts, and return how it does on later dates.

    The newest ``held_out_days`` days are kept from the training. Each of their closes
    with at least 5 earlier ones is returned beside the model's forecast and the moving
    average. The model goes to a new folder under ``models`` in the store. Read back from
    there, it forecasts the next close of every known stock that has one.
    """
    data = inputs(spark, data_dir, store)
    wh = warehouse(spark, store, "forecast-model")
    closes = (
        data.daily_prices()
        .where(F.col("close_price").isNotNull())
        .join(known(data).select("symbol").distinct(), "symbol", "left_semi")
        .select("symbol", "price_date", F.col("close_price").cast("double").alias("close"))
    )
    newest_day = newest(closes, "price_date")
    last_trained = (newest_day or dt.date(1970, 1, 1)) - dt.timedelta(days=held_out_days)
    rows = learned.with_recent_closes(closes)
    folder = f"{wh.root}/models/{learned.MODEL_NAME}/{uuid.uuid4().hex[:12]}"
    learned.train(rows.where(F.col("price_date") <= F.lit(last_trained))).save(folder)
    model = PipelineModel.load(folder)

    newest_rows = learned.with_recent_closes(closes, include_own=True).withColumn(
        "_newest", F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("price_date")))
    )
    day = F.lit(newest_day).cast("date")
    forecasts = learned.predict(model, newest_rows.where("_newest = 1")).select(
        "symbol",
        day.alias("prediction_date"),
        F.date_add(day, 1).alias("target_date"),
        "predicted_close",
        fc.confidence(F.col("n_before"), F.col("baseline"), F.col("spread")).alias("confidence"),
        F.lit(learned.MODEL_NAME).alias("model_name"),
        F.lit(f"until-{last_trained}").alias("model_version"),
    )
    _save(data, wh, forecasts, run_time(newest_day, created_at))

    held_out = rows.where((F.col("price_date") > F.lit(last_trained)) & (F.col("n_before") >= learned.SHORT))
    return learned.predict(model, held_out).select(
        "symbol",
        "price_date",
        F.col("close").alias("actual_close"),
        F.col("baseline").alias("baseline_close"),
        "predicted_close",
    )


def save_predictions(
    spark: SparkSession, data_dir: str, as_of=None, created_at=None, store: str | None = None, n: int | None = None
) -> DataFrame:
    """Upsert the forecasts of ``as_of``; return the whole prediction table."""
    data = inputs(spark, data_dir, store)
    a = _as_of(data, as_of)
    wh = warehouse(spark, store, "predictions")
    _save(data, wh, _run_forecasts(data, a, None, n), run_time(a, created_at))
    return wh.read("fact_stock_predictions")


def forecast_backfill(
    spark: SparkSession,
    data_dir: str,
    first=None,
    last=None,
    save: bool = False,
    created_at=None,
    store: str | None = None,
    n: int | None = None,
) -> DataFrame:
    """Forecasts as of every day of [first, last] (default: the whole span of
    daily facts), each from closes up to that day only."""
    data = inputs(spark, data_dir, store)
    a1 = as_date(first) if first is not None else oldest(data.daily_prices(), "price_date")
    a2 = as_date(last) if last is not None else newest(data.daily_prices(), "price_date")
    rows = fc.forecast_backfill(data.daily_prices(), known(data), a1, a2, n)
    if save:
        _save(data, warehouse(spark, store, "predictions"), rows, run_time(a2, created_at))
    return rows


def prediction_history(
    spark: SparkSession,
    data_dir: str,
    k: int | None = None,
    symbols: Sequence[str] | None = None,
    store: str | None = None,
) -> DataFrame:
    data = inputs(spark, data_dir, store)
    return fc.prediction_history(data.predictions(), known(data), clamp_limit(k, 10, 100), _upper(symbols))


def latest_prediction(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    data = inputs(spark, data_dir, store)
    return fc.prediction_history(data.predictions(), known(data), 1).drop("rank")


# Reference SQL (DuckDB) over the input tables, used by the tests. The as-of
# date defaults to the newest price date and the run time to midnight after it.

_CLOSES_SQL = f"""
{KNOWN_STOCKS_SQL},
closes AS (
    SELECT symbol, price_date, close_price,
           CAST(row_number() OVER (PARTITION BY symbol ORDER BY price_date DESC) AS INTEGER) AS close_rank
    FROM daily_prices
    WHERE close_price IS NOT NULL AND symbol IN (SELECT symbol FROM known)
      AND price_date <= (SELECT max(price_date) FROM daily_prices)
    QUALIFY close_rank <= 5
),
stats AS (
    SELECT symbol, CAST(count(*) AS INTEGER) AS n_closes,
           {rounded_ratio_sql(f"sum({micro_units_sql('close_price')})", "count(*) * 1000000", 4)} AS mean4,
           avg(CAST(close_price AS DOUBLE)) AS mean, stddev_pop(CAST(close_price AS DOUBLE)) AS sd
    FROM closes GROUP BY symbol
),
forecast AS (
    SELECT symbol, (SELECT max(price_date) FROM daily_prices) AS prediction_date,
           CAST((SELECT max(price_date) FROM daily_prices) + INTERVAL 1 DAY AS DATE) AS target_date,
           mean4 AS predicted_close, n_closes,
           CASE WHEN n_closes < 2 THEN 0.55 WHEN mean = 0 THEN 0.5
                ELSE round(least(0.95, greatest(0.5, 0.9 - sd / mean)), 4) END AS confidence,
           'moving_average_baseline' AS model_name, 'v1' AS model_version
    FROM stats
)"""

RECENT_CLOSES_SQL = f"WITH {_CLOSES_SQL} SELECT * FROM closes"

FORECAST_CLOSE_SQL = f"""
WITH {_CLOSES_SQL}
SELECT symbol, prediction_date, target_date, predicted_close, n_closes, model_name, model_version FROM forecast
"""

FORECAST_CONFIDENCE_SQL = f"WITH {_CLOSES_SQL} SELECT symbol, n_closes, confidence FROM forecast"

FORECASTS_SQL = f"""
WITH {_CLOSES_SQL}
SELECT symbol, prediction_date, target_date, predicted_close, confidence, model_name, model_version FROM forecast
"""

PREDICTIONS_AFTER_SAVE_SQL = f"""
WITH {_CLOSES_SQL},
new AS (
    SELECT symbol, prediction_date, target_date, CAST(predicted_close AS DECIMAL(18,6)) AS predicted_close,
           CAST(confidence AS DECIMAL(18,6)) AS confidence, model_name, model_version,
           CAST((SELECT max(price_date) FROM daily_prices) + INTERVAL 1 DAY AS TIMESTAMP) AS created_at
    FROM forecast
)
SELECT p.symbol, p.prediction_date, p.target_date, p.predicted_close, p.confidence, p.model_name,
       p.model_version, timezone('UTC', p.created_at) AS created_at
FROM predictions p
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.symbol = p.symbol AND n.prediction_date = p.prediction_date
                  AND n.target_date = p.target_date AND n.model_name = p.model_name
                  AND n.model_version = p.model_version)
UNION ALL SELECT * FROM new
"""

FORECAST_BACKFILL_SQL = f"""
WITH {KNOWN_STOCKS_SQL},
span AS (SELECT min(price_date) AS a1, max(price_date) AS a2 FROM daily_prices),
closes AS (
    SELECT symbol, price_date, close_price FROM daily_prices
    WHERE close_price IS NOT NULL AND symbol IN (SELECT symbol FROM known)
),
rolling AS (
    SELECT symbol, price_date,
           count(*) OVER w AS n,
           sum({micro_units_sql('close_price')}) OVER w AS total,
           avg(CAST(close_price AS DOUBLE)) OVER w AS mean,
           stddev_pop(CAST(close_price AS DOUBLE)) OVER w AS sd,
           lead(price_date) OVER (PARTITION BY symbol ORDER BY price_date) AS next_date
    FROM closes
    WINDOW w AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
valid AS (
    SELECT *, greatest(price_date, (SELECT a1 FROM span)) AS d_from,
           least(coalesce(CAST(next_date - INTERVAL 1 DAY AS DATE), (SELECT a2 FROM span)), (SELECT a2 FROM span)) AS d_to
    FROM rolling
),
days AS (
    SELECT v.*, CAST(unnest(generate_series(CAST(d_from AS TIMESTAMP), CAST(d_to AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM valid v WHERE d_from <= d_to
)
SELECT symbol, day AS prediction_date, CAST(day + INTERVAL 1 DAY AS DATE) AS target_date,
       {rounded_ratio_sql("total", "n * 1000000", 4)} AS predicted_close,
       CASE WHEN n < 2 THEN 0.55 WHEN mean = 0 THEN 0.5
            ELSE round(least(0.95, greatest(0.5, 0.9 - sd / mean)), 4) END AS confidence,
       'moving_average_baseline' AS model_name, 'v1' AS model_version
FROM days
"""

_HISTORY_SQL = f"""
{KNOWN_STOCKS_SQL},
ranked AS (
    SELECT symbol,
           CAST(row_number() OVER (PARTITION BY symbol ORDER BY prediction_date DESC, target_date DESC,
                                   created_at DESC, model_name, model_version) AS INTEGER) AS rank,
           prediction_date, target_date, CAST(predicted_close AS DOUBLE) AS predicted_close,
           CAST(confidence AS DOUBLE) AS confidence, model_name, model_version,
           timezone('UTC', created_at) AS created_at
    FROM predictions WHERE symbol IN (SELECT symbol FROM known)
)"""

PREDICTION_HISTORY_SQL = f"WITH {_HISTORY_SQL} SELECT * FROM ranked WHERE rank <= 10"

LATEST_PREDICTION_SQL = f"WITH {_HISTORY_SQL} SELECT * EXCLUDE (rank) FROM ranked WHERE rank = 1"
