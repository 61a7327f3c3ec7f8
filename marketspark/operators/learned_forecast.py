"""A next-close forecast whose weights are learned from past closes.

The forecast is the last close, corrected by its distance to the close before it and
to the means of the last 5 and 20 closes. So the model can become a moving average
or a repetition of the last close, whichever the prices follow. Fitting takes one
pass over the training rows, in which each task adds up a few products.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODEL_NAME = "recent_closes_regression"
SHORT, LONG = 5, 20
FEATURES = ("to_previous", "to_short_mean", "to_long_mean")
# Closes that double or halve overnight, as after a stock split, aren't learned from.
MAX_RATIO = 2.0


def with_recent_closes(closes: DataFrame, include_own: bool = False) -> DataFrame:
    """Describe the closes before each row, or those up to and including it.

    ``closes`` has ``symbol``, ``price_date`` and a non-null ``close``. Adds ``last``,
    ``n_before``, ``baseline`` (the mean of the last 5) and the features, which are 0
    where there is nothing to compare with. Rows without an earlier close are left out.
    """
    end = 0 if include_own else -1
    order = Window.partitionBy("symbol").orderBy("price_date")
    recent = lambda n: order.rowsBetween(end - n + 1, end)

    def distance(price: Column) -> Column:
        return F.coalesce(price / F.nullif(F.col("last"), F.lit(0.0)) - 1, F.lit(0.0))

    return (
        closes.withColumn("last", F.last("close").over(recent(1)))
        .withColumn("previous", F.first("close").over(recent(2)))
        .withColumn("baseline", F.avg("close").over(recent(SHORT)))
        .withColumn("spread", F.stddev_pop("close").over(recent(SHORT)))
        .withColumn("long_mean", F.avg("close").over(recent(LONG)))
        .withColumn("n_before", F.count("close").over(recent(SHORT)).cast("int"))
        .where("n_before > 0")
        .withColumn("to_previous", distance(F.col("previous")))
        .withColumn("to_short_mean", distance(F.col("baseline")))
        .withColumn("to_long_mean", distance(F.col("long_mean")))
        .drop("previous", "long_mean")
    )


def train(rows: DataFrame) -> PipelineModel:
    """Learn the relative change to the next close from rows of ``with_recent_closes``."""
    usual = [F.col(c).between(1 / MAX_RATIO - 1, MAX_RATIO - 1) for c in (*FEATURES, "change")]
    known = rows.where("last > 0 AND close > 0").withColumn("change", F.col("close") / F.col("last") - 1)
    for condition in usual:
        known = known.where(condition)
    # With no row to learn from, this one makes the forecast the last close.
    unchanged = rows.sparkSession.range(1).select(*[F.lit(0.0).alias(c) for c in (*FEATURES, "change")])
    examples = known.select(*FEATURES, "change").union(unchanged)
    regression = LinearRegression(labelCol="change", predictionCol="expected_change", solver="normal")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), regression]).fit(examples)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_close``, rounded to 6 decimals and never below 0."""
    close = F.round(F.col("last") * (1 + F.col("expected_change")), 6)
    return model.transform(rows).withColumn("predicted_close", F.greatest(close, F.lit(0.0)))
