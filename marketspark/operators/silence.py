"""Silences: symbols that stop ticking while the market is open.

Ticks are timed by their arrival. A silence lasts at least a minute, so of the ticks
of a symbol and minute only the first and the last matter. A hot symbol therefore
reaches the shuffle as minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.expressions import in_market_session

SILENCE_MINUTES = 15
# The session's first moment, after midnight UTC.
_OPENING = "INTERVAL '02:30' HOUR TO MINUTE"


def tick_minutes(ticks: DataFrame) -> DataFrame:
    """First and last arrival of each symbol and minute."""
    minute = F.date_trunc("minute", "ingest_time")
    return (
        ticks.groupBy("symbol", minute.alias("minute"))
        .agg(F.min("ingest_time").alias("first"), F.max("ingest_time").alias("last"))
        .drop("minute")
    )


def pauses(minutes: DataFrame, before: DataFrame, clock: Column) -> DataFrame:
    """The time from each tick to the symbol's next one, or to ``clock`` if there is none yet.

    ``before`` has each symbol's ``last`` arrival so far and the ``clock`` of that
    moment. Alerts up to then were raised already, so they count from ``checked`` on.
    """
    known = before.select("symbol", F.col("last").alias("first"), "last", F.col("clock").alias("checked"))
    rows = minutes.withColumn("checked", F.lit(None).cast("timestamp")).unionByName(known)
    symbol = Window.partitionBy("symbol")
    following = F.lead("first").over(symbol.orderBy("first", "last"))
    return rows.select(
        "symbol",
        F.col("last").alias("since"),
        F.coalesce(following, clock).alias("until"),
        F.coalesce(F.max("checked").over(symbol), "last").alias("checked"),
    )


def silences(pauses: DataFrame, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """One alert per silence of ``minutes`` within a session.

    A silence starts at the last tick, or anew when a session opens during the pause.
    Alerts due from ``checked`` until just before ``until`` are returned.
    """
    if minutes < 1:
        raise ValueError("a silence lasts at least a minute")
    first_day = F.to_date(F.greatest("since", "checked"))
    days = F.when(first_day <= F.to_date("until"), F.sequence(first_day, F.to_date("until")))
    openings = F.transform(days, lambda day: day.cast("timestamp") + F.expr(_OPENING))
    openings = F.filter(openings, lambda t: (t > F.col("since")) & (t < F.col("until")))
    starts = F.concat(F.array("since"), F.coalesce(openings, F.array().cast("array<timestamp>")))
    due = F.col("silent_since") + F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return (
        pauses.where(F.unix_micros("until") - F.unix_micros("since") > minutes * 60_000_000)
        .select("symbol", "until", "checked", F.explode(starts).alias("silent_since"))
        .withColumn("alert_at", due)
        .where((F.col("alert_at") >= F.col("checked")) & (F.col("alert_at") < F.col("until")))
        .where(in_market_session(F.col("silent_since")) & in_market_session(F.col("alert_at")))
        .where(F.to_date("silent_since") == F.to_date("alert_at"))
        .select("symbol", "silent_since", "alert_at")
    )
