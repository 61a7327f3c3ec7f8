"""As-of lookup: the price before and after given moments, for symbols of any size.

A symbol's ticks are cut into hours. An hour that holds a moment is sorted and
walked through once in each direction; all other hours are reduced to their first
and last tick before the shuffle, and these carry prices over into the hours that
need them. So a symbol with very many ticks is spread over as many tasks as it
has hours with moments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def _hour(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / HOUR)


def _last_before(value: str, keys: list[str], *order: Column) -> Column:
    """The last non-null value of the rows that stand before this one."""
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(value, ignorenulls=True).over(before)


def prices_around(ticks: DataFrame, moments: DataFrame) -> DataFrame:
    """For each moment (``symbol``, ``at``), the last tick up to it and the first after it.

    ``ticks`` has symbol, event_time, seq and price, and is read twice. Of ticks
    at one time, the largest ``seq`` is the last and the smallest the first. Adds
    ``before`` and ``after``, structs of event_time, seq and price, or null. Other
    columns of ``moments`` are kept; rows equal in all columns count once.
    """
    columns = moments.columns
    moments = moments.distinct().withColumn("_hour", _hour("at"))
    wanted = moments.select("symbol", "_hour").distinct()
    tick = F.struct("event_time", "seq", "price")
    ticks = ticks.withColumn("_hour", _hour("event_time"))

    ends = ticks.join(wanted.select("symbol").distinct(), "symbol", "left_semi").groupBy("symbol", "_hour")
    ends = ends.agg(F.min(tick).alias("_first"), F.max(tick).alias("_last")).join(wanted, ["symbol", "_hour"], "full")
    hour = F.col("_hour")
    carried = ends.select(
        "symbol",
        "_hour",
        _last_before("_last", ["symbol"], hour.asc()).alias("_earlier"),
        _last_before("_first", ["symbol"], hour.desc()).alias("_later"),
    ).join(wanted, ["symbol", "_hour"], "left_semi")

    near = ticks.join(wanted, ["symbol", "_hour"], "left_semi")
    near = near.select("symbol", "_hour", F.col("event_time").alias("_time"), "seq", tick.alias("_tick"))
    rows = moments.select("symbol", "_hour", F.col("at").alias("_time"), F.struct(*columns).alias("_moment"))
    rows = near.unionByName(rows, allowMissingColumns=True)
    # At the same time, a tick comes before the moment, from either direction.
    is_moment = F.col("_moment").isNotNull()
    key, time, seq = ["symbol", "_hour"], F.col("_time"), F.col("seq")
    walked = rows.select(
        "*",
        _last_before("_tick", key, time.asc(), is_moment.asc(), seq.asc()).alias("_before"),
        _last_before("_tick", key, time.desc(), is_moment.desc(), seq.desc()).alias("_after"),
    ).where(is_moment)
    return walked.join(carried, key, "left").select(
        "_moment.*", F.coalesce("_before", "_earlier").alias("before"), F.coalesce("_after", "_later").alias("after")
    )
