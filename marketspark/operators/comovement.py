"""Which stocks move together: correlations of daily returns by a block matrix product.

Stocks are dealt to blocks and every two blocks meet in a tile. There, products
of the matrices of returns and of the days that have one give the correlation of
every pair over exactly its common days. A tile passes on only the best partners
of each stock.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTNERS = 10
LEAST_DAYS = 60
# Stocks of a block; a task holds two blocks.
BLOCK = 1024
# Variances that are so small a part of the squares they come from are worked out again.
CANCELLED = 1e-6
_FOUND = "symbol string, other_symbol string, correlation double, days long"


def daily_returns(daily: DataFrame, known: DataFrame) -> DataFrame:
    """Each known stock's close relative to its close before, minus 1; closes that are null or 0 are passed over."""
    close = F.col("close_price").cast("double")
    before = F.lag(close).over(Window.partitionBy("symbol").orderBy("price_date"))
    rows = daily.where("close_price <> 0").join(known.select("symbol"), "symbol", "left_semi")
    return rows.select("symbol", "price_date", (close / before - 1).alias("change")).where("change IS NOT NULL")


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlations between the rows of two matrices over the columns where both have a number.

    Also returns the number of these columns. The correlation is NaN where a row
    doesn't vary on them.
    """
    (here, x), (there, y) = ((~np.isnan(m), np.nan_to_num(m)) for m in (a, b))
    here, there = here.astype(float), there.astype(float)
    days = here @ there.T
    sum_x, sum_y, sum_xy = x @ there.T, here @ y.T, x @ y.T
    squares_x, squares_y = x**2 @ there.T, here @ (y**2).T
    spread_x, spread_y = days * squares_x - sum_x**2, days * squares_y - sum_y**2
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (days * sum_xy - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    unsure = (spread_x <= CANCELLED * days * squares_x) | (spread_y <= CANCELLED * days * squares_y)
    for i, j in np.argwhere(unsure & (days > 0)):
        both = ~np.isnan(a[i]) & ~np.isnan(b[j])
        p, q = a[i, both], b[j, both]
        varies = (p != p[0]).any() and (q != q[0]).any()
        p, q = ((v - v.mean()) / (np.abs(v - v.mean()).max() or 1) for v in (p, q))
        found[i, j] = p @ q / np.sqrt((p @ p) * (q @ q)) if varies else np.nan
    return np.clip(found, -1, 1), days.astype(int)


def _matrix(days: pa.Array, changes: pa.Array, calendar: np.ndarray) -> np.ndarray:
    filled = np.full((len(days), len(calendar)), np.nan)
    row = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    filled[row, np.searchsorted(calendar, days.flatten().to_numpy())] = changes.flatten().to_numpy()
    return filled


def _best(own: list[str], others: list[str], found: np.ndarray, days: np.ndarray, k: int) -> list[tuple]:
    """For each row, its k best partners, ties to the earlier column; columns are sorted by symbol."""
    rows = []
    for i, line in enumerate(found):
        column = np.flatnonzero(~np.isnan(line))
        if len(column) > k:
            column = column[line[column] >= np.partition(line[column], -k)[-k]]
        column = column[np.argsort(-line[column], kind="stable")[:k]]
        rows += [(own[i], others[j], float(line[j]), int(days[i, j])) for j in column]
    return rows


def comoving_stocks(returns: DataFrame, k: int = PARTNERS, least_days: int = LEAST_DAYS, block: int = BLOCK) -> DataFrame:
    """The k stocks whose returns correlate most with each stock's, over at least ``least_days`` common dates.

    ``returns`` has symbol, price_date and change. Returns symbol, rank,
    other_symbol, correlation and days. Every pair of stocks is looked at once;
    stocks that don't vary on the common dates form no pair.
    """
    day = F.unix_date("price_date")
    series = returns.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct(day.alias("day"), "change"))).alias("all"))
    series = series.select("symbol", F.col("all.day").alias("days"), F.col("all.change").alias("changes"))
    # One number: how many blocks there are.
    blocks = returns.select(F.ceil(F.count_distinct("symbol") / block).cast("int")).first()[0] or 1
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.withColumn("own", own).withColumn("other", other)
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks().sort_by("symbol")
        first = tile.column("low")[0].as_py()
        alone = first == tile.column("high")[0].as_py()
        side = tile.column("own").to_numpy() == first
        calendar = np.unique(tile.column("days").combine_chunks().flatten().to_numpy())
        parts = [tile.filter(pa.array(side))] + [tile.filter(pa.array(~side))] * (not alone)
        names = [p.column("symbol").to_pylist() for p in parts]
        columns = lambda p: (p.column(c).combine_chunks() for c in ("days", "changes"))
        found, days = correlations(*[_matrix(*columns(p), calendar) for p in (parts[0], parts[-1])])
        found[days < least_days] = np.nan
        if alone:
            # The same number from both sides, and none for a stock with itself.
            upper = np.triu(np.ones(found.shape, bool), 1)
            found = np.where(upper, found, found.T)
            np.fill_diagonal(found, np.nan)
        rows = _best(names[0], names[-1], found, days, k)
        rows += [] if alone else _best(names[1], names[0], found.T, days.T, k)
        columns = zip(*rows) if rows else [()] * 4
        types = (pa.string(), pa.string(), pa.float64(), pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["symbol", "other_symbol", "correlation", "days"])

    best = dealt.groupBy("low", "high").applyInArrow(compare, _FOUND)
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("correlation").desc(), "other_symbol"))
    ranked = best.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
    return ranked.select("symbol", "rank", "other_symbol", "correlation", "days")
