"""How stocks trade right after an article names them, joined while both stream in.

Articles and ticks are dealt to groups by half hour and symbol. A group keeps what
it has seen and adds up the ticks that follow each article, without pairing them:
a span is as long as a half hour, so in the ticks of one half hour, in order of
time, it covers a beginning or an end, for which running sums have the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SPAN_SECONDS = 1800
# What arrives later than this after it happened is left out.
LATEST_DAYS = 7
# Crawls deliver articles in any order within about three weeks.
DISORDER_DAYS = 21
# Groups of symbols in each half hour.
SYMBOL_GROUPS = 16

ARTICLE_KEY = ("url", "published_at", "symbol")
_ARTICLE = ("url", "at", "symbol")
_SPAN = SPAN_SECONDS * 1_000_000
_KEPT = {"url": pa.string(), "at": pa.int64(), "symbol": pa.string(), "price": pa.float64(), "volume": pa.int64()}
_SUMS = "url string, at long, symbol string, ticks long, volume long, low_price double, high_price double"


def _in_time(happened: str, arrived: str) -> Column:
    return F.col(arrived) <= F.col(happened) + F.expr(f"INTERVAL {LATEST_DAYS} DAYS")


def _slot(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / SPAN_SECONDS)


def sum_after(articles: pd.DataFrame, ticks: pd.DataFrame, start: int) -> pd.DataFrame | None:
    """Add up the ticks of one half hour that come within the span after each article.

    Articles have ``url``, ``at`` (in microseconds, as ``start`` of the half hour) and
    ``symbol``, ticks have ``at``, ``symbol``, ``price`` and ``volume``. Articles that
    no tick follows are left out.
    """
    if articles.empty or ticks.empty:
        return None
    symbols = pd.Index(articles["symbol"].unique())
    code, name = symbols.get_indexer(ticks["symbol"]), symbols.get_indexer(articles["symbol"])
    place = code * 2 * _SPAN + ticks["at"].to_numpy() - start
    order = np.argsort(place)
    order = order[np.searchsorted(place[order], 0) :]  # Before these are the ticks of symbols that no article names.
    place, code = place[order], code[order]
    after = articles["at"].to_numpy() - start
    begin, end = (np.searchsorted(place, name * 2 * _SPAN + np.clip(t, 0, _SPAN)) for t in (after, after + _SPAN))
    some = np.flatnonzero(end > begin)
    begin, end, from_start = begin[some], end[some], after[some] < 0
    volume = np.r_[0, np.cumsum(ticks["volume"].to_numpy(np.int64)[order])]
    price = pd.Series(ticks["price"].to_numpy()[order])
    forth, back = price.groupby(code), price[::-1].groupby(code[::-1])
    low, high = (
        np.where(from_start, first.to_numpy()[end - 1], last.to_numpy()[::-1][begin])
        for first, last in ((forth.cummin(), back.cummin()), (forth.cummax(), back.cummax()))
    )
    return articles[[*_ARTICLE]].iloc[some].assign(ticks=end - begin, volume=volume[end] - volume[begin], low_price=low, high_price=high)


def _packed(rows: pd.DataFrame, columns: tuple[str, ...]) -> bytes:
    batch = pa.RecordBatch.from_arrays([pa.array(rows[c].to_numpy(), _KEPT[c]) for c in columns], columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(rows: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(rows).read_all().to_pandas()


def _follow(key: tuple[int, int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Sums that the new articles and ticks of a group add to those given before."""
    if state.hasTimedOut:
        state.remove()
        return
    start = int(key[0]) * _SPAN
    rows = pd.concat(list(batches))
    is_tick = rows["price"].notna()
    ticks, articles = rows[is_tick], rows[~is_tick].drop_duplicates(_ARTICLE)
    all_ticks, all_articles = ticks, articles
    if state.exists:
        old_articles, old_ticks = map(_unpacked, state.get)
        all_articles = pd.concat([old_articles, articles]).drop_duplicates(_ARTICLE)
        articles, all_ticks = all_articles[len(old_articles) :], pd.concat([old_ticks, ticks])
        new = [sum_after(old_articles, ticks, start), sum_after(articles, all_ticks, start)]
    else:
        new = [sum_after(articles, ticks, start)]
    yield from (sums for sums in new if sums is not None)
    state.update((_packed(all_articles, _ARTICLE), _packed(all_ticks, ("at", "symbol", "price", "volume"))))
    state.setTimeoutTimestamp((start + _SPAN) // 1000)


def trades_after_articles(articles: DataFrame, ticks: DataFrame, disorder_days: int = DISORDER_DAYS) -> DataFrame:
    """Number, volume and price range of a symbol's ticks in the half hour after an article names it.

    Takes two streams. Each micro-batch gives what it adds to an article's sums, at
    most a few rows for each article; ``merge_sums`` adds these up. Watermarks let go
    of a half hour once nothing that may still arrive belongs to it: a row can be a
    week late, and streams can be out of order by ``disorder_days`` on top of it.
    """
    delay = f"{LATEST_DAYS + disorder_days} days"
    named = (
        articles.where(_in_time("published_at", "fetched_at"))
        .withWatermark("published_at", delay)
        .select("url", F.col("published_at").alias("time"), F.explode("symbols").alias("symbol"))
        .where("symbol IS NOT NULL")
        .select("url", "time", F.upper("symbol").alias("symbol"), F.explode(F.array(_slot("time"), _slot("time") + 1)).alias("slot"))
        .withColumns({"price": F.lit(None).cast("double"), "volume": F.lit(0).cast("long")})
    )
    traded = (
        ticks.where(_in_time("event_time", "ingest_time"))
        .withWatermark("event_time", delay)
        .select(F.lit(None).cast("string").alias("url"), F.col("event_time").alias("time"), "symbol", _slot("event_time").alias("slot"), "price", "volume")
    )
    rows = named.union(traded).withColumns(
        {"at": F.unix_micros("time"), "symbols": F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_GROUPS))}
    )
    sums = rows.groupBy("slot", "symbols").applyInPandasWithState(
        _follow, _SUMS, "articles binary, ticks binary", "append", GroupStateTimeout.EventTimeTimeout
    )
    return sums.withColumn("published_at", F.timestamp_micros("at"))


def merge_sums(sums: DataFrame) -> DataFrame:
    """Add up what the half hours and micro-batches gave for each article."""
    return sums.groupBy(*ARTICLE_KEY).agg(
        F.sum("ticks").alias("ticks"),
        F.sum("volume").alias("volume"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
    )
