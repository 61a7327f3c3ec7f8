"""Tick decoding and the tick-derived tables: bars, quotes, raw ticks, history.

Arrival order is the log offset, carried as ``seq``. Open, close and the latest
quote follow ``seq`` (a late tick that arrives last becomes the close of its old
bar and the symbol's quote), never an unordered first/last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketspark.functions.expressions import in_market_session

TICK_COLUMNS = ("seq", "symbol", "event_time", "event_date", "price", "volume", "source")
BAR_COLUMNS = (
    "symbol",
    "event_date",
    "window_start",
    "window_end",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
)
QUOTE_COLUMNS = ("symbol", "price", "volume", "event_time", "source")

# Every field is read as text first: a typed reader would null a numeric
# string price or a fractional volume instead of coercing it.
_CORRUPT = "_corrupt_record"
_FIELDS = StructType(
    [StructField(n, StringType()) for n in ("symbol", "event_time", "price", "volume", "source")]
    + [StructField(_CORRUPT, StringType())]
)
_STRICT = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_ONE_OBJECT = r"^\s*\{[^{}]*\}\s*$"
# Full date, 'T', time with optional fraction, optional 'Z' or offset.
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"
# An offset in whole hours, which needs its minutes before it can be cast.
_HOURS_ONLY = r"(T.*[+-]\d{2})$"
# Numbers as JSON and numeric strings write them; a cast alone would also take
# a type suffix as in "1.5d".
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_WHOLE_PART = r"^\s*([+-]?\d+)(\.\d*)?\s*$"


def parse_messages(messages: DataFrame, keep_message: bool = True) -> DataFrame:
    """Decode every message and name the first failing check, if any.

    Input: ``seq`` (or ``offset``), ``value`` and optionally ``ingest_time``.
    Output: seq, value, ingest_time, the typed tick fields and ``reason``
    (null for a good tick). Without ``keep_message`` the raw value and ingest
    time are left out, so good ticks do not carry the message text along.
    """
    if "seq" not in messages.columns:
        messages = messages.withColumnRenamed("offset", "seq")
    # A parser stops at the end of the first object. Nothing can follow it in a
    # text with one pair of braces. In others, it has to be valid as the only
    # element of an array, where an object with more text after it isn't.
    alone = F.when(F.col("value").rlike(_ONE_OBJECT), True).otherwise(
        (F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1) & F.col("value").rlike(r"^\s*\{[\s\S]*\}\s*$")
    )
    fields = F.from_json("value", _FIELDS, _STRICT)
    ingest = F.col("ingest_time") if "ingest_time" in messages.columns else F.lit(None).cast("timestamp")
    # inline() over a one-element array is a Generate node: filters on the
    # decoded fields stop above it, so each message's JSON is parsed once
    # instead of once per reference in a pushed-down filter.
    parsed = messages.select(
        "seq", "value", ingest.alias("ingest_time"), F.inline(F.array(F.struct(alone.alias("_alone"), fields.alias("_f"))))
    )

    raw_time = F.col("_f.event_time")
    iso = raw_time.rlike(_ISO_TIME)
    zoned = F.when(raw_time.rlike(_HAS_ZONE), F.regexp_replace(raw_time, _HOURS_ONLY, "$1:00")).otherwise(
        F.concat(raw_time, F.lit("Z"))
    )
    event_time = F.when(iso, F.expr("try_cast(_zoned AS TIMESTAMP)"))
    event_date = F.when(iso, F.expr("try_cast(substr(_f.event_time, 1, 10) AS DATE)"))
    price = F.when(F.col("_f.price").rlike(_NUMBER), F.col("_f.price").try_cast("double"))
    vol_text = F.col("_f.volume")
    # The digits before the point are exact; a double would round long ones.
    volume_value = F.when(
        vol_text.rlike(_NUMBER),
        F.coalesce(
            F.regexp_extract(vol_text, _WHOLE_PART, 1).try_cast("bigint"), vol_text.try_cast("double").try_cast("bigint")
        ),
    )
    # Only a message without a volume is searched for the field, which may be null.
    has_volume = vol_text.isNotNull() | F.coalesce(F.array_contains(F.json_object_keys("value"), "volume"), F.lit(False))

    typed = parsed.withColumn("_zoned", zoned).select(
        "seq",
        "value",
        "ingest_time",
        "_alone",
        F.col(f"_f.{_CORRUPT}").alias("_corrupt"),
        F.upper(F.col("_f.symbol")).alias("symbol"),
        event_time.alias("event_time"),
        event_date.alias("event_date"),
        price.alias("price"),
        F.when(has_volume, volume_value).otherwise(F.lit(0).cast("bigint")).alias("volume"),
        F.coalesce(F.col("_f.source"), F.lit("unknown")).alias("source"),
    )
    reason = (
        F.when(~F.coalesce("_alone", F.lit(False)) | F.col("_corrupt").isNotNull(), "bad_json")
        .when(F.col("symbol").isNull(), "missing_symbol")
        .when(F.col("event_time").isNull() | F.col("event_date").isNull(), "bad_event_time")
        .when(F.col("price").isNull(), "bad_price")
        .when(F.col("volume").isNull(), "bad_volume")
    )
    carried = ("value", "ingest_time", *TICK_COLUMNS[1:]) if keep_message else TICK_COLUMNS[1:]
    columns = F.struct(*[F.col(c) for c in carried], reason.alias("reason"))
    # A second one-row generator keeps the reason filter from re-deriving
    # every typed field below it.
    return typed.select("seq", F.inline(F.array(columns)))


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Typed ticks of the messages that decode; repeated deliveries stay."""
    return parse_messages(messages, keep_message=False).where(F.col("reason").isNull()).select(*TICK_COLUMNS)


def tick_rejects(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, with the first failing check as reason."""
    return parse_messages(messages).where(F.col("reason").isNotNull()).select("seq", "value", "reason")


def reject_rows(parsed: DataFrame) -> DataFrame:
    """Rejected messages of parsed output, with the ingest date they are filed under."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "seq", "value", "reason", F.to_date("ingest_time").alias("ingest_date")
    )


def _bars(ticks: DataFrame, first: Column, last: Column, *more: Column) -> DataFrame:
    start = F.date_trunc("minute", F.col("event_time"))
    return (
        ticks.groupBy("symbol", start.alias("window_start"))
        .agg(
            F.min_by("event_date", first).alias("event_date"),
            F.min_by("price", first).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", last).alias("close_price"),
            F.sum("volume").alias("volume"),
            *more,
        )
        .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 MINUTE"))
    )


def ohlcv_1m(ticks: DataFrame) -> DataFrame:
    """One-minute bars per symbol; open and close follow arrival order."""
    return _bars(ticks, F.col("seq"), F.col("seq")).select(*BAR_COLUMNS)


PARTIAL_BAR_COLUMNS = (*BAR_COLUMNS, "first_seq", "last_seq", "n_ticks")


def partial_bars(ticks: DataFrame) -> DataFrame:
    """Bars of some of the ticks, with what it takes to merge them with the bars of others."""
    more = (F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count("*").alias("n_ticks"))
    return _bars(ticks, F.col("seq"), F.col("seq"), *more).select(*PARTIAL_BAR_COLUMNS)


def merge_bars(parts: DataFrame) -> DataFrame:
    """Whole bars from the partial bars of one or more streams (column ``stream``).

    Each stream has read the log on its own, so of their bars for a minute, the
    one with the most ticks counts.
    """
    values = BAR_COLUMNS[1:2] + BAR_COLUMNS[3:]
    by_stream = parts.groupBy("stream", "symbol", "window_start").agg(
        F.min_by("event_date", "first_seq").alias("event_date"),
        F.max("window_end").alias("window_end"),
        F.min_by("open_price", "first_seq").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "last_seq").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.sum("n_ticks").alias("n_ticks"),
    )
    whole = by_stream.groupBy("symbol", "window_start").agg(F.max_by(F.struct(*values), "n_ticks").alias("_bar"))
    return whole.select("symbol", "window_start", "_bar.*").select(*BAR_COLUMNS)


def continue_bars(stored: DataFrame, later: DataFrame) -> DataFrame:
    """Stored bars that go on with the bars of later ticks. A missing volume of either counts as 0."""
    part = lambda bars, order: bars.select(*BAR_COLUMNS).withColumn("_order", F.lit(order))
    return (
        part(stored, 0)
        .unionByName(part(later, 1))
        .groupBy("symbol", "event_date", "window_start")
        .agg(
            F.max("window_end").alias("window_end"),
            F.min_by("open_price", "_order").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "_order").alias("close_price"),
            F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
        )
        .select(*BAR_COLUMNS)
    )


def ohlcv_1m_event_time(ticks: DataFrame) -> DataFrame:
    """One-minute bars whose open and close follow event time, then arrival."""
    order = F.struct("event_time", "seq")
    return _bars(ticks, order, order).select(*BAR_COLUMNS)


def latest_prices(ticks: DataFrame) -> DataFrame:
    """The quote of each symbol's last-arriving tick."""
    return ticks.groupBy("symbol").agg(
        F.max_by("price", "seq").alias("price"),
        F.max_by("volume", "seq").alias("volume"),
        F.max_by("event_time", "seq").alias("event_time"),
        F.max_by("source", "seq").alias("source"),
    )


def newest_rows(rows: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Per key, the row with the largest ``order``."""
    others = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_row")).select(*keys, "_row.*")


def latest_with_seq(ticks: DataFrame) -> DataFrame:
    """latest_prices plus the winning seq, for merges across batches."""
    return ticks.groupBy("symbol").agg(
        F.max("seq").alias("seq"),
        F.max_by("price", "seq").alias("price"),
        F.max_by("volume", "seq").alias("volume"),
        F.max_by("event_time", "seq").alias("event_time"),
        F.max_by("source", "seq").alias("source"),
    )


def merge_latest(snapshot: DataFrame, newer: DataFrame) -> DataFrame:
    """Overlay newer quotes on a snapshot: newer rows win, other symbols stay."""
    kept = snapshot.join(newer.select("symbol"), "symbol", "left_anti")
    return kept.select(*QUOTE_COLUMNS).unionByName(newer.select(*QUOTE_COLUMNS))


def merge_latest_at(ticks: DataFrame, cut: int) -> DataFrame:
    """Quotes of the ticks up to ``cut`` overlaid with those after it, in one pass.

    Each side of the cut gives a symbol one quote; the newer side's wins.
    """
    quote = F.struct(*QUOTE_COLUMNS[1:])
    sides = ticks.groupBy("symbol").agg(
        F.max_by(quote, F.when(F.col("seq") <= cut, F.col("seq"))).alias("_old"),
        F.max_by(quote, F.when(F.col("seq") > cut, F.col("seq"))).alias("_new"),
    )
    return sides.select("symbol", F.coalesce("_new", "_old").alias("_q")).select("symbol", "_q.*")


def raw_tick_rows(ticks: DataFrame) -> DataFrame:
    """One tick per (symbol, event_date, millisecond); the later arrival wins.

    Keeps ``seq`` so that later batches can be merged in with the same rule.
    """
    ms = F.date_trunc("millisecond", F.col("event_time"))
    return ticks.groupBy("symbol", "event_date", ms.alias("event_time")).agg(
        F.max("seq").alias("seq"),
        F.max_by("price", "seq").alias("price"),
        F.max_by("volume", "seq").alias("volume"),
        F.max_by("source", "seq").alias("source"),
    )


def store_raw_ticks(ticks: DataFrame) -> DataFrame:
    return raw_tick_rows(ticks).select("symbol", "event_date", "event_time", "price", "volume", "source")


HISTORY_LENGTH = 40


def history_rows(ticks: DataFrame, length: int = HISTORY_LENGTH, columns=("price",)) -> DataFrame:
    """Each symbol's ``length`` last-arriving ticks as (symbol, seq, ...) rows.

    The row_number filter is planned as a map-side WindowGroupLimit, so even a
    symbol holding a large share of all ticks reaches the shuffle as at most
    ``length`` rows per input partition.
    """
    newest = Window.partitionBy("symbol").orderBy(F.col("seq").desc())
    return (
        ticks.select("symbol", "seq", *columns)
        .withColumn("_n", F.row_number().over(newest))
        .where(F.col("_n") <= length)
        .drop("_n")
    )


def live_state(ticks: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Per symbol, the latest quote and the last ``length`` prices, in one pass.

    A symbol's latest tick is the newest row of its history, so a single
    ranking (map-side limited) and a single aggregation give both.
    Columns: symbol, price, volume, event_time, source, prices.
    """
    rows = history_rows(ticks, length, columns=("price", "volume", "event_time", "source"))
    ordered = F.array_sort(F.collect_list(F.struct("seq", "price", "volume", "event_time", "source")))
    last = F.element_at(F.col("_h"), -1)
    return (
        rows.groupBy("symbol")
        .agg(ordered.alias("_h"))
        .select(
            "symbol",
            last["price"].alias("price"),
            last["volume"].alias("volume"),
            last["event_time"].alias("event_time"),
            last["source"].alias("source"),
            F.col("_h.price").alias("prices"),
        )
    )


def collect_history(rows: DataFrame) -> DataFrame:
    """Fold (symbol, seq, price) rows into the ordered price array per symbol."""
    ordered = F.array_sort(F.collect_list(F.struct("seq", "price")))
    return (
        rows.groupBy("symbol")
        .agg(ordered.alias("_h"))
        .select(
            "symbol",
            F.col("_h.price").alias("prices"),
            F.size("_h").cast("int").alias("n_prices"),
            F.col("_h")[0]["seq"].alias("first_seq"),
            F.element_at("_h", -1)["seq"].alias("last_seq"),
        )
    )


def price_history(ticks: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Per symbol, the prices of its last ``length`` ticks, oldest first."""
    return collect_history(history_rows(ticks, length))


def flag_market_session(ticks: DataFrame) -> DataFrame:
    return ticks.select("seq", "symbol", "event_time", in_market_session(F.col("event_time")).alias("in_session"))


def publish_ticks(ticks: DataFrame) -> DataFrame:
    """Typed ticks as keyed JSON messages (seq, key, value).

    event_time is written in UTC with microseconds, so decoding the value
    again yields the same instant, price, volume and source.
    """
    when = F.date_format(F.col("event_time"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    body = F.struct(
        F.col("symbol").alias("symbol"),
        when.alias("event_time"),
        F.col("price").alias("price"),
        F.col("volume").alias("volume"),
        F.col("source").alias("source"),
    )
    return ticks.select("seq", F.col("symbol").alias("key"), F.to_json(body).alias("value"))


WATERMARK_SECONDS = 600


def tick_lateness(parsed: DataFrame, bound_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Per symbol: how late its ticks reach the log (ingest_time - event_time).

    ``late_ticks`` counts ticks later than ``bound_seconds`` (by default a
    ten-minute watermark, beyond which a bounded bar stream drops them).
    Input: parse_messages output with ingest_time.
    """
    good = parsed.where(F.col("reason").isNull() & F.col("ingest_time").isNotNull())
    delay = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1_000_000)
    return good.groupBy("symbol").agg(
        F.count("*").alias("n_ticks"),
        F.count_if(delay > bound_seconds).alias("late_ticks"),
        F.max(delay).cast("double").alias("max_delay_seconds"),
        F.count_if(delay > 86_400).alias("days_late_ticks"),
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once: the same key and value again.

    One row per repeated (key, value) with the number of deliveries and the
    first and last offsets.
    """
    if "seq" not in messages.columns:
        messages = messages.withColumnRenamed("offset", "seq")
    return (
        messages.groupBy("key", "value")
        .agg(F.count("*").alias("deliveries"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .where(F.col("deliveries") > 1)
        .select("key", "first_seq", "last_seq", "deliveries")
    )


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Rejected messages per ingest date and reason."""
    return (
        parsed.where(F.col("reason").isNotNull())
        .groupBy(F.to_date("ingest_time").alias("ingest_date"), "reason")
        .agg(F.count("*").alias("messages"))
    )


# Size of a price summary: ranks are off by about 0.3% at most, however many summaries are merged.
SKETCH_SIZE = 1000
PRICE_SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def price_sketches(ticks: DataFrame) -> DataFrame:
    """A quantile sketch of the prices of each symbol and date, with the exact number of ticks."""
    sketch = F.kll_sketch_agg_double("price", SKETCH_SIZE)
    return ticks.groupBy("symbol", "event_date").agg(F.count("*").alias("ticks"), sketch.alias("sketch"))


def price_distribution(sketches: DataFrame) -> DataFrame:
    """The usual price range per symbol over all dates of the given sketches."""
    merged = sketches.groupBy("symbol").agg(
        F.sum("ticks").alias("ticks"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    shares = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in PRICE_SHARES.items()]
    return merged.select("symbol", "ticks", *shares)
