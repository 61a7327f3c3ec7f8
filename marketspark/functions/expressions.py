"""Column expressions used by several operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Sentiment terms of the news scorer. A term counts once when it occurs
# anywhere in the lower-cased text, also inside another word.
POSITIVE_TERMS = ("gain", "gains", "higher", "upbeat", "strong", "resilient", "supports")
NEGATIVE_TERMS = ("falls", "lower", "weak", "risk", "decline", "miss")
# Net term count that maps to a score of 1.0.
SENTIMENT_DIVISOR = 5

# The dashboard's trading session: Monday to Friday, 09:30:00 to 15:00:59 in
# Vietnam time (minutes 570 to 900 of the day), no lunch break, no holidays.
SESSION_ZONE = "Asia/Ho_Chi_Minh"
SESSION_FIRST_MINUTE = 570
SESSION_LAST_MINUTE = 900

# Exact decimal type for averaging double prices without float drift.
EXACT = DecimalType(28, 10)


def parse_list(text: str | None, upper: bool = True) -> list[str]:
    """Parse a settings list: split on commas, trim, optionally upper-case,
    drop blanks and repeats (first occurrence kept)."""
    out: list[str] = []
    for part in (text or "").split(","):
        item = part.strip()
        if upper:
            item = item.upper()
        if item and item not in out:
            out.append(item)
    return out


def clamp_limit(k: int | None, default: int, upper: int) -> int:
    """A requested row limit, defaulted and clamped to [1, upper]."""
    value = default if k is None else int(k)
    return max(1, min(upper, value))


def percent_change(close: Column, open_: Column, scale: int = 4) -> Column:
    """(close - open) / open * 100, rounded half away from zero; null when
    either side is null or open is 0.

    Prices that a decimal with six places holds exactly are computed in exact
    decimals, larger or finer ones in double precision.
    """
    c, o = close.try_cast(DecimalType(18, 6)), open_.try_cast(DecimalType(18, 6))
    exact = (c.cast("double") == close.cast("double")) & (o.cast("double") == open_.cast("double"))
    ratio = F.try_divide((c - o) * F.lit(100), o)
    x, y = close.cast("double"), open_.cast("double")
    return F.when(F.coalesce(exact, F.lit(False)), F.when(o != 0, F.round(ratio, scale)).cast("double")).otherwise(
        F.when(y != 0, F.round((x - y) / F.nullif(y, F.lit(0.0)) * 100, scale))
    )


def whole_percent(part: Column, whole: Column) -> Column:
    """round(100 * part / whole) for non-negative integers, halves up, in
    integer arithmetic so ties are exact."""
    return F.floor((part * 200 + whole) / (whole * 2)).cast("int")


def sentiment_counts(title: Column, content: Column) -> tuple[Column, Column]:
    """Numbers of distinct positive and negative terms in title + ' ' + content."""
    text = F.lower(F.concat(title, F.lit(" "), F.coalesce(content, F.lit(""))))

    def count(terms: tuple[str, ...]) -> Column:
        total = F.lit(0)
        for term in terms:
            total = total + F.when(text.contains(term), 1).otherwise(0)
        return total.cast("int")

    return count(POSITIVE_TERMS), count(NEGATIVE_TERMS)


def sentiment_score(positive: Column, negative: Column) -> Column:
    """(positive - negative) / 5 clamped to [-1, 1], 3 decimals, as decimal(18,6)."""
    raw = (positive - negative).cast(DecimalType(10, 0)) / F.lit(SENTIMENT_DIVISOR)
    clamped = F.greatest(F.lit(-1), F.least(F.lit(1), raw))
    return F.round(clamped, 3).cast(DecimalType(18, 6))


def in_market_session(event_time: Column) -> Column:
    """True when the instant falls in the trading session, in Vietnam time."""
    local = F.from_utc_timestamp(event_time, SESSION_ZONE)
    minute = F.hour(local) * 60 + F.minute(local)
    return (F.weekday(local) < 5) & minute.between(SESSION_FIRST_MINUTE, SESSION_LAST_MINUTE)


def date_id(d: Column) -> Column:
    """Integer date key yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
