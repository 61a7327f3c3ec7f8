"""Prices around moments, related stocks and names in reports, against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
import unicodedata
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketspark.operators import asof, comovement, mentions


def test_prices_around_moments_of_a_hot_symbol(spark):
    numbers = random.Random(1)
    start = dt.datetime(2026, 6, 8, 1)
    time = lambda hours: start + dt.timedelta(minutes=numbers.randrange(60 * hours))
    # Made up: one symbol with nearly all ticks, many at the same minute; one with a single tick; one with none.
    ticks = [(i, "A", time(30), float(i)) for i in range(3000)] + [(5000, "B", start, 1.0)]
    moments = [(time(60), s, i % 2) for i, s in enumerate("AAABC" * 40)] + [(start - dt.timedelta(days=9), "A", 0)]
    found = asof.prices_around(
        spark.createDataFrame(ticks, "seq long, symbol string, event_time timestamp, price double").repartition(7),
        spark.createDataFrame(moments + moments[:3], "at timestamp, symbol string, kind int"),
    )
    expected = set()
    for at, symbol, kind in moments:
        own = [(t, i, p) for i, s, t, p in ticks if s == symbol]
        before, after = [x for x in own if x[0] <= at], [x for x in own if x[0] > at]
        expected.add((at, symbol, kind, max(before, default=None), min(after, default=None)))
    rows = [(*r[:3], *(x and tuple(x) for x in r[3:])) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_correlations_over_common_days_only():
    numbers = np.random.default_rng(2)
    rows = numbers.normal(scale=0.01, size=(30, 90))
    rows[numbers.random(rows.shape) < 0.2] = np.nan
    rows[3] = np.where(np.isnan(rows[3]), np.nan, 0.25)  # never varies
    rows[4] = rows[5] * -2  # opposite
    rows[6] = rows[7] + 1e6  # far from 0
    rows[8, :] = np.nan
    found, days = comovement.correlations(rows, rows[::-1])
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[::-1]):
            both = ~np.isnan(a) & ~np.isnan(b)
            assert days[i, j] == both.sum()
            if not both.sum() or np.ptp(a[both]) == 0 or np.ptp(b[both]) == 0:
                assert np.isnan(found[i, j])
            else:
                assert abs(found[i, j] - np.corrcoef(a[both], b[both])[0, 1]) < 1e-8 if 6 in (i, 29 - j) else 1e-12


def _plain_mentions(reports, listings):
    fold = lambda t: " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", t or "").casefold()).split())
    symbols = {}
    for symbol, name in listings:
        if fold(name):
            symbols.setdefault(fold(name), set()).add(symbol)
    counts = Counter()
    for report, *texts in reports:
        for text in map(fold, texts):
            places = []
            for name in symbols:
                at = text.find(name)
                while at >= 0:
                    around = text[at - 1 : at] + text[at + len(name) : at + len(name) + 1]
                    if not any(c.isalnum() or unicodedata.combining(c) for c in around):
                        places.append((at, at + len(name), name))
                    at = text.find(name, at + 1)
            for begin, end, name in places:
                if not any(b <= begin and end <= e and (b, e) != (begin, end) for b, e, _ in places):
                    counts.update((report, s) for s in symbols[name])
    return {(*key, n) for key, n in counts.items()}


def test_company_mentions_in_made_up_reports(spark):
    listings = [("A", "Hai Kar"), ("B", " HAI  kar "), ("C", "Hai Kar Group"), ("D", "Hai"), ("E", "(X) Pax Corp."), ("F", "  "), ("G", "Bình Phát"), ("H", "***"), ("A", "Hai Kar")]
    reports = [
        (1, "Hai Kar", None),
        (2, "hai\n kar\tgroup, Hai Hai Hai", "Hai KarX HaiKar xHai Kar (Hai Kar)"),
        (3, "a(X) Pax Corp. (x) pax corp.", "(X) Pax Corp.a (X) Pax Corp., (X)  Pax Corp ."),
        (4, unicodedata.normalize("NFD", "BÌNH PHÁT và Binh Phat"), "Bình Phát" * 2 + " ***"),
        (5, "Hai Kar Gr", "Hai_Kar Hai-Kar 1Hai Hai1"),
        (6, "", None),
        (7, "Hai " * 5000, "x" * 100_000),
    ]
    found = mentions.company_mentions(
        spark.createDataFrame(reports, "report_id long, title string, body string"),
        spark.createDataFrame(listings, "symbol string, company_name string"),
    )
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _plain_mentions(reports, listings)
