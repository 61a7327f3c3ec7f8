"""Finding listed company names in texts that carry no symbols.

A name can only stand where its first token does, and only as many tokens long as
some name is. A bit map of fixed size, built from all names, tells nearly all
other places apart within the task that reads the text; what is left is joined
with the names themselves. So the names may be as many as they like, and no text
is shuffled.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Letters and digits of any script, with accents that have no composed form.
_ACCENT = "[\\u0300-\\u036f]"
_WORD = f"(?:[^\\W_]{_ACCENT}*)"
_TOKEN = re.compile(f"{_WORD}+|\\S")
_IN_WORD = re.compile(f"{_WORD}|{_ACCENT}")
# Bits of the map: 2 MB, however many names there are.
MAP_BITS = 1 << 24
_FIRST = "^"


def plain(text: str | None) -> str:
    """Text as names are compared: composed accents, one space for any white space, no case."""
    folded = unicodedata.normalize("NFC", text or "").casefold()
    return " ".join(unicodedata.normalize("NFC", folded).split())


def company_names(listings: DataFrame) -> DataFrame:
    """Each symbol with its company name in plain form, its first token and number of tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [plain(n) for n in batch.column("company_name").to_pylist()]
            tokens = [_TOKEN.findall(n) for n in names]
            columns = [batch.column("symbol"), pa.array(names, pa.string())]
            columns += [pa.array([t[0] if t else None for t in tokens], pa.string()), pa.array(map(len, tokens), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["symbol", "name", "first", "size"])

    rows = listings.select("symbol", "company_name").distinct()
    return rows.mapInArrow(run, "symbol string, name string, first string, size int").where("size > 0").distinct()


def _bit_map(texts: DataFrame) -> np.ndarray:
    """A bit for the check sum of each text, as bytes."""
    # Spark's parts of 4096 bytes hold the bits from 1 on.
    bit = 1 + F.pmod(F.crc32(F.col(texts.columns[0]).cast("binary")), F.lit(MAP_BITS))
    parts = texts.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
    found = np.zeros((MAP_BITS // 32768, 4096), np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect():
        found[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def _maybe(bits: np.ndarray, text: str) -> bool:
    place = zlib.crc32(text.encode()) % MAP_BITS
    return bool(bits[place // 8] >> (place % 8) & 1)


def possible_places(text: str, sizes: list[int], bits: np.ndarray) -> Iterator[tuple[int, int, str]]:
    """Begin, end and wording of the places in a plain text where a name may stand as whole words."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    for i, (begin, end) in enumerate(tokens):
        if (begin and _IN_WORD.match(text, begin - 1)) or not _maybe(bits, _FIRST + text[begin:end]):
            continue
        for size in sizes:
            if i + size > len(tokens):
                break
            until = tokens[i + size - 1][1]
            if not _IN_WORD.match(text, until) and _maybe(bits, text[begin:until]):
                yield begin, until, text[begin:until]


def company_mentions(reports: DataFrame, listings: DataFrame) -> DataFrame:
    """How often each report names the company of a symbol: report_id, symbol, mentions.

    Title and body are searched apart, as a whole. A name counts as whole words
    only, and not inside a longer name. Symbols that share a name all get a row;
    null texts are empty, and blank names are never found.
    """
    names = company_names(listings)
    keys = names.select("name").union(names.select(F.concat(F.lit(_FIRST), "first")))
    bits = _bit_map(keys)
    sizes = sorted(r["size"] for r in names.select("size").distinct().collect())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (report, part, *place)
                for part in ("title", "body")
                for report, text in zip(batch.column("report_id").to_pylist(), batch.column(part))
                for place in possible_places(plain(text.as_py()), sizes, bits)
            ]
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["report_id", "part", "begin", "end", "name"]
            )

    places = reports.select("report_id", "title", "body").mapInArrow(
        run, "report_id long, part string, begin int, end int, name string"
    )
    found = places.join(names.select("name").distinct(), "name", "left_semi")
    # What contains a place begins earlier, or at the same point and is longer.
    before = Window.partitionBy("report_id", "part").orderBy("begin", F.col("end").desc())
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    whole = found.withColumn("reach", reach).where("reach IS NULL OR reach < end")
    counted = whole.groupBy("report_id", "name").agg(F.count("*").alias("mentions"))
    return counted.join(names.select("name", "symbol"), "name").select("report_id", "symbol", "mentions")
