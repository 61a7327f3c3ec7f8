"""Removing passages that occur earlier in a corpus.

A window is a number of consecutive words. Windows that occur earlier, in a
document with a smaller id or further up in the same one, are found level by
level: short windows first, and only around those that are repeated, windows of
twice the length, until the wanted length is reached or none is left.

At the first level not every window is looked at. Of all short windows within a
long one, the one with the smallest hash stands for it. Equal long windows choose
equal short ones, so a long window is repeated only if its short one is.

Hashes are dealt to buckets, with the hashes of many documents packed in one row.
A task that meets a window twice answers for the later one itself and sends only
the first one on, so a passage that is in every third document weighs no more than
the number of tasks. Only texts that share an id, with the passage at the same
position, are all sent on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.frames import prepare, read, stored, text_slices
from marketspark.llm.mixing import word_count
from marketspark.llm.words import Words, split_words, window_hashes

WINDOW = 20
# Windows shorter than this are repeated by chance too often to be worth a level.
SHORTEST = 8
# Bytes of text whose windows share a bucket, on average.
BUCKET_BYTES = 32 << 20
# Windows that a task holds before it sends them on.
CHUNK = 2_000_000

# A packed row has windows by hash, document and position, and a table of its
# documents; without hashes, it has windows that are already known as found.
_PACKED = "bucket long, hashes binary, document binary, position binary, places binary, text_hashes binary"
_FOUND = "place long, text_hash long, found binary"
_SCHEMA = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.binary()) for f in _PACKED.split(", ")])


def levels(window: int) -> list[int]:
    """Window lengths from the shortest to the wanted one, each twice the last."""
    lengths = [window]
    while lengths[0] % 2 == 0 and lengths[0] // 2 >= SHORTEST:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def windows_to_look_up(words: Words, lengths: list[int], level: int, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of a level begin that may lie in a repeated one of full length, and their hashes.

    ``found`` marks the words where a repeated window of the level before begins.
    """
    window, length, n = lengths[-1], lengths[level], len(words.hashes)
    text = words.text_of_word()
    inside = text[: max(0, n - window + 1)] == text[window - 1 :]
    begin = np.flatnonzero(inside)
    if not len(begin):
        return begin, np.zeros(0, np.uint64)
    if level < 2:
        room = window - lengths[0] + 1
        short = window_hashes(words.hashes, lengths[0])
        least = np.lib.stride_tricks.sliding_window_view(short, room)
        chosen = begin + least.argmin(axis=1)[begin]
    if level == 0:
        wanted = np.zeros(n, bool)
        wanted[chosen] = True
    else:
        if level == 1:
            alive = begin[found[chosen]]
        else:
            parts = window - lengths[level - 1] + 1
            sums = np.r_[0, np.cumsum(found)]
            alive = begin[sums[begin + parts] - sums[begin] == parts]
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, alive, 1)
        np.add.at(change, alive + window - length + 1, -1)
        wanted = np.cumsum(change[:-1]) > 0
    begin = np.flatnonzero(wanted)
    return begin, (window_hashes(words.hashes, length) if level else short)[begin]


def _repeated(hashes: np.ndarray, place: np.ndarray, position: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which windows are repeated, at the last level which begin earlier too; and the first of each hash."""
    order = np.lexsort((position, place, hashes))
    h, d, p = hashes[order], place[order], position[order]
    new = np.r_[True, h[1:] != h[:-1]][: len(h)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(h) else np.zeros(0, np.int64)
    if last:
        hit = (d != d[first]) | (p != p[first])
    else:
        hit = ~new
        hit[first[hit]] = True
    return order[hit], order[new]


def _pack(bucket: int, hashes: np.ndarray | None, document: np.ndarray, position: np.ndarray, keys: np.ndarray) -> dict:
    used, document = np.unique(document, return_inverse=True)
    return {
        "bucket": bucket,
        "hashes": None if hashes is None else hashes.tobytes(),
        "document": document.astype(np.uint32).tobytes(),
        "position": position.astype(np.uint32).tobytes(),
        "places": keys[used, 0].tobytes(),
        "text_hashes": keys[used, 1].tobytes(),
    }


def _deal(chunk: list[tuple[np.ndarray, ...]], keys: list[tuple[int, int]], buckets: int, last: bool) -> Iterator[dict]:
    """Pack the windows of a chunk by bucket; those that the chunk itself answers come without hashes."""
    hashes, document, position = (np.concatenate(x) for x in zip(*chunk))
    table = np.array(keys, np.int64).reshape(-1, 2)
    hit, first = _repeated(hashes, table[document, 0], position, last)
    if len(hit):
        hit.sort()
        yield _pack(int(table[document[hit[0]], 1]) % buckets, None, document[hit], position[hit], table)
    if last:  # Other texts may share the first one's id and position; each has to be answered.
        tied = np.ones(len(hashes), bool)
        tied[hit] = tied[first] = False
        tied = np.flatnonzero(tied)
        order, new = _documents(hashes[tied], table[document[tied], 1])
        first = np.concatenate([first, tied[order[new]]])
    first.sort()
    bucket = (hashes[first] % np.uint64(buckets)).astype(np.int64)
    for number, part in _by_bucket(bucket):
        part = first[part]
        yield _pack(number, hashes[part], document[part], position[part], table)


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of each bucket number, in order."""
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for part in np.split(order, edges[1:]) if len(order) else []:
        yield int(bucket[part[0]]), part


def _look_up(lengths: list[int], level: int, buckets: int):
    """Reads texts with the windows found before, gives packed windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = level == len(lengths) - 1
        chunk, keys, held = [], [], 0
        for batch in batches:
            places, text_hashes = (batch.column(c).to_pylist() for c in ("place", "text_hash"))
            for row, texts in text_slices(batch.column("text")):
                words = split_words(texts)
                found = np.zeros(len(words.hashes), bool)
                if level:
                    for i, begins in enumerate(batch.column("found")[row : row + len(texts)].to_pylist()):
                        found[words.bounds[i] + np.frombuffer(begins, np.uint32)] = True
                begin, hashes = windows_to_look_up(words, lengths, level, found)
                text = words.text_of_word()[begin]
                chunk.append((hashes, len(keys) + text, begin - words.bounds[text]))
                keys += zip(places[row : row + len(texts)], text_hashes[row : row + len(texts)])
                held += len(begin)
                if held >= CHUNK:
                    yield pa.RecordBatch.from_pylist(list(_deal(chunk, keys, buckets, last)), _SCHEMA)
                    chunk, keys, held = [], [], 0
        if held:
            yield pa.RecordBatch.from_pylist(list(_deal(chunk, keys, buckets, last)), _SCHEMA)

    return run


def _unpack(packed: pa.Table) -> tuple[np.ndarray, ...]:
    """Place, text hash, position, window hash and whether it is known as found, for each window."""
    columns = [], [], [], [], []
    for row in packed.to_pylist():
        document = np.frombuffer(row["document"], np.uint32)
        columns[0].append(np.frombuffer(row["places"], np.int64)[document])
        columns[1].append(np.frombuffer(row["text_hashes"], np.int64)[document])
        columns[2].append(np.frombuffer(row["position"], np.uint32))
        columns[3].append(np.frombuffer(row["hashes"] or bytes(8 * len(document)), np.uint64))
        columns[4].append(np.full(len(document), row["hashes"] is None))
    return tuple(map(np.concatenate, columns))


def _documents(place: np.ndarray, text_hash: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by document, and where in it each document begins."""
    order = np.lexsort((text_hash, place))
    place, text_hash = place[order], text_hash[order]
    new = np.r_[True, (place[1:] != place[:-1]) | (text_hash[1:] != text_hash[:-1])][: len(order)]
    return order, np.flatnonzero(new)


def _answer(buckets: int, last: bool):
    """Reads the windows of one bucket; packs the repeated ones for the buckets of their documents."""

    def run(packed: pa.Table) -> pa.Table:
        place, text_hash, position, hashes, known = _unpack(packed)
        asked = np.flatnonzero(~known)
        hit = asked[_repeated(hashes[asked], place[asked], position[asked], last)[0]]
        hit = np.concatenate([np.flatnonzero(known), hit])
        place, text_hash, position = place[hit], text_hash[hit], position[hit]
        order, new = _documents(place, text_hash)
        table = np.stack([place[order[new]], text_hash[order[new]]], axis=1)
        document = np.repeat(np.arange(len(new)), np.diff(np.r_[new, len(order)]))
        rows = [_pack(b, None, document[i], position[order[i]], table) for b, i in _by_bucket(table[document, 1] % buckets)]
        return pa.Table.from_pylist(rows, _SCHEMA)

    return run


def _gather(packed: pa.Table) -> pa.Table:
    """Reads the repeated windows of one bucket of documents, gives their positions by document."""
    place, text_hash, position, _, _ = _unpack(packed)
    order, new = _documents(place, text_hash)
    parts = [position[order[i:j]].tobytes() for i, j in zip(new, np.r_[new[1:], len(order)])]
    return pa.table([pa.array(place[order[new]]), pa.array(text_hash[order[new]]), pa.array(parts, pa.binary())], ["place", "text_hash", "found"])


def cut(text: bytes | None, begins: np.ndarray, window: int) -> tuple[bytes | None, int, list[tuple[int, int]]]:
    """Remove the words of the windows that begin at the given words.

    Returns the text that is left, the number of words before, and the ranges
    of removed words. A text that loses nothing stays as it is; elsewhere what
    is left on both sides of a removed range is joined by a space.
    """
    words = split_words([text])
    n = len(words.hashes)
    if not len(begins):
        return text, n, []
    change = np.zeros(n + 2, np.int64)
    np.add.at(change, begins + 1, 1)
    np.add.at(change, begins + window + 1, -1)
    gone = np.r_[np.cumsum(change)[: n + 1] > 0, False]
    edges = np.flatnonzero(gone[1:] != gone[:-1])
    removed = list(zip(edges[0::2].tolist(), edges[1::2].tolist()))
    kept = zip([0, *edges[1::2].tolist()], [*edges[0::2].tolist(), n])
    return b" ".join(words.data[words.begin[i] : words.end[j - 1]] for i, j in kept if i < j), n, removed


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word out that lies in a window which begins earlier in the corpus too.

    Returns ``row`` (the input row as a struct, so no column can clash),
    ``text`` (what is left), ``n_words`` (before) and ``removed``, the ranges of
    removed words. Windows are judged on the input, not on what is left of it.

    Null and empty texts and those shorter than a window stay as they are.
    Ids are integers; a null id comes after all others. Rows that share an id
    count as one place: equal windows at equal positions of them both stay.
    """
    spark = prepare(docs.sparkSession)
    lengths = levels(window)
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("place"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    texts = keyed.select("place", "text_hash", F.col(f"row.{text_col}").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    rows = texts
    for level in range(len(lengths)):
        packed = rows.mapInArrow(_look_up(lengths, level, buckets), _PACKED)
        answers = packed.groupBy("bucket").applyInArrow(_answer(buckets, level == len(lengths) - 1), _PACKED)
        found = answers.groupBy("bucket").applyInArrow(_gather, _FOUND)
        if level < len(lengths) - 1:
            found = stored(found, "repeated-windows")
            if found.isEmpty():
                break
            rows = texts.join(found, ["place", "text_hash"])

    @F.arrow_udf("text binary, removed array<struct<begin:int,end:int>>")
    def cut_texts(text: pa.Array, found: pa.Array) -> pa.Array:
        parts = [
            (None, 0, []) if f is None else cut(t, np.frombuffer(f, np.uint32).astype(np.int64), window)
            for t, f in zip(text.to_pylist(), found.to_pylist())
        ]
        kept, _, removed = zip(*parts) if parts else ((), (), ())
        ranges = pa.array([[{"begin": i, "end": j} for i, j in r] for r in removed], pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), ranges], ["text", "removed"])

    # Most texts lose nothing; these stay where they are.
    text, repeated = F.col(f"row.{text_col}"), F.col("found").isNotNull()
    done = keyed.join(found, ["place", "text_hash"], "left").withColumn(
        "done", cut_texts(F.when(repeated, text.cast("binary")), "found")
    )
    return done.select(
        "row",
        F.when(repeated, F.col("done.text").cast("string")).otherwise(text).alias("text"),
        word_count(text).cast("int").alias("n_words"),
        "done.removed",
    )


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each row of the ``documents`` table is repeated, and a digest of what is left."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    left = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "row.doc_id", F.col("n_words").cast("long").alias("n_words"), removed.alias("n_removed"), F.sha2(left, 256).alias("kept_sha256")
    )
