"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
shingles. Documents are linked when their fingerprints differ in a few bits.

Links are found through an inverted index of byte positions. If two
fingerprints differ in at most three bits, at least five of their eight bytes
agree, so at least three of these lie in the same half of the fingerprint. The
index lists each fingerprint under every three positions of a half with their
bytes. Pairs that meet in a list are tallied: those that share fewer bytes than
guaranteed are dropped, the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.components import connected_components
from marketspark.llm.frames import prepare, read, stored
from marketspark.llm.groups import runs, spanning_links, tiles

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Fingerprints of one list that a task compares at a time.
BLOCK = 4096

# Three byte positions of the same half: five positions of eight hold one of these.
_POSITIONS = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]
_VOTES = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text, as a signed 64-bit number.

    Letters A-Z are lower-cased. A text with fewer words than a shingle is one
    shingle; a text without words, or None, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _VOTES):
        votes += np.unpackbits(hashes[i : i + _VOTES], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``fingerprint`` (long) of every document."""
    prepare(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])

    pairs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return pairs.mapInArrow(compute, "id long, fingerprint long").withColumnRenamed("id", id_col)


def _byte(position: int) -> Column:
    return F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(255)


def _close_pairs(prints: np.ndarray, side: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of fingerprints of one tile that differ in at most ``max_bits``."""
    here, there = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if side.any() else (np.arange(len(side)),) * 2
    found = [], []
    for i in range(0, len(here), 256):
        differ = prints[here[i : i + 256], None] ^ prints[None, there]
        equal_bytes = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(axis=2, dtype=np.uint8)
        a, b = np.nonzero(equal_bytes >= 8 - max_bits)
        close = np.bitwise_count(differ[a, b]) <= max_bits
        found[0].append(here[i + a[close]])
        found[1].append(there[b[close]])
    return np.concatenate(found[0]), np.concatenate(found[1])


def _links(max_bits: int):
    """Reads tiles of fingerprints, gives links that join all that are close."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins, ends in runs(batches):
            nodes = table.column("node").to_numpy()
            prints = table.column("fingerprint").to_numpy().view(np.uint64)
            side = table.column("side").to_numpy()
            links = [], []
            for i, j in zip(begins, ends):
                a, b = _close_pairs(prints[i:j], side[i:j], max_bits)
                root = spanning_links(a, b, j - i)
                joined = np.flatnonzero(root != np.arange(j - i))
                links[0].append(nodes[i + joined])
                links[1].append(nodes[i + root[joined]])
            if links[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in links], ["a", "b"])

    return compare


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest id among all documents reachable by links
    between fingerprints that differ in at most ``max_bits`` (0 to 3) bits.
    Documents without words share fingerprint 0 and are linked like others. A
    null id counts as no id: the row gets the smallest id of its component, or
    null. Repeated rows stay repeated; other columns are left aside.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: the index guarantees no shared key beyond that")
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("node"))
    keys = F.array(
        *[
            F.lit(k).cast("long") * (1 << 24) + _byte(p[0]) * (1 << 16) + _byte(p[1]) * (1 << 8) + _byte(p[2])
            for k, p in enumerate(_POSITIONS)
        ]
    )
    postings = classes.where("node IS NOT NULL").select("node", "fingerprint", F.explode(keys).alias("bytes"))
    links = tiles(postings, "bytes", "fingerprint", BLOCK).select("tile", "side", "node", "fingerprint")
    found = connected_components(links.mapInArrow(_links(max_bits), "a long, b long"))
    classes = classes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The input's rows with one document of each group of near-duplicates, that with the smallest id.

    A document without an id gets one from a hash of its text. Rows that share
    an id stay or go together, and of those that share the text too, one stays.
    """
    text_hash = F.xxhash64(text_col)
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), text_hash).alias("key"), text_hash.alias("text_hash"))
    groups = near_duplicates(keyed.select("key", F.col(f"row.{text_col}").alias("text")), "key", "text", **options)
    kept = groups.where("component_id = key").select("key")
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key", "text_hash"]).select("row.*")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read(spark, data_dir, "documents"))
