"""Packing tokenised documents into sequences of a fixed length.

Each document fills whole sequences of its own first; what is left of it is
placed online by the sum-of-squares rule. A task keeps, in an array, how many
windows are open at each fill level. The next piece goes to the level that makes
the sum of the squared counts smallest afterwards, which keeps open windows
spread over the levels, so that later pieces find a window they complete.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.frames import prepare, read

SEQUENCE = 2048
END_ID = 1
# Windows a task keeps open; beyond that it fills them up by cutting pieces.
MOST_OPEN = 8192
RANKS = "byte_bpe_50k.tiktoken"
# The text that stands for a token of its own, as the vocabulary's usual tokenizer reads it.
SPECIAL = {"<|endoftext|>": 50256}
# How byte-level BPE splits a text before merging.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
PIECE_SCHEMA = "doc_id long, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks are listed in a file, one token and rank per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def encode(text: str, encoding: tiktoken.Encoding, limit: int = 1 << 17) -> np.ndarray:
    """Token ids of a whole text.

    Long texts are cut before spaces that follow a letter and precede one: the
    split pattern never joins what stands on either side.
    """
    parts, begin = [], 0
    while len(text) - begin > limit:
        cut = begin + limit
        while cut < len(text) and not (text[cut] == " " and text[cut - 1].isalpha() and text[cut + 1 : cut + 2].isalpha()):
            cut += 1
        parts.append(text[begin:cut])
        begin = cut
    parts.append(text[begin:])
    return np.concatenate([encoding.encode_to_numpy(p, allowed_special="all") for p in parts]).astype("<u4")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Packer:
    """Packs the documents of one task; ``done`` holds finished pieces until they are taken."""

    def __init__(self, size: int, first_sequence: int, most_open: int = MOST_OPEN):
        self.size, self.sequence, self.most_open = size, first_sequence, most_open
        self.levels: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.counts = np.zeros(size + 1, np.int64)
        self.done: list[tuple[Piece, int, int]] = []
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self._close([Piece(doc_id, start, ids[start : start + self.size], len(ids))])
        if whole < len(ids):
            piece = Piece(doc_id, whole, ids[whole:], len(ids))
            level = self._best_level(len(piece.ids))
            window = self._take(level) if level else []
            self._put([*window, piece], level + len(piece.ids))
        if self.counts.sum() > self.most_open:
            for window in self._fill_up():
                self._put(window, sum(len(p.ids) for p in window))

    def finish(self) -> None:
        """Close all windows; the last one becomes sequences of powers of two."""
        for window in self._fill_up():
            left = sum(len(p.ids) for p in window)
            while left:
                length = 1 << (left.bit_length() - 1)
                self._close(_take_tokens(window, length))
                left -= length

    def _best_level(self, length: int) -> int:
        """The fill level whose choice makes the sum of squared counts smallest; 0 opens a window."""
        fitting = self.size - length + 1
        leave, enter = self.counts[:fitting], self.counts[length:]
        change = 2 * (enter - leave) + 2
        change[0] -= 1  # a new window leaves no level
        change[-1] -= 2 * enter[-1] + 1  # a full window enters none
        change[1:][leave[1:] == 0] = np.iinfo(np.int64).max
        return int(fitting - 1 - np.argmin(change[::-1]))  # the fullest of equals

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        return self.levels[level].pop()

    def _put(self, window: list[Piece], level: int) -> None:
        if level == self.size:
            self._close(window)
        else:
            self.counts[level] += 1
            self.levels[level].append(window)

    def _fill_up(self) -> list[list[Piece]]:
        """Fill the fullest windows with tokens of the emptiest; returns the one left over, if any."""
        windows = deque((level, w) for level in range(1, self.size) for w in self.levels[level])
        self.levels = [[] for _ in range(self.size)]
        self.counts[:] = 0
        while len(windows) > 1:
            level, fullest = windows.pop()
            while level < self.size and windows:
                low, emptiest = windows.popleft()
                moved = min(low, self.size - level)
                fullest = fullest + _take_tokens(emptiest, moved)
                level += moved
                if moved < low:
                    windows.appendleft((low - moved, emptiest))
            if level < self.size:
                return [fullest]
            self._close(fullest)
        return [w for _, w in windows]

    def _close(self, window: list[Piece]) -> None:
        offset = 0
        for piece in window:
            self.done.append((piece, self.sequence, offset))
            offset += len(piece.ids)
        self.waiting += offset
        self.sequence += 1

    def batch(self) -> pa.RecordBatch:
        """The finished pieces, which are then forgotten."""
        pieces, self.done, self.waiting = self.done, [], 0
        columns = [
            pa.array([p.doc_id for p, _, _ in pieces], pa.int64()),
            pa.array([p.start for p, _, _ in pieces], pa.int64()),
            pa.array([p.ids.tobytes() for p, _, _ in pieces], pa.binary()),
            pa.array([len(p.ids) for p, _, _ in pieces], pa.int64()),
            pa.array([p.doc_tokens for p, _, _ in pieces], pa.int64()),
            pa.array([s for _, s, _ in pieces], pa.int64()),
            pa.array([o for _, _, o in pieces], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in PIECE_SCHEMA.split(", ")])


def _take_tokens(window: list[Piece], length: int) -> list[Piece]:
    """Move the first ``length`` tokens out of a window."""
    taken = []
    while length:
        piece = window.pop(0)
        if len(piece.ids) > length:
            piece, rest = piece.cut(length)
            window.insert(0, rest)
        taken.append(piece)
        length -= len(piece.ids)
    return taken


def pack(
    docs: DataFrame,
    ranks: str,
    size: int = SEQUENCE,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_open: int = MOST_OPEN,
) -> DataFrame:
    """Pieces of token sequences that cover every document once.

    Each document is tokenised as a whole and ends with id 1; a null text is
    empty. Returns per piece its ``doc_id``, ``start`` in the document, ``ids``
    (little-endian, 32 bits each), ``length``, the document's ``doc_tokens``, and
    where it lies: ``sequence_id`` and ``offset``. Sequences have no gaps.
    Repeated rows are packed each on its own, and null ids stay null.

    Each task packs its own documents by the sum-of-squares rule. At its end, and
    whenever more than ``most_open`` windows are open, which bounds what a task
    holds, it fills the fullest windows
    with tokens of the emptiest, cutting these pieces, until one window at most
    is partly filled; the last one is cut into sequences whose lengths are powers of
    two, which need no padding. ``ranks`` is the path of the vocabulary file on
    every executor.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(ranks)
        packer = Packer(size, TaskContext.get().partitionId() << 33, most_open)
        before, ids = None, None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                if text != before:  # A mix has the copies of a document side by side.
                    before, ids = text, np.append(encode(text.decode("utf-8", "replace"), encoding), np.uint32(END_ID)).astype("<u4")
                packer.add(doc_id, ids)
                if packer.waiting > 1 << 20:
                    yield packer.batch()
        packer.finish()
        yield packer.batch()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, PIECE_SCHEMA)


def pack_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of the ``documents`` table lie in sequences, with a check sum per piece.

    ``tokenizers`` is the folder of vocabulary files on every executor, by
    default the one that TOKENIZER_DIR names.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    return pack(read(spark, data_dir, "documents"), ranks).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
