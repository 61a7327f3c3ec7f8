"""Token counts of documents, found without tokenising the documents.

No piece of a sentencepiece vocabulary reaches from one word into the next, and
in most, none holds both letters and other characters. So a text has as many
pieces as its pre-tokens together: runs of letters or of other characters, each
with the spaces before it. Most of these occur very often. Pieces are therefore
counted once for each distinct pre-token, and a document's count is the sum over
its pre-tokens and how often it has them.

Pre-tokens that make up a fair share of the corpus are few, however large it is,
and every task looks them up itself. Only the others are joined by a shuffle.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.frames import prepare, read, stored, text_slices

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
# A pre-token is frequent if it makes up this share of all, so at most so many are.
FREQUENT = 1 << 19
FREQUENT_BYTES = 24
# A task hands on its counts after so many distinct pre-tokens or bytes of text.
HELD = 1 << 18
HELD_BYTES = 1 << 26

_SPACE = "▁"
_LETTER, _OTHER = r"[^\W\d_²]", r"(?:[^\w ]|[\d_²])"
# Ways to split a text into pre-tokens, the finer one first.
SPLITS = (re.compile(f" *{_LETTER}+| *{_OTHER}+| +"), re.compile(" *[^ ]+| +"))


@lru_cache(maxsize=1)
def model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, re.Pattern]:
    """A sentencepiece model and the finest split into pre-tokens that none of its pieces crosses."""
    found = sentencepiece.SentencePieceProcessor(model_file=path)
    if found.normalize(" Ａ  b ") != "▁▁Ａ▁▁b▁" or found.piece_to_id(_SPACE) == found.unk_id():
        raise ValueError(f"{path} changes texts before it splits them, so their words can't be counted apart")
    special = (found.is_byte, found.is_control, found.is_unknown)
    pieces = [found.id_to_piece(i).replace(_SPACE, " ") for i in range(found.get_piece_size()) if not any(f(i) for f in special)]
    for split in SPLITS:
        if all(split.fullmatch(p) for p in pieces):
            return found, split
    raise ValueError(f"a piece of {path} reaches across a space, so its words can't be counted apart")


def pre_tokens(text: bytes | None, split: re.Pattern) -> list[str]:
    """Split a text, before which stands one more space, as the model adds it."""
    plain = (text or b"").decode("utf-8", "replace").replace(_SPACE, " ")
    return split.findall(" " + plain) if plain else []


def count_pieces(pre_token: str, encoder: sentencepiece.SentencePieceProcessor) -> int:
    """Pieces of a pre-token. The model adds a first space itself; where there is none, another pre-token goes before."""
    if pre_token[0] == " ":
        return len(encoder.encode(pre_token[1:])) if len(pre_token) > 1 else 1
    before = "." if re.match(_LETTER, pre_token) else "a"
    return len(encoder.encode(before + pre_token)) - len(encoder.encode(before))


def _batch(names: list[str], rows: list[tuple], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def vocabulary(texts: DataFrame, path: str) -> DataFrame:
    """Each distinct pre-token of a column of texts, how often it occurs (``n``), and its number of ``pieces``."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, split = model(path)
        counts, size = Counter(), 0
        hand_on = lambda: _batch(["pre_token", "n"], list(counts.items()), [pa.string(), pa.int64()])
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                for text in part:
                    counts.update(pre_tokens(text, split))
                    size += len(text or b"")
                if len(counts) >= HELD or size >= HELD_BYTES:
                    yield hand_on()
                    counts.clear()
                    size = 0
        yield hand_on()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = model(path)
        for batch in batches:
            found = pa.array([count_pieces(t, encoder) for t in batch.column(0).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], ["pre_token", "n", "pieces"])

    seen = texts.mapInArrow(frequencies, "pre_token string, n long").groupBy("pre_token").agg(F.sum("n").alias("n"))
    return seen.mapInArrow(count, "pre_token string, n long, pieces long")


def count_tokens(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", frequent: int = FREQUENT
) -> DataFrame:
    """The number of tokens of each whole text, as the sentencepiece model at ``path`` gives them.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, without begin or end
    tokens, one row for each row of ``docs``. A null text is empty and has no
    tokens. ``path`` has to exist on every executor. Pre-tokens that make up one
    in ``frequent`` of all, or more, are looked up in the tasks.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    known = stored(vocabulary(docs.select("text"), path), "pre-tokens")
    total = known.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = known.where((F.col("n") >= total / frequent) & (F.octet_length("pre_token") <= FREQUENT_BYTES))
    pieces = {r.pre_token: r.pieces for r in often.select("pre_token", "pieces").collect()}

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "row", "n_bytes", "found", "others"]
        others = pa.list_(pa.struct([("pre_token", pa.string()), ("n", pa.int32())]))
        _, split = model(path)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                rows = []
                for row, text in enumerate(texts, row + 1):
                    own = Counter(pre_tokens(text, split))
                    rest = [(t, n) for t, n in own.items() if t not in pieces]
                    rows.append((row, len(text or b""), sum(n * pieces.get(t, 0) for t, n in own.items()), rest))
                counted = _batch(names[1:], rows, [pa.int64(), pa.int64(), pa.int64(), others])
                ids = batch.column("doc_id").slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *counted.columns], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    others = "array<struct<pre_token: string, n: int>>"
    # Written, so that the numbers of rows stay as they are when a task runs again.
    rows = stored(docs.mapInArrow(look_up, f"doc_id {id_type}, row long, n_bytes long, found long, others {others}"), "frequent")
    rest = rows.select("row", F.inline("others")).join(known.select("pre_token", "pieces"), "pre_token")
    rest = rest.groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("more"))
    return rows.select("doc_id", "row", "n_bytes", "found").join(rest, "row", "left").select(
        "doc_id", "n_bytes", (F.col("found") + F.coalesce("more", F.lit(0))).alias("n_tokens")
    )


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every text of the ``documents`` table, and whether they exceed the limit of a sequence.

    ``tokenizers`` is the folder of vocabulary files on every executor, by
    default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    return count_tokens(read(spark, data_dir, "documents"), path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )
