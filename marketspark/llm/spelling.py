"""Grouping spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Such an edit changes a word's letter counts by at most 2 in squared
distance, and its length by at most 1. Words are therefore dealt to blocks by how
many letters they have of each of four groups, which together give their length.
Only neighbouring blocks meet; there, a matrix product of letter counts gives all
squared distances at once, and the few pairs left are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.frames import prepare, stored, text_slices
from marketspark.llm.groups import runs

LEAST_LETTERS = 6
LEAST_COUNT = 5
# A word is a variant of a near one that occurs so many times as often.
RATIO = 5
# Words of a block; larger blocks are cut.
BLOCK = 2048
# A task hands on its counts after so many distinct words.
HELD = 1 << 18

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LETTERS = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
# Three groups of letters; all others are the fourth.
_GROUPS = ["".join(_LETTERS[i::4]) for i in range(3)]
# Letters with the same remainder share a count; those of a word above have one each.
_COUNTS = 160
# Marks the words of a tile that are compared with each other, not with another side.
_ALONE = 2


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    hand_on = lambda: pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"]
    )
    for batch in batches:
        for _, texts in text_slices(batch.column(0)):
            for text in texts:
                counts.update(_RUN.findall((text or b"").lower().decode("utf-8", "replace")))
            if len(counts) >= HELD:
                yield hand_on()
                counts.clear()
    yield hand_on()


def words(docs: DataFrame, text_col: str = "text", letters: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """Words of all texts with at least so many letters and occurrences: ``word`` and ``n``.

    A word is a run of letters from A to Z or U+00C0 to U+00FF, of which only A to
    Z are put in lower case. Null texts have none.
    """
    prepare(docs.sparkSession)
    # Bytes, since their lower case changes no letters but A to Z.
    texts = docs.select(F.col(text_col).cast("binary"))
    found = texts.mapInArrow(_counted, "word string, n long").where(F.length("word") >= letters)
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count)


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def letter_counts(found: list[str]) -> np.ndarray:
    """A row of letter counts for each word."""
    codes = np.frombuffer("".join(found).encode("utf-32-le"), np.uint32).astype(np.int64) % _COUNTS
    row = np.repeat(np.arange(len(found)), [len(w) for w in found])
    return np.bincount(row * _COUNTS + codes, minlength=len(found) * _COUNTS).reshape(len(found), _COUNTS).astype(float)


def close_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two matrices of letter counts whose squared distance is 2 at most."""
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
    return np.nonzero(squares <= 2)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each tile, each pair from both sides."""
    for table, begins, ends in runs(batches):
        found, n, side = table.column("word").to_pylist(), table.column("n").to_pylist(), table.column("side").to_numpy()
        near: list[tuple[int, int]] = []
        for begin, end in zip(begins, ends):
            alone = side[begin] == _ALONE
            sides = [begin + np.flatnonzero(side[begin:end] == s) for s in ((_ALONE,) if alone else (0, 1))]
            if all(map(len, sides)):
                counts = [letter_counts([found[i] for i in rows]) for rows in sides]
                left, right = close_pairs(counts[0], counts[-1])
                pairs = zip(sides[0][left].tolist(), sides[-1][right].tolist())
                near += ((i, j) for i, j in pairs if (i < j or not alone) and one_edit(found[i], found[j]))
        both = near + [(j, i) for i, j in near]
        columns = [[found[i] for i, _ in both], [found[j] for _, j in both], [n[j] for _, j in both]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"]
        )


def near_words(counted: DataFrame, block: int = BLOCK) -> DataFrame:
    """All near pairs of distinct words from both sides: ``word``, ``near`` and how often the latter occurs."""
    sizes = [F.length("word") - F.length(F.translate("word", group, "")) for group in _GROUPS]
    groups = F.array(*sizes, F.length("word") - sum(sizes))
    blocks = counted.select("word", "n", groups.alias("own"))
    cuts = blocks.groupBy("own").agg(F.ceil(F.count("*") / block).cast("int").alias("cuts"))
    # One letter more, one less, or one instead of another.
    steps = [[0] * 4]
    steps += [[s * (i == j) for j in range(4)] for i in range(4) for s in (1, -1)]
    steps += [[(i == j) - (k == j) for j in range(4)] for i in range(4) for k in range(4) if i != k]
    moves = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    other = F.explode(F.transform(moves, lambda step: F.zip_with("own", step, lambda x, y: x + y)))
    here = cuts.withColumnRenamed("cuts", "own_cuts")
    there = cuts.select(F.col("own").alias("other"), F.col("cuts").alias("other_cuts"))
    met = blocks.join(here, "own").withColumn("other", other).join(there, "other")
    # Large blocks are cut into parts, and a word meets every part of the other block.
    part = F.pmod(F.xxhash64("word"), F.col("own_cuts")).cast("int")
    met = met.withColumn("part", part).withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("other_cuts") - 1)))
    mine, theirs = F.struct("own", "part"), F.struct(F.col("other").alias("own"), F.col("other_part").alias("part"))
    tile = F.xxhash64(F.least(mine, theirs), F.greatest(mine, theirs))
    side = F.when(mine == theirs, _ALONE).otherwise((mine > theirs).cast("int"))
    dealt = met.select("word", "n", tile.alias("tile"), side.alias("side"))
    return dealt.repartition("tile").sortWithinPartitions("tile").mapInArrow(_compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one. Each round doubles how far a word has got.

    A form occurs several times as often as its word, so chains are short and end.
    """
    roots, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = roots.join(further, "root", "left")
        moved = not ahead.where("next IS NOT NULL").isEmpty()
        roots = ahead.select("word", F.coalesce("next", "root").alias("root"))
    return roots


def group_variants(counted: DataFrame, ratio: int = RATIO, block: int = BLOCK) -> DataFrame:
    """The usual spelling of each word.

    ``counted`` has distinct words and how often they occur (``word``, ``n``). A
    word's ``form`` is its near word that occurs most, ties to the first in
    code-point order, if that occurs ``ratio`` times as often or more; else it is
    null. Returns word, form, ``root`` (the last form that forms lead to, or the
    word itself), n, ``n_near`` (its number of near words) and ``form_n``.
    """
    prepare(counted.sparkSession)
    counted = stored(counted.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best")
    near = near_words(counted, block).groupBy("word").agg(F.count("*").alias("n_near"), best)
    enough = -F.col("best.less") >= ratio * F.col("n")
    found = stored(
        counted.join(near, "word", "left").select(
            "word",
            F.when(enough, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(enough, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
