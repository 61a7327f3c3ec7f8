"""Document quality by a factorisation machine.

A document is a sparse vector: its distinct words, hashed to buckets, and
statistics of its structure and metadata, each cut into bins. The machine adds
to a linear score the interactions of all pairs of features, through a short
vector per feature. Their sum is half the difference between the square of the
sum and the sum of the squares, so scoring takes time in proportion to the
features, not to their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.frames import prepare, read, text_slices
from marketspark.llm.words import split_words

BUCKETS = 1 << 15
FACTORS = 4
BINS = 12
# Labelled documents that a model is fitted on at most; chosen by a hash of their id.
TRAINING_ROWS = 8000
THRESHOLD = 0.3
HELD_OUT = 5
METADATA = ("n_chars",)

# Bytes counted in each text: upper-case letters, digits, symbols, line ends.
_CLASSES = np.zeros((4, 256), np.uint8)
_CLASSES[0, 65:91] = _CLASSES[1, 48:58] = _CLASSES[3, 10] = 1
_CLASSES[2, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1


class Sparse(NamedTuple):
    """Rows of a sparse matrix; row i has the entries bounds[i] to bounds[i + 1]."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def word_features(texts: list[bytes | None], buckets: int = BUCKETS) -> tuple[Sparse, np.ndarray]:
    """Hashed words of each text, scaled to length 1, and statistics of its structure."""
    words = split_words(texts)
    text = words.text_of_word()
    n = len(texts)
    keys = np.sort(text.astype(np.int64) * buckets + (words.hashes % np.uint64(buckets)).astype(np.int64))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]][: len(keys)]]
    bounds = np.searchsorted(keys, np.arange(n + 1, dtype=np.int64) * buckets)
    distinct = np.diff(bounds)
    value = np.repeat(1 / np.sqrt(np.maximum(distinct, 1)), distinct)
    count = np.maximum(np.diff(words.bounds), 1)
    codes = np.frombuffer(words.data, np.uint8)
    size = np.maximum(np.diff(words.offsets), 1)
    repeated = np.r_[False, (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])]
    per_byte = np.zeros((n, 256), np.int64)
    for i, (begin, end) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
        per_byte[i] = np.bincount(codes[begin:end], minlength=256)
    structure = np.stack(
        [
            np.log2(np.diff(words.bounds) + 1),
            np.bincount(text, words.end - words.begin, n) / count,
            distinct / count,
            np.bincount(text, repeated[: len(text)], n) / count,
            *(per_byte @ _CLASSES.T / size[:, None]).T,
        ],
        axis=1,
    )
    return Sparse(keys % buckets, value, bounds), structure


class Model(NamedTuple):
    edges: np.ndarray  # of the bins, by statistic
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def features(self, words: Sparse, numbers: np.ndarray) -> Sparse:
        """Add one feature for the bin of each number; not a number is a bin of its own."""
        n, m = numbers.shape
        bins = np.stack([np.searchsorted(e, x) for e, x in zip(self.edges, numbers.T)], axis=1)
        bins[np.isnan(numbers)] = BINS
        first = len(self.linear) - m * (BINS + 1)
        bins += first + np.arange(m) * (BINS + 1)
        at = np.repeat(words.bounds[1:], m)
        index = np.insert(words.index, at, bins.ravel())
        return Sparse(index, np.insert(words.value, at, 1 / np.sqrt(m)), words.bounds + np.arange(n + 1) * m)

    def raw(self, x: Sparse) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the sums that the gradient needs."""
        scaled = self.factors[x.index] * x.value[:, None]
        sums = np.add.reduceat(scaled, x.bounds[:-1], axis=0)
        pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, x.bounds[:-1], axis=0)).sum(axis=1)
        return self.bias + np.add.reduceat(self.linear[x.index] * x.value, x.bounds[:-1]) + pairs, sums

    def score(self, x: Sparse) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x)[0], -30, 30)))


def fit(words: Sparse, numbers: np.ndarray, labels: np.ndarray, buckets: int = BUCKETS, steps: int = 300) -> Model:
    """Fit a machine to labels 0 and 1 by stochastic gradients with a step per feature."""
    random = np.random.default_rng(1)
    n, m = numbers.shape
    size = buckets + m * (BINS + 1)
    edges = np.nanquantile(np.where(np.isnan(numbers).all(axis=0), 0, numbers), np.arange(1, BINS) / BINS, axis=0).T
    model = Model(edges, 0.0, np.zeros(size), random.normal(0, 0.05, (size, FACTORS)))
    x = model.features(words, numbers)
    past = np.full((size, FACTORS + 1), 1e-6)
    rate = np.clip(labels.mean(), 0.01, 0.99)
    model = model._replace(bias=float(np.log(rate / (1 - rate))))
    parts = max(1, n // 64)
    for _ in range(-(-steps // parts)):
        for rows in np.array_split(random.permutation(n), parts):
            sizes = np.diff(x.bounds)[rows]
            bounds = np.r_[0, np.cumsum(sizes)]
            entries = np.repeat(x.bounds[rows] - bounds[:-1], sizes) + np.arange(bounds[-1])
            part = Sparse(x.index[entries], x.value[entries], bounds)
            raw, sums = model.raw(part)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows])[part.rows()] * part.value
            pull = error[:, None] * (sums[part.rows()] - model.factors[part.index] * part.value[:, None])
            used, place = np.unique(part.index, return_inverse=True)
            slope = np.stack([np.bincount(place, g) for g in (error, *pull.T)], axis=1) / len(rows)
            slope[:, 0] += 1e-5 * model.linear[used]
            slope[:, 1:] += 1e-5 * model.factors[used]
            past[used] += slope**2
            step = 0.1 * slope / np.sqrt(past[used])
            model.linear[used] -= step[:, 0]
            model.factors[used] -= step[:, 1:]
    return model


def _numbers(metadata: tuple[str, ...]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in metadata]) if metadata else F.array().cast("array<double>")


def _read_slices(text: pa.Array, numbers: pa.Array) -> Iterator[tuple[Sparse, np.ndarray]]:
    """Features of a batch of texts with their metadata, a few texts at a time."""
    for first, texts in text_slices(text):
        words, structure = word_features(texts)
        more = [[np.nan if x is None else x for x in row] for row in numbers[first : first + len(texts)].to_pylist()]
        yield words, np.hstack([structure, np.array(more, float).reshape(len(texts), -1)])


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata: tuple[str, ...] = METADATA,
    training_rows: int = TRAINING_ROWS,
) -> Model:
    """Fit a model on at most ``training_rows`` labelled documents.

    Rows without a label are left out. Without any labelled document, every
    document scores one half.
    """
    prepare(docs.sparkSession)
    chosen = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "label")
        .limit(training_rows)
    )

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [], []
            for words, numbers in _read_slices(batch.column("text"), batch.column("numbers")):
                rows[0].extend(words.index[i:j].astype(np.int32).tobytes() for i, j in zip(words.bounds[:-1], words.bounds[1:]))
                rows[1].extend(r.tobytes() for r in numbers)
            columns = [*(pa.array(r, pa.binary()) for r in rows), batch.column("label")]
            yield pa.RecordBatch.from_arrays(columns, ["words", "numbers", "label"])

    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), _numbers(metadata).alias("numbers")
    ).join(chosen, "id")
    found = rows.select("text", "numbers", "label").mapInArrow(collect, "words binary, numbers binary, label double").toArrow()
    width = _CLASSES.shape[0] + 4 + len(metadata)
    if not found.num_rows:
        return Model(np.zeros((width, BINS - 1)), 0.0, *(np.zeros((BUCKETS + width * (BINS + 1), *k)) for k in ((), (FACTORS,))))
    words = [np.frombuffer(w, np.int32) for w in found.column("words").to_pylist()]
    sizes = np.array([len(w) for w in words])
    values = np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes)
    sparse = Sparse(np.concatenate(words).astype(np.int64), values, np.r_[0, np.cumsum(sizes)])
    numbers = np.frombuffer(b"".join(found.column("numbers").to_pylist())).reshape(len(words), width)
    return fit(sparse, numbers, found.column("label").to_numpy())


def score(model: Model, text: Column, metadata: tuple[str, ...] = METADATA) -> Column:
    """A column with the score of each document, 0 to 1.

    Whole texts count. Null and empty texts are scored by their structure and
    metadata; null metadata is a value of its own. Equal rows get equal scores.
    """

    @F.arrow_udf("double")
    def compute(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        parts = [model.score(model.features(*x)) for x in _read_slices(texts, numbers)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]))

    return compute(text.cast("binary"), _numbers(metadata))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the documents that no model is fitted on, so that they can test it."""
    return F.crc32(F.col(id_col).cast("string")) % HELD_OUT == 0


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the ``documents`` table, learned from ``labels.quality`` without the held-out documents."""
    docs = read(spark, data_dir, "documents")
    model = train(docs, read(spark, data_dir, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
