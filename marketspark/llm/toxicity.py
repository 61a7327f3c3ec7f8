"""Severity of toxic language by cumulative-link ordinal regression.

A document is the set of its words and of their beginnings, so that inflected
forms share evidence. One weight per feature gives a document's position on a
scale, and ordered thresholds cut the scale into grades: the chance of a grade of
at most k is the logistic function of threshold k less the position. The
expected severity is the mean grade under these chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.frames import prepare, read, text_slices
from marketspark.llm.words import split_words

# Beginnings of words that count as features, in bytes.
BEGINNINGS = (4, 5, 6)
# Labelled documents that a model is fitted on at most; chosen by a hash of their id.
TRAINING_ROWS = 6000
FEATURES = 4096
LEAST_DOCUMENTS = 3
# Features whose share of toxic documents may as well be chance are left out:
# the least chi-squared statistic, with one degree of freedom.
LEAST_SURPRISE = 10
# Grades of toxic documents where labels have none: 1 to this number.
GRADES = 3


def text_features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: text numbers and 64-bit feature hashes, sorted."""
    words = split_words([t and t.lower() for t in texts], BEGINNINGS)
    text = np.tile(words.text_of_word(), 1 + len(BEGINNINGS))
    hashes = np.concatenate([words.hashes, *words.beginnings.values()])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])][: len(text)]
    return text[new], hashes[new]


class Model(NamedTuple):
    features: np.ndarray  # hashes, sorted
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one less than there are grades

    def at_most(self, text: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
        """For each of n texts, the chance of a grade of at most 0, 1, and so on."""
        place, known = look_up(self.features, hashes)
        position = np.bincount(text[known], self.weights[place[known]], n)
        return 1 / (1 + np.exp(-np.clip(self.thresholds - position[:, None], -30, 30)))


def look_up(sorted_hashes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash is in a sorted list, and whether it is there."""
    if not len(sorted_hashes):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    place = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return place, sorted_hashes[place] == hashes


def choose_features(text: np.ndarray, hashes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features that tell toxic documents apart best, and their log odds."""
    found, place = np.unique(hashes, return_inverse=True)
    with_toxic = np.bincount(place, toxic[text], len(found))
    total = np.bincount(place, minlength=len(found))
    bad, good = toxic.sum(), (1 - toxic).sum()
    odds = np.log((with_toxic + 0.1) / (bad + 0.2)) - np.log((total - with_toxic + 0.1) / (good + 0.2))
    rate = bad / max(bad + good, 1)
    surprise = (with_toxic - total * rate) ** 2 / np.maximum(total * rate * (1 - rate), 1e-9)
    surprise[total < LEAST_DOCUMENTS] = 0
    best = np.argsort(-surprise, kind="stable")[:FEATURES]
    best = np.sort(best[surprise[best] >= LEAST_SURPRISE])
    return found[best], odds[best]


def grade(text: np.ndarray, hashes: np.ndarray, toxic: np.ndarray, features: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Severity grades for documents labelled toxic or not.

    Documents that aren't toxic have grade 0. Toxic ones are ranked by the
    evidence in them, the log odds of their telling features, and dealt to the
    grades 1 to ``GRADES`` in equal parts.
    """
    place, known = look_up(features, hashes)
    evidence = np.bincount(text[known], np.maximum(odds[place[known]], 0), len(toxic))
    bad = np.flatnonzero(toxic)
    grades = np.zeros(len(toxic), np.int64)
    grades[bad] = 1 + np.searchsorted(np.quantile(evidence[bad], np.arange(1, GRADES) / GRADES), evidence[bad]) if len(bad) else 0
    return grades


def fit(text: np.ndarray, hashes: np.ndarray, grades: np.ndarray, features: np.ndarray, steps: int = 400) -> Model:
    """Fit weights and thresholds by gradient descent with momentum and a step per parameter."""
    place, known = look_up(features, hashes)
    text, place = text[known], place[known]
    n, top = len(grades), max(int(grades.max(initial=0)), 1)
    shares = np.array([(grades <= k).mean() for k in range(top)]) if n else np.full(top, 0.5)
    shares = np.clip(shares, 0.001, 0.999)
    parameters = np.r_[np.zeros(len(features)), np.log(shares / (1 - shares))]
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    rows = np.arange(n)
    for step in range(1, steps + 1 if n else 1):
        weights, thresholds = parameters[:-top], np.sort(parameters[-top:])
        position = np.bincount(text, weights[place], n)
        at_most = 1 / (1 + np.exp(-np.clip(thresholds - position[:, None], -30, 30)))
        at_most = np.hstack([np.zeros((n, 1)), at_most, np.ones((n, 1))])
        density = at_most * (1 - at_most)
        upper, lower = at_most[rows, grades + 1], at_most[rows, grades]
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.zeros((n, top + 2))
        slope[rows, grades + 1] -= density[rows, grades + 1] / chance
        slope[rows, grades] += density[rows, grades] / chance
        gradient = np.r_[
            np.bincount(place, (1 - upper - lower)[text], len(features)) / n + 2e-4 * weights,
            slope[:, 1:-1].mean(axis=0),
        ]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        parameters = np.r_[weights, thresholds] - 0.05 * (first / (1 - 0.9**step)) / (
            np.sqrt(second / (1 - 0.99**step)) + 1e-8
        )
    return Model(features, parameters[:-top], np.sort(parameters[-top:]))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    training_rows: int = TRAINING_ROWS,
) -> Model:
    """Fit a model on at most ``training_rows`` documents labelled toxic (above 0) or not.

    Labels above 1 are grades, and then all labels are taken as such; fractions
    are rounded up. Where no label is above 1, toxic documents are graded by the
    evidence in them. Rows without a label are left out. Without labelled
    documents, every document gets the same middling severity.
    """
    prepare(docs.sparkSession)
    chosen = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.greatest(F.ceil(F.col(label_col).cast("double")), F.lit(0)).alias("label"))
        .orderBy(F.xxhash64("id"), "label")
        .limit(training_rows)
    )

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                text, hashes = text_features(texts)
                bounds = np.searchsorted(text, np.arange(len(texts) + 1))
                rows = [hashes[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.binary()), batch.column("label")[first : first + len(texts)]], ["hashes", "label"]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(chosen, "id")
    found = rows.select("text", "label").mapInArrow(collect, "hashes binary, label long").toArrow()
    labels = found.column("label").to_numpy()
    toxic = (labels > 0).astype(float)
    parts = [np.frombuffer(h, np.uint64) for h in found.column("hashes").to_pylist()]
    text = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    hashes = np.concatenate([*parts, np.zeros(0, np.uint64)])
    features, odds = choose_features(text, hashes, toxic)
    grades = labels if labels.max(initial=0) > 1 else grade(text, hashes, toxic, features, odds)
    return fit(text, hashes, grades, features)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``severity`` (expected grade), ``grade`` (likeliest from the middle) and ``toxic``.

    A document is toxic if a grade above 0 is likelier than not; ``grade`` is
    the lowest that the document exceeds with a chance of at most one half.
    Null and empty texts have no features and score as the thresholds alone
    say. Repeated rows get equal scores; other columns are left aside.
    """
    prepare(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                at_most = model.at_most(*text_features(texts), len(texts))
                columns = [
                    batch.column("id")[first : first + len(texts)],
                    pa.array((1 - at_most).sum(axis=1)),
                    pa.array((at_most < 0.5).sum(axis=1).astype(np.int32)),
                    pa.array(at_most[:, 0] < 0.5),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "severity", "grade", "toxic"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(compute, f"id {kind}, severity double, grade int, toxic boolean").withColumnRenamed("id", id_col)


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from ``labels.toxic``."""
    docs = read(spark, data_dir, "documents")
    return score(docs, train(docs, read(spark, data_dir, "labels")))
