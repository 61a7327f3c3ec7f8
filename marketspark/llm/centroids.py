"""Clustering vectors around centroids, in exact whole-number arithmetic.

Few centroids are measured against each vector. For any vector x, centroid c and
two fixed pivots p and q, Ptolemy's inequality says

    |x - c| * |p - q|  >=  | |x - p| * |c - q|  -  |x - q| * |c - p| |

The distances of vectors to pivots never change, so they are stored once beside
the vectors. In each round, only those of the centroids are new, and together
they bound the distance of every vector to every centroid from below. A centroid
is measured exactly only while its bound, rounded down, doesn't exceed the
smallest distance found so far, so the result is that of measuring all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.frames import prepare, read, stored

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
STEPS = 256
SEED = 2
PIVOTS = 8
# More than all rounding in a bound, relative to the products it is made of.
ROUNDING = 1e-14


class Pivots(NamedTuple):
    points: np.ndarray
    pairs: list[tuple[int, int, float]]  # two pivots and how far apart they are


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two whole-number matrices."""
    return ((a - b) ** 2).sum(axis=-1)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How far each vector is from each of a few points."""
    return np.sqrt(np.stack([squares(vectors, p) for p in points], axis=1).astype(float)) if len(points) else np.zeros((len(vectors), 0))


def choose_pivots(points: np.ndarray, n: int) -> Pivots:
    """Up to n of the points: the first, then always the one farthest from those chosen."""
    chosen = points[:1]
    while 0 < len(chosen) < n:
        nearest = distances(points, chosen).min(axis=1)
        if not nearest.max():
            break
        chosen = np.vstack([chosen, points[nearest.argmax()]])
    between = distances(chosen, chosen)
    return Pivots(chosen, [(p, q, between[p, q]) for p, q in combinations(range(len(chosen)), 2)])


def lower_bounds(own: np.ndarray, others: np.ndarray, pivots: Pivots) -> np.ndarray:
    """For each vector and centroid, a distance that the true one isn't below.

    ``own`` and ``others`` are their distances to the pivots.
    """
    bounds = np.zeros((len(own), len(others)))
    for p, q, apart in pivots.pairs:
        left, right = own[:, p, None] * others[:, q], own[:, q, None] * others[:, p]
        np.maximum(bounds, (np.abs(left - right) - ROUNDING * (left + right)) / apart, out=bounds)
    return bounds


def nearest(vectors: np.ndarray, centroids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector, the smaller number of equals, and its squared distance.

    Centroids are tried in the order of their bounds, until the next bound is
    too large. Also returns how many distances were measured.
    """
    order = np.argsort(bounds, axis=1)
    chosen = np.full(len(vectors), len(centroids))
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    reach = np.full(len(vectors), np.inf)
    open_rows, measured = np.arange(len(vectors)), 0
    for place in range(len(centroids)):
        number = order[open_rows, place]
        within = bounds[open_rows, number] <= reach[open_rows]
        open_rows, number = open_rows[within], number[within]
        if not len(open_rows):
            break
        found = squares(vectors[open_rows], centroids[number])
        measured += len(found)
        old = best[open_rows]
        better = (found < old) | ((found == old) & (number < chosen[open_rows]))
        rows = open_rows[better]
        chosen[rows], best[rows] = number[better], found[better]
        reach[rows] = np.sqrt(best[rows].astype(float)) * (1 + ROUNDING)
    return chosen, best, measured


def _matrix(column: pa.Array, size: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), size)


def _in_steps(vector: Column, size: int, steps: int) -> tuple[Column, Column]:
    """Whether a vector can be clustered, and its components as whole numbers of steps."""
    largest = float(np.sqrt(2.0**60 / size) / steps)
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) <= largest))
    return F.coalesce((F.size(vector) == size) & fits, F.lit(False)), F.transform(
        vector, lambda x: F.floor(x.cast("double") * steps).cast("int")
    )


def _assign(centroids: np.ndarray, pivots: Pivots, size: int):
    """A function that finds the centroids of a batch's vectors."""
    others = distances(centroids, pivots.points)

    def run(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _matrix(batch.column("vector"), size, np.int64)
        own = _matrix(batch.column("to_pivots"), len(pivots.points), float)
        return vectors, *nearest(vectors, centroids, lower_bounds(own, others, pivots))[:2]

    return run


def _moved(table: DataFrame, centroids: np.ndarray, pivots: Pivots) -> np.ndarray:
    """Centroids at the means of their vectors, rounded down; those without vectors stay.

    Tasks add up their own vectors, so what reaches the driver is one sum for
    each centroid and component.
    """
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assign = _assign(centroids, pivots, size)
        totals, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            vectors, chosen, _ = assign(batch)
            for number in np.unique(chosen):
                own = vectors[chosen == number]
                totals[number] += own.sum(axis=0)
                counts[number] += len(own)
        used = np.flatnonzero(counts)
        columns = np.repeat(used, size), np.tile(np.arange(size), len(used)), totals[used].ravel(), np.repeat(counts[used], size)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["number", "place", "total", "n"])

    sums = table.mapInArrow(run, "number long, place long, total long, n long").groupBy("number", "place")
    moved = centroids.copy()
    for row in sums.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        moved[row.number, row.place] = int(row.total) // row.n
    return moved


def cluster(
    rows: DataFrame,
    k: int = CLUSTERS,
    rounds: int = ROUNDS,
    size: int = COMPONENTS,
    steps: int = STEPS,
    seed: int = SEED,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to ``k`` centroids; returns ``id``, ``cluster`` and squared ``distance``, and the centroids.

    Components become whole numbers of steps of 1 / ``steps``, rounded down.
    The first centroids are the vectors with the smallest hashes of seed and id.
    Each round assigns every vector to the nearest centroid, ties to the smaller
    number, and moves centroids to the means of their vectors, rounded down; a
    last assignment follows.

    Vectors take no part if they are null, have another number of components, or
    hold null, non-finite or very large components (from about 500,000 with the
    default settings, where squared distances may not fit into a long). Repeated
    rows count each. Rows without an id are clustered, but no centroid starts
    from them. With fewer vectors than ``k`` there are fewer centroids.
    """
    spark = prepare(rows.sparkSession)
    fits, whole = _in_steps(F.col(vector_col), size, steps)
    kept = rows.where(fits).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.where("id IS NOT NULL").orderBy(draw, "vector").limit(k).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), size)
    if not len(centroids):
        return spark.createDataFrame([], "id long, cluster int, distance long"), centroids
    pivots = choose_pivots(centroids, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(_matrix(batch.column("vector"), size, np.int64), pivots.points)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "vector", "to_pivots"])

    table = stored(kept.mapInArrow(measure, "id long, vector array<int>, to_pivots array<double>"), "vectors")
    for _ in range(rounds):
        before, centroids = centroids, _moved(table, centroids, pivots)
        if (before == centroids).all():
            break

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assign = _assign(centroids, pivots, size)
        for batch in batches:
            _, chosen, distance = assign(batch)
            columns = [batch.column("id"), pa.array(chosen.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return table.mapInArrow(label, "id long, cluster int, distance long"), centroids


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each vector of the ``embeddings`` table, with how tight its cluster and all clusters are.

    ``cluster_inertia`` and ``inertia`` sum the squared distances of a cluster
    and of all vectors; a sum too large for a long is null.
    """
    found, centroids = cluster(read(spark, data_dir, "embeddings"))
    found = stored(found, "clusters")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    fitting = lambda total: int(total) if total < 2**63 else None
    inertia = fitting(sum(r.total for r in sums))
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    about = [(r.cluster, fitting(r.total), inertia, digest(centroids[r.cluster])) for r in sums]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
