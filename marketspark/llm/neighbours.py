"""Nearest vectors by a block matrix join.

Queries and candidates are dealt to blocks, and every block of queries meets
every block of candidates in a tile. There, products of the vectors rounded to 8
bits give each distance with a bound on its error. Only candidates that may be
among the nearest under these bounds are measured again with the original
vectors, so the result is exact. Heaps merge what the tiles found.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.frames import prepare, read
from marketspark.llm.vectors import by_size, usable

NEAREST = 10
QUERY_SHARE = 100
# Blocks of equal size copy the fewest vectors to tiles.
QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 8192
# Products of so many 8-bit components add up exactly in single precision.
_EXACT_SUM = 1024
_FOUND = "query_id long, vec_id long, score double"


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors in 8-bit steps, the size of a step, and the length of what rounding lost."""
    step = np.abs(vectors).max(axis=1, keepdims=True) / 127
    step[step == 0] = 1
    rounded = np.rint(vectors / step).astype(np.int8)
    return rounded, step[:, 0], np.linalg.norm(vectors - rounded * step, axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of 8-bit matrices, a times b transposed."""
    parts = range(0, a.shape[1], _EXACT_SUM)
    return sum((a[:, i : i + _EXACT_SUM].astype(np.float32) @ b[:, i : i + _EXACT_SUM].astype(np.float32).T).astype(float) for i in parts)


def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of queries, the ids of queries and their k nearest candidates, with distances."""
    rounded, step, lost = quantise(vectors)
    length = np.linalg.norm(vectors, axis=1)
    for i in range(0, len(queries), 256):
        part, part_ids = queries[i : i + 256], query_ids[i : i + 256]
        own_rounded, own_step, own_lost = quantise(part)
        own_length = np.linalg.norm(part, axis=1)
        about = products(own_rounded, rounded) * own_step[:, None] * step
        error = (own_length + own_lost)[:, None] * lost + own_lost[:, None] * length
        squares = (own_length**2)[:, None] + length**2
        slack = 2 * error + 1e-9 * squares
        distance = squares - 2 * about
        most = np.where(part_ids[:, None] == ids, np.inf, distance + slack)
        limit = np.partition(most, k - 1, axis=1)[:, k - 1 : k] if len(ids) > k else np.full((len(part), 1), np.inf)
        row, column = np.nonzero((distance - slack <= limit) & (part_ids[:, None] != ids))
        score = np.concatenate(
            [np.sqrt(((part[r] - vectors[c]) ** 2).sum(axis=1)) for r, c in zip(*(np.array_split(x, 1 + len(row) // 65536) for x in (row, column)))]
        )
        order = np.lexsort((ids[column], score, row))
        row, column, score = row[order], column[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        yield part_ids[row[place < k]], ids[column[place < k]], score[place < k]


def _merge(k: int, most: int | None):
    """Keeps the k nearest of each query in a heap; hands all on when it holds ``most`` queries."""

    def batch(heaps: dict) -> pa.RecordBatch:
        rows = [(query, -i, -s) for query, heap in heaps.items() for s, i in heap]
        columns = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = defaultdict(list)
        for found in batches:
            for query, i, score in zip(*(found.column(c).to_pylist() for c in range(3))):
                heap = heaps[query]
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (-score, -i))
            if most and len(heaps) >= most:
                yield batch(heaps)
                heaps.clear()
        yield batch(heaps)

    return run


def nearest(queries: DataFrame, candidates: DataFrame, k: int = NEAREST, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest candidates of each query by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance
    in double precision; ties go to the smaller id. A query doesn't find rows
    with its own id, nor vectors with another number of components. With fewer
    candidates than k, all are returned. Vectors that are null or zero, or hold
    null or non-finite components, take no part; nor do rows without an id. Of
    queries that repeat an id, the one with the smallest vector is answered;
    candidates that repeat an id are found as often as they occur.
    """
    prepare(candidates.sparkSession)

    def usable_rows(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return rows.where(usable(F.col("vector")) & F.col("id").isNotNull())

    queries = usable_rows(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    candidates = usable_rows(candidates)
    across = 1 + queries.count() // QUERY_BLOCK
    down = 1 + candidates.count() // CANDIDATE_BLOCK
    block = lambda n: F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n))
    others = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    tile = (F.col("i") * down + F.col("j")).alias("tile")
    left = queries.withColumn("i", block(across)).withColumn("j", others(down)).select(tile, "id", "vector")
    right = candidates.withColumn("j", block(down)).withColumn("i", others(across)).select(tile, "id", "vector")

    def compare(here: pa.Table, there: pa.Table) -> pa.Table:
        columns = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        if here.num_rows and there.num_rows:
            query_ids, ids = (t.column("id").to_numpy() for t in (here, there))
            others = by_size(there.column("vector"))
            for size, (rows, vectors) in by_size(here.column("vector")).items():
                if size in others:
                    candidate_rows, candidate_vectors = others[size]
                    columns += nearest_in_tile(query_ids[rows], vectors, ids[candidate_rows], candidate_vectors, k)
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*columns)], ["query_id", "vec_id", "score"])

    found = left.groupBy("tile").cogroup(right.groupBy("tile")).applyInArrow(compare, _FOUND)
    merged = found.mapInArrow(_merge(k, 100_000), _FOUND).repartition("query_id").mapInArrow(_merge(k, None), _FOUND)
    return merged.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("all")).select(
        "query_id", F.posexplode("all").alias("place", "found")
    ).select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every hundredth row of the ``embeddings`` table among all others."""
    rows = read(spark, data_dir, "embeddings")
    return nearest(rows.where(F.col("vec_id") % QUERY_SHARE == 0), rows)
