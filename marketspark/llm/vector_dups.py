"""Near-duplicate embeddings by learned binary codes.

Iterative quantisation learns a rotation under which the signs of a vector's
components are a balanced binary code that keeps close vectors close. Signs tell
the sides of planes through the origin, so a code depends on the direction of a
vector alone, and how often close ones are parted on their angle, not on what all
vectors have in common; a common part only makes codes less balanced. Codes are
cut into short substrings, with one hash table each (multi-index hashing). Two
vectors that agree in a whole substring meet in its table, where their cosine is
computed from the original vectors.

With more vectors, tables read more bits, so that their entries stay small, and
there are more tables, so that as many pairs are found. The comparisons for one
vector hence grow far more slowly than the number of vectors. On vectors at a
cosine of 0.98, at least 9,998 of 10,000 pairs are found; closer pairs are missed more
rarely still.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.components import connected_components
from marketspark.llm.frames import prepare, read, stored
from marketspark.llm.groups import runs, spanning_links, tiles
from marketspark.llm.vectors import by_size, usable

COSINE = 0.98
# Bits that a table reads at least, and vectors of one entry beyond which tables read more.
TABLE_BITS = 7
ENTRY_VECTORS = 1024
# Share of the pairs at the least cosine that may agree in no table, were all bits independent.
MISSED = 1 / 5000
# Vectors that the rotation is learned on at most; chosen by a hash of their id.
TRAINING_ROWS = 10_000
# With fewer components, learned rotations would all be much the same, so random ones are used.
LEAST_COMPONENTS = 8
# Random vectors for each component that every rotation is learned on too, so that a few vectors don't decide it alone.
RANDOM_VECTORS = 2
# Vectors of one table entry that a task compares at a time.
BLOCK = 4096


def table_shape(vectors: int, cosine: float, entry: int = ENTRY_VECTORS) -> tuple[int, int]:
    """How many bits a table reads, and how many tables there are, for so many vectors.

    A bit parts two vectors with a chance of their angle over a half turn.
    """
    bits = max(TABLE_BITS, math.ceil(math.log2(max(vectors, 1) / entry)))
    agree = (1 - math.acos(max(-1.0, min(cosine, 1.0))) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-agree)) if 0 < agree < 1 else 1


def learn_rotation(vectors: np.ndarray, bits: int, rounds: int = 40) -> np.ndarray:
    """``bits`` directions whose signs code a vector, learned from vectors of any length.

    Starting from a random turn of the principal directions, each round finds the
    rotation that brings the vectors closest to their own signs. Codes with more
    bits than components need several rotations, each learned from its own random start.
    """
    random = np.random.default_rng(3)
    size = vectors.shape[1]
    if size < LEAST_COMPONENTS:
        return np.hstack([np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-bits // size))])[:, :bits]
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    vectors = unit(vectors) - (unit(vectors).mean(axis=0) if len(vectors) else 0)
    directions = []
    for _ in range(-(-bits // size)):
        centred = np.vstack([vectors, unit(random.normal(size=(RANDOM_VECTORS * size, size)))])
        principal = np.linalg.svd(centred.T @ centred)[0]
        turn = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(rounds):
            turned = centred @ principal @ turn
            left, _, right = np.linalg.svd(np.where(turned >= 0, 1.0, -1.0).T @ (centred @ principal))
            turn = (left @ right).T
        directions.append(principal @ turn)
    return np.hstack(directions)[:, :bits]


def substrings(vectors: np.ndarray, directions: np.ndarray, table_bits: int) -> np.ndarray:
    """The code of each vector, as one number per table."""
    bits = vectors @ directions >= 0
    return bits.reshape(len(vectors), -1, table_bits) @ (1 << np.arange(table_bits))


def _compare(cosine: float):
    """Reads tiles of vectors; gives each one's number of links, and links that join all that are close."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins, ends in runs(batches):
            nodes, copies, side, number = (table.column(c).to_numpy() for c in ("node", "copies", "side", "table"))
            [(_, codes)] = by_size(table.column("code")).values()
            sizes, place, matrices = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64), {}
            for size, (rows, vectors) in by_size(table.column("vector")).items():
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                sizes[rows], place[rows], matrices[size] = size, np.arange(len(rows)), vectors
            out = [[], [], []]
            for i, j in zip(begins, ends):
                across = side[i:j].any()
                here = i + (np.flatnonzero(side[i:j] == 0) if across else np.arange(j - i))
                there = i + np.flatnonzero(side[i:j] == 1) if across else here
                earlier = codes[:, : number[i]]
                vectors = matrices[sizes[i]]
                found = [], []
                for k in range(0, len(here), 1024):
                    a, b = np.nonzero(vectors[place[here[k : k + 1024]]] @ vectors[place[there]].T >= cosine)
                    a, b = here[k + a], there[b]
                    new = (a != b) & ~(earlier[a] == earlier[b]).any(axis=1)  # else an earlier table has counted it
                    found[0].append(a[new])
                    found[1].append(b[new])
                a, b = map(np.concatenate, found)
                links = np.bincount(a - i, copies[b], j - i)
                if across:
                    links += np.bincount(b - i, copies[a], j - i)
                root = spanning_links(a - i, b - i, j - i)
                some = np.flatnonzero(links)
                out[0].append(nodes[i + some])
                out[1].append(nodes[i + root[some]])
                out[2].append(links[some].astype(np.int64))
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["node", "joined", "links"])

    return run


def near_duplicates(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = COSINE,
    entry: int = ENTRY_VECTORS,
) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``cosine``.

    Returns ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (whether that is
    the vector's own). Equal vectors are compared once and counted as often as
    they occur. Vectors link only with those of as many components, and with
    nothing if their label is null, if they are null or zero, or hold null or
    non-finite components. Ids are integers; rows with a null id aren't linked. Other
    columns are left aside. ``entry`` is the size of table entries to aim at.
    """
    spark = prepare(rows.sparkSession)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    linked = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull()
    rows = rows.withColumn("same", F.when(linked, F.xxhash64("label", "vector")))
    classes = (
        rows.where("same IS NOT NULL")
        .groupBy("same")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label"))
    )
    sample = rows.where("same IS NOT NULL").select("id", "vector").orderBy(F.xxhash64("id")).limit(TRAINING_ROWS).toArrow()
    if not sample.num_rows:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    table_bits, tables = table_shape(rows.where("same IS NOT NULL").count(), cosine, entry)
    bits = table_bits * tables
    rotations = {size: learn_rotation(vectors, bits) for size, (_, vectors) in by_size(sample.column("vector")).items()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((batch.num_rows, tables), np.int64)
            for size, (rows, vectors) in by_size(batch.column("vector")).items():
                if size not in rotations:  # too rare for the sample; every task learns the same one from random vectors
                    rotations[size] = learn_rotation(vectors[:0], bits)
                codes[rows] = substrings(vectors, rotations[size], table_bits)
            yield batch.append_column("code", pa.array(codes.tolist(), pa.list_(pa.int64())))

    kind = rows.schema["vector"].dataType.simpleString()
    label = rows.schema["label"].dataType.simpleString()
    coded = stored(
        classes.mapInArrow(encode, f"same long, node long, copies long, vector {kind}, label {label}, code array<long>"), "vector-codes"
    )
    postings = coded.select("node", "copies", "vector", "label", "code", F.posexplode("code").alias("table", "bits")).select(
        "node", "copies", "vector", "code", "table", F.xxhash64("label", F.size("vector"), "table", "bits").alias("entry")
    )
    compared = stored(
        tiles(postings, "entry", "node", BLOCK)
        .select("tile", "side", "node", "copies", "table", "code", "vector")
        .mapInArrow(_compare(cosine), "node long, joined long, links long"),
        "vector-links",
    )
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    found = connected_components(compared.select("node", "joined"))
    classes = (
        coded.select("same", "node", "copies")
        .join(links, "node", "left")
        .join(found, "node", "left")
        .select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"), F.coalesce("component", "node").alias("component"))
    )
    component = F.coalesce("component", "id")
    return rows.drop("vector").join(classes, "same", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_duplicates(read(spark, data_dir, "embeddings"))
