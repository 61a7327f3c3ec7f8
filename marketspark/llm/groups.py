"""Comparing the rows that share a key, however many they are.

``tiles`` cuts the rows of a frequent key into blocks and deals every pair of
blocks to a tile of its own; ``runs`` walks through the tiles of a partition.
Together they replace a self-join on the key: all pairs are compared, none is
written out, and no task holds more than two blocks of one key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.frames import stored


def tiles(postings: DataFrame, key: str, salt: str, block: int) -> DataFrame:
    """Deal rows to tiles by ``key`` and sort each partition by tile.

    ``salt`` names a column that differs between rows of a key; it decides
    their block. Adds ``tile``, which is the same for rows to compare, and
    ``side``: rows of a tile with sides 0 and 1 are compared across the sides
    alone; if all have side 0, each is compared with each. Rows whose key
    no other row has are dropped.
    """
    # Read from a table, the counts don't tie the join to the aggregate's
    # partitions, so the rows of a very frequent key are split over tasks.
    counts = stored(postings.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1"), "key-counts")
    blocks = F.ceil(F.col("_n") / block).cast("int")
    own = F.pmod(F.xxhash64(salt), F.col("_blocks")).cast("int")
    others = F.expr("transform(sequence(0, _blocks - 1), x -> struct(least(x, _own) AS i, greatest(x, _own) AS j))")
    dealt = (
        postings.join(counts, key)
        .withColumn("_blocks", blocks)
        .withColumn("_own", own)
        .withColumn("_pair", F.explode(others))
        .withColumn("tile", F.xxhash64(key, "_pair"))
        .withColumn("side", ((F.col("_pair.i") != F.col("_pair.j")) & (F.col("_own") == F.col("_pair.j"))).cast("int"))
        .drop("_n", "_blocks", "_own", "_pair")
    )
    return dealt.repartition("tile").sortWithinPartitions("tile")


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Read batches sorted by ``tile``; yield tables and where their tiles begin and end.

    Every tile lies in one table; those with a single row are left out.
    """
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tile = batch.column("tile").to_numpy()
        change = np.flatnonzero(tile[1:] != tile[:-1]) + 1
        if kept and kept[-1].column("tile")[-1].as_py() != tile[0]:
            yield _table(kept)
            kept = []
        if len(change):
            yield _table([*kept, batch.slice(0, change[-1])])
            kept = []
            batch = batch.slice(change[-1])
        kept.append(batch)
    if kept:
        yield _table(kept)


def _table(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(parts).combine_chunks()
    tile = table.column("tile").to_numpy()
    edges = np.r_[0, np.flatnonzero(tile[1:] != tile[:-1]) + 1, len(tile)]
    begin, end = edges[:-1], edges[1:]
    many = end - begin > 1
    return table, begin[many], end[many]


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Which of the links a[k] - b[k] between n nodes to keep so that none is cut off.

    Returns for every node the smallest node it can reach.
    """
    root = np.arange(n)
    while True:
        before = root
        low = np.minimum(root[a], root[b])
        root = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            return root
