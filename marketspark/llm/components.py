"""Connected components of a graph given by its links, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.frames import stored
from marketspark.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Name each linked node by the smallest node it can reach.

    ``links`` has two integer columns of node ids. Returns ``node`` and
    ``component`` for every node with a link to a larger or smaller one.
    Nulls and self-links are left out, repeated links count once.

    Each round links a node's larger neighbours, then its smaller ones, to the
    smallest node among them, until every component is a star around its
    smallest node. The number of rounds grows with the logarithm of a
    component's diameter. A node with very many links is pre-aggregated before
    the shuffle. What that gives is written before it is joined, so that adaptive
    execution can split the node's links over tasks.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(c).cast("long") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where((a != b)).distinct()
    edges, before = _saved(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        least = stored(least, "least-neighbours")
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = stored(large.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, now = _saved(small.union(least).distinct())
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def _saved(edges: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """Checkpoint the links; also return their number and a checksum."""
    edges = edges.checkpoint()
    n, total = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return edges, (n, int(total or 0))
