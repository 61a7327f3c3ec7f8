"""Mixing sources: repeat or thin out documents until each source has its share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.llm.frames import read, stored

SIZE_PATTERN = r"[^\x20\x09-\x0D]+"
# Weights of the sources in code point order, repeating; null comes last.
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2.0
SEED = 2024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SIZE_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Targets are in proportion to the weights and sum to ``share`` times all
    sizes, but none exceeds ``max_repeats`` times its source's size: what a
    source can't take goes to the others by weight. Sources that fill up come
    first when sorted by limit per weight; the first that doesn't fill up shows
    how many words a unit of weight gets. There is one row per source here, so
    ordering all of them in one place is cheap.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_limit = Window.orderBy("per_weight", "place")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    return (
        sizes.withColumn("place", place)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("per_weight", F.col("most") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(later))
        .withColumn("rank", F.row_number().over(by_limit))
        .withColumn("fits", F.when(F.col("level") <= F.col("per_weight"), F.struct("rank", "level")))
        .withColumn("level", F.min("fits").over(everything)["level"])
        .select(
            "source",
            "source_size",
            F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
        )
    )


def repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each document: ``copies``, beside the input row.

    Returns ``row`` (the input row as a struct, so no column can clash),
    ``size`` (words of the text), ``source_size``, ``target`` and ``copies``. A
    document is taken floor(rate) times, where rate is its source's target by
    its size, and once more with the probability that is left. That draw comes
    from a hash of the id, the text's hash and the seed, so reruns agree.

    Null texts and texts without words have size 0. Documents of a source
    without any word are not taken. A null source is a source of its own, last
    in order. Repeated rows share a draw. An empty table gives an empty mix.
    """
    sized = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    )
    sources = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(word_count(F.col(text_col))).alias("source_size")
    )
    # A written table has a known size: while the sources are few, they go to the
    # documents, whose texts then stay where they are.
    targets = stored(source_targets(sources, weights, share, max_repeats), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(f"row.{id_col}", f"row.{text_col}", F.lit(seed)), 11) / float(1 << 53)
    return (
        sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("rate", rate)
        .select(
            "row",
            "size",
            "source_size",
            "target",
            (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).alias("copies"),
        )
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: the input's columns, each row as often as ``repeats`` says."""
    taken = repeats(docs, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of each row of the ``documents`` table."""
    docs = read(spark, data_dir, "documents")
    return repeats(docs).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
