"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns what is
left of them, with the same columns; the last returns token sequences. Results
are written to the shared folder between stages, so a stage can be rerun.

No stage fails on nulls in any column, on empty tables or on further columns,
which are passed on. Null and empty texts are documents like any other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm import mixing, packing, quality, simhash, substring_dedup
from marketspark.llm.frames import prepare, read, stored


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below its threshold.

    Each row is judged by its text alone, so repeated rows stay or go together.
    """
    prepare(spark)
    model = quality.train(docs, read(spark, sf_dir, "labels").where(~quality.held_out()))
    return docs.where(quality.score(model, F.col("text")) >= quality.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with close fingerprints, that with the smallest id.

    Of repeated rows one stays, and so does one of all documents without words.
    """
    prepare(spark)
    return simhash.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that occur earlier; documents of which nothing is left go.

    Texts shorter than a passage, null and empty ones among them, stay as they are.
    """
    prepare(spark)
    text = F.col("text")
    changed = F.col("row").withField("text", text).withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    done = substring_dedup.remove_repeats(docs).where((F.size("removed") == 0) | (F.length("text") > 0))
    return done.select(F.when(F.size("removed") > 0, changed).otherwise(F.col("row")).alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words.

    Documents with a null source form a source of their own.
    """
    prepare(spark)
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences; a null or empty text is its end token alone."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS))


STAGES = [
    ("quality", reject_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
