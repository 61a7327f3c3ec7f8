"""Shared plumbing: inputs, session settings and intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketspark.session import configure, run_dir, shared_dir
from marketspark.sources.tables import table_path

# Rows of an Arrow batch. Texts can be long, so batches stay small; the
# functions that read them cut a batch further by its bytes.
ARROW_ROWS = "1000"


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the jobs, and a checkpoint folder all executors share."""
    configure(spark)
    shared_dir(spark)
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") != ARROW_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    return spark


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    This cuts the lineage: a result that is read more than once is computed
    once, and a lost executor costs only the tasks that read from it.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(texts: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, list[bytes | None]]]:
    """Cut a column of texts into lists of about ``limit`` bytes, each with its first row."""
    first, size, part = 0, 0, []
    for row, text in enumerate(texts.to_pylist()):
        part.append(text)
        size += len(text or b"")
        if size >= limit:
            yield first, part
            first, size, part = row + 1, 0, []
    if part:
        yield first, part
