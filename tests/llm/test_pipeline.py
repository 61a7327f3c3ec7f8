"""The stages from documents to sequences, on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, copies int, row string"
WORDS = [f"w{i}" for i in range(900)]


@pytest.fixture
def tables(spark, scratch_dir):
    """Prose and shouting; copies, a repeated row, a shared passage, nulls and columns named like internal ones."""
    random.seed(11)
    prose = lambda n: " ".join(random.choices(WORDS, k=n))
    passage = prose(60)
    texts = {i: prose(80) if i % 4 else " ".join(f"{w.upper()}!!" for w in random.choices(WORDS, k=80)) for i in range(300)}
    texts |= {302: texts[1], 303: texts[1], 306: f"{prose(50)} {passage} {prose(50)}", 307: f"{prose(70)} {passage}"}
    texts |= {309: None, 310: "", 311: None, 313: prose(40_000)}
    rows = [(i, t, None, [None, "a", "b"][i % 3], len(t or ""), 0.5, 3, "mine") for i, t in texts.items()]
    rows += [rows[2], (None, prose(90), None, None, None, None, None, None)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(300)] + [(309, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir, texts, passage


def test_each_stage_keeps_what_it_should(spark, tables):
    folder, texts, passage = tables
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns
        kept[name] = docs.collect()
    ids = {name: [r.doc_id for r in rows] for name, rows in kept.items()}
    prose, shouting = ({i for i in range(300) if (i % 4 > 0) == good} for good in (True, False))
    found = set(ids["quality"])
    assert len(found & prose) > 0.97 * len(prose) and len(found & shouting) < 0.03 * len(shouting)
    assert {302, 303, 306, 307, 313, None} <= found and ids["quality"].count(2) == 2
    unique = ids["near_duplicates"]
    assert len(unique) == len(set(unique)) and set(unique) - {309, 310, 311} == found - {302, 303, 309, 310, 311}
    assert len({309, 310, 311} & set(unique)) == min(1, len({309, 310, 311} & found))
    cut = {r.doc_id: r for r in kept["repeated_passages"]}
    assert cut.keys() == set(unique)
    assert cut[306].text == texts[306] and cut[307].text == texts[307].removesuffix(passage).strip()
    assert cut[307].n_chars == len(cut[307].text) and all(cut[i].text == texts[i] for i in prose & found)
    assert set(ids["mixing"]) <= set(unique) and max(map(ids["mixing"].count, ids["mixing"])) <= 2


def test_documents_become_sequences(spark, tables):
    folder = tables[0]
    pieces = corpus_pipeline.run(spark, folder)
    ends = pieces.groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert pieces.count() > 200 and ends.where("filled != end OR end > 2048").count() == 0


def test_no_documents(spark, tables):
    folder = tables[0]
    empty = os.path.join(folder, "empty")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
