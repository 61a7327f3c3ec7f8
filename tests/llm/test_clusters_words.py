"""Clusters, token counts and spelling variants, against plain versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from marketspark.llm import centroids, spelling, token_counts


def _vectors():
    """Made up: clusters, copies, ties, repeated ids, and vectors that can't be clustered."""
    numbers = np.random.default_rng(3)
    centres = np.repeat(numbers.normal(size=(9, 8)), 30, axis=0)
    rows = [(i, v) for i, v in enumerate((centres + numbers.normal(scale=0.3, size=centres.shape)).astype(np.float32).tolist())]
    rows += [(400 + i, rows[7][1]) for i in range(20)] + [rows[3], rows[3], (500, [0.0] * 8), (None, [0.25] * 8)]
    rows += [(501, None), (502, []), (503, [1.0] * 7), (504, [None] + [1.0] * 7), (505, [float("nan")] * 8)]
    return rows + [(506, [float("-inf")] + [0.0] * 7), (507, [3e38] * 8)]


def _plain_clusters(rows, k, rounds):
    kept = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows if v and len(v) == 8 and None not in v and (np.abs(v) < 1e6).all()]
    draw = lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1].tolist())
    points = [v for _, v in sorted((r for r in kept if r[0] is not None), key=draw)[:k]]
    nearest = lambda v: min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(points))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        groups = [[v for (_, v), n in zip(kept, own) if n == number] for number in range(len(points))]
        points = [sum(g) // len(g) if g else c for g, c in zip(groups, points)]
    return Counter((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), points


@pytest.mark.parametrize("k, rounds", [(12, 5), (3, 0), (1, 2), (1000, 1)])
def test_clusters_equal_those_of_all_distances(spark, k, rounds):
    rows = _vectors()
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, cluster int").repartition(5)
    found, points = centroids.cluster(frame, k, rounds, size=8)
    expected, expected_points = _plain_clusters(rows, k, rounds)
    assert Counter(map(tuple, found.collect())) == expected
    assert [p.tolist() for p in points] == [p.tolist() for p in expected_points]


def test_nothing_to_cluster(spark):
    frame = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    assert centroids.cluster(frame, size=8)[0].count() == 0


def test_bounds_never_exceed_distances_and_spare_most_of_them():
    numbers = np.random.default_rng(1)
    middles = numbers.integers(-900, 900, (40, 8))
    vectors = np.repeat(middles, 25, axis=0) + numbers.integers(-40, 40, (1000, 8))
    pivots = centroids.choose_pivots(middles, 8)
    to_pivots = [centroids.distances(x, pivots.points) for x in (vectors, middles)]
    bounds = centroids.lower_bounds(*to_pivots, pivots)
    exact = centroids.squares(vectors[:, None], middles)
    assert (bounds <= np.sqrt(exact) * (1 + 1e-15)).all()
    chosen, best, measured = centroids.nearest(vectors, middles, bounds)
    assert (chosen == exact.argmin(axis=1)).all() and (best == exact.min(axis=1)).all()
    assert measured < 0.2 * exact.size


# Made up: odd spaces, special strings, control characters, other scripts, long and repeated texts.
TEXTS = [None, "", " ", "\n", "▁", "a", " a  b ", "x▁y  ▁ z", "<s> and </s> <unk> <0x0A>", "tab\there\r\n\n  12345 6.7", "ﬁ é é", "漢字 and 漢字かな 🎉🎉"]
TEXTS += ["\x00\x01 \x7f", "word " * 3000, "x" * 50_000, " " * 5000, "rare words only once", "the usual words " * 40, "the usual words " * 40]


@pytest.mark.parametrize("frequent", [token_counts.FREQUENT, 50, 1])
def test_token_counts_equal_those_of_whole_texts(spark, frequent):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL)
    numbers = random.Random(6)
    texts = TEXTS + ["".join(numbers.choices("ab ▁\n.é1²'", k=60)) for _ in range(100)]
    rows = [(i % 90 or None, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens int").repartition(3)
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = Counter((i, len((t or "").encode()), len(whole.encode(t or ""))) for i, t, _ in rows)
    found = token_counts.count_tokens(docs, path, frequent=frequent)
    assert Counter(map(tuple, found.collect())) == expected
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_pieces_are_the_same_for_any_split():
    encoder, finest = token_counts.model(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL))
    assert finest is token_counts.SPLITS[0]
    for text in filter(None, TEXTS):
        for split in token_counts.SPLITS:
            found = token_counts.pre_tokens(text.encode(), split)
            assert sum(token_counts.count_pieces(t, encoder) for t in found) == len(encoder.encode(text))


def test_words_of_texts(spark):
    texts = [None, "", "Éclair éclair ECLAIRS eclairs1eclairs", "short Eclairs ×÷×÷×÷", "x" * 70_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {r.word: r.n for r in spelling.words(docs, count=1).collect()}
    assert found == {"Éclair": 1, "éclair": 1, "eclairs": 4, "×÷×÷×÷": 1, "x" * 70_000: 1}
    assert [r.word for r in spelling.words(docs, count=2).collect()] == ["eclairs"]


def _plain_variants(counted, ratio):
    def edits(word, letters):
        for i in range(len(word) + 1):
            yield from (word[:i] + c + word[i:] for c in letters)
            if i < len(word):
                yield word[:i] + word[i + 1 :]
                yield from (word[:i] + c + word[i + 1 :] for c in letters)

    letters, form, near = sorted(set("".join(counted))), {}, {}
    for word, n in counted.items():
        near[word] = {w for w in edits(word, letters) if w in counted and w != word}
        best = min(near[word], key=lambda w: (-counted[w], w), default=None)
        form[word] = best if best and counted[best] >= ratio * n else None
    rows = set()
    for word, n in counted.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counted.get(form[word])))
    return rows


@pytest.mark.parametrize("block", [spelling.BLOCK, 7])
def test_variants_equal_those_of_all_edits(spark, block):
    numbers = random.Random(8)
    # Made up: short words of few letters have many near ones, in chains and with ties.
    counted = {"".join(numbers.choices("abéÉz", k=numbers.randint(1, 6))): 5 ** numbers.randint(0, 6) for _ in range(500)}
    counted |= {"x" * 5000: 1, "x" * 5001: 9, "x" * 2500 + "y" + "x" * 2499: 7, "日本": 1, "日木": 50, "😀b": 3}
    frame = spark.createDataFrame(list(counted.items()), "word string, n long").repartition(4)
    found = spelling.group_variants(frame, ratio=5, block=block).collect()
    assert len(found) == len(counted) and set(map(tuple, found)) == _plain_variants(counted, 5)
    assert spelling.group_variants(frame.limit(0)).select(F.count("*")).first()[0] == 0
