"""Operations on documents, against plain versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketspark.llm import mixing, packing, quality, simhash, substring_dedup, toxicity, words
from marketspark.llm.words import split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int"
# Made up: nulls, blanks, very long texts, copies, repeated rows and columns named like internal ones.
WORDS = [f"w{i}" for i in range(60)]


def _docs(spark):
    random.seed(5)
    passage = " ".join(random.choices(WORDS, k=45))
    texts = [None, "", " \t\n", "one", "two words", passage, passage, f"Before it, {passage} and after.", passage.upper()]
    texts += [" ".join(random.choices(WORDS, k=n)) for n in (19, 20, 21, 300, 30_000)]
    texts += ["again " * 90, "é" * 50 + "\n\n" + passage[:100], "x" * 300_000]
    rows = [(i, t, None, ["b", "a", None][i % 3], None, "mine", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6], SCHEMA), texts


def test_word_hashes_depend_on_the_word_alone():
    words = split_words([b"a bb  a", None, b"\x0bbb\x85 a\n"])
    assert words.bounds.tolist() == [0, 3, 3, 5]
    a, bb, again, other, last = words.hashes
    assert a == again == last and len({int(a), int(bb), int(other)}) == 3


def test_fingerprint_votes_bit_by_bit(spark):
    text = "One TWO three É four\nfive"
    words = text.replace("O", "o").replace("T", "t").replace("W", "w").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) % 2**64 == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0
    built_in = spark.range(1).select(F.xxhash64(F.lit("two words"))).first()[0]
    assert simhash.fingerprint(b"Two  words") == built_in


def test_close_fingerprints_form_components(spark):
    docs, texts = _docs(spark)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {r.doc_id: r.component_id for r in rows} == component
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))


def test_every_pair_within_three_bits_shares_a_key():
    for flips in [(0, 1, 2), (0, 8, 16), (0, 32, 63), (7, 40, 48), (24, 33, 41)]:
        changed = {f // 8 for f in flips}
        assert any(not changed & set(p) for p in simhash._POSITIONS)


def _without_repeats(texts, window):
    seen, out = {}, []
    for place, text in texts:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i : i + window]), (place, i)) < (place, i):
                gone[i : i + window] = [True] * window
        out.append((place, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g)))
    return out


@pytest.mark.parametrize("window", [20, 7, 40])
def test_repeated_passages_are_cut(spark, window):
    docs, texts = _docs(spark)
    expected = sorted(_without_repeats([*enumerate(texts), (5, texts[5])], window))
    rows = substring_dedup.remove_repeats(docs, window).select("row.doc_id", "text", "n_words", "removed").collect()
    got = [(r[0], r.n_words, sum(x.end - x.begin for x in r.removed), b" ".join((r.text or "").encode().split())) for r in rows]
    assert sorted(got) == expected
    assert all(r.text == texts[r[0]] for r in rows if not r.removed)


def test_repeats_in_texts_without_id_are_cut_in_every_partition(spark):
    # Made up: a passage of nine words that a document with an id has first.
    passage = " ".join(f"p{i}" for i in range(9))
    rows = [(1, f"{passage} first"), *((i, f"filler{i}") for i in range(2, 5)), *((None, f"{passage} end{i}") for i in range(4))]
    for partitions in (1, 2, 8):
        docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, partitions), "doc_id long, text string")
        kept = [r.text for r in substring_dedup.remove_repeats(docs, 9).where("row.doc_id IS NULL").collect()]
        assert sorted(kept) == [f"end{i}" for i in range(4)], partitions


def test_mix_meets_its_targets(spark):
    sizes = {"a": 900, "b": 100, None: 50}
    rows = [(f"{s}{i}", "word " * 10, s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    found = mixing.repeats(docs).groupBy("row.source").agg(F.first("target"), F.sum(F.col("copies") * F.col("size")), F.max("copies"))
    found = {r[0]: r[1:] for r in found.collect()}
    # 150% of 10,500 words; b and null reach twice their size, a takes the rest
    assert {s: round(f[0]) for s, f in found.items()} == {"a": 12750, "b": 2000, None: 1000}
    assert all(abs(taken - target) < 0.06 * target and most <= 2 for target, taken, most in found.values())
    assert mixing.mix(docs).count() == sum(f[1] for f in found.values()) // 10
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most_open", [packing.MOST_OPEN, 3])
def test_sequences_hold_every_token_once(spark, most_open):
    import os

    docs, texts = _docs(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS)
    pieces = packing.pack(docs.repartition(2), ranks, size=256, most_open=most_open).collect()
    encoding = packing.tokenizer(ranks)
    for i, text in enumerate(texts):
        ids = [*encoding.encode_ordinary(text or ""), packing.END_ID] * (1 + (i == 5))
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == i)
        assert sum(len(b) for _, b in own) == 4 * len(ids)
        if i != 5:
            assert np.frombuffer(b"".join(b for _, b in own), "<u4").tolist() == ids
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert filled.get(p.sequence_id, 0) == p.offset
        filled[p.sequence_id] = p.offset + p.length
    assert all(n == 256 or n & (n - 1) == 0 for n in filled.values())


def test_pieces_go_to_the_level_with_the_smallest_sum_of_squares():
    numbers = random.Random(4)
    packer = packing.Packer(32, 0)
    for i in range(400):
        length = numbers.randint(1, 31)
        before = packer.counts[:32].tolist()
        changes = {}
        for level in range(32 - length + 1):
            if level == 0 or before[level]:
                after = before.copy()
                after[level] -= level > 0
                if level + length < 32:
                    after[level + length] += 1
                changes[level] = sum(n * n for n in after)
        packer.add(i, np.zeros(length, "<u4"))
        assert sum(int(n) ** 2 for n in packer.counts[:32]) == min(changes.values())


def test_ids_equal_those_of_the_reference_tokenizer():
    import os

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoding = packing.tokenizer(os.path.join(folder, packing.RANKS))
    for text in ["", "It's  a test\n\n of <|endoftext|> 123  ünï ", "a b " * 500, " " * 3000, "word's " * 300]:
        assert packing.encode(text, encoding, limit=100).tolist() == plain.encode(text, add_special_tokens=False).ids


def _labelled(spark):
    """Made up: good prose and shouting; some of either with words marked as toxic."""
    random.seed(2)
    rows = []
    for i in range(600):
        words = random.choices(WORDS, k=40)
        good, toxic = i % 4 > 0, i % 5 == 0
        if toxic:
            words[i % 40] = "nasty" + random.choice(["ly", "", "er"])
        text = " ".join(words) if good else "!! ".join(words).upper()
        rows.append((i, text, len(text), int(good), int(toxic and good)))
    rows += [(600, None, None, None, None), (601, "", 0, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int, toxic int")


def test_quality_of_held_out_documents(spark):
    rows = _labelled(spark)
    model = quality.train(rows.drop("quality"), rows.select("doc_id", "quality").where(~quality.held_out()))
    scored = rows.select("*", quality.held_out().alias("held_out"), quality.score(model, F.col("text")).alias("score")).collect()
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    tested = [r for r in scored if r.held_out and r.quality is not None]
    assert sum((r.score >= 0.5) == r.quality for r in tested) > 0.95 * len(tested)
    untrained = quality.train(rows.drop("quality"), rows.select("doc_id", "quality").limit(0))
    assert rows.limit(3).select(quality.score(untrained, F.col("text"))).first()[0] == 0.5


def test_pairs_score_by_the_sum_of_squares():
    random_ = np.random.default_rng(0)
    model = quality.Model(np.zeros((0, 11)), 0.5, random_.normal(size=9), random_.normal(size=(9, 4)))
    x = quality.Sparse(np.array([1, 4, 7, 2]), np.array([0.5, 2.0, 1.0, 3.0]), np.array([0, 3, 4]))
    i, v = x.index[:3], x.value[:3]
    pairs = sum(model.factors[i[a]] @ model.factors[i[b]] * v[a] * v[b] for a in range(3) for b in range(a))
    assert np.allclose(model.raw(x)[0], [0.5 + model.linear[i] @ v + pairs, 0.5 + 3 * model.linear[2]])


def test_toxic_documents_are_found(spark):
    rows = _labelled(spark)
    held = quality.held_out()
    model = toxicity.train(rows.drop("toxic"), rows.select("doc_id", "toxic").where(~held))
    assert (np.diff(model.thresholds) >= 0).all()
    found = toxicity.score(rows, model).withColumnRenamed("toxic", "found").join(rows, "doc_id").where(held | F.col("toxic").isNull())
    for r in found.collect():
        if r.toxic is None:
            assert not r.found
        elif r.quality:
            assert r.found == bool(r.toxic) and (r.severity > 0.5) == bool(r.toxic)


def test_graded_labels_are_predicted_as_grades(spark):
    # Made up: words of growing severity; a document has the grade of its worst word.
    random.seed(3)
    worst = ["", "rude", "vile", "hateful"]
    rows = [(i, " ".join([*random.choices(WORDS, k=20), *worst[1 : i % 4 + 1]]), i % 4) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, level int")
    model = toxicity.train(docs.drop("level"), docs.where("doc_id % 5 > 0"), label_col="level")
    assert len(model.thresholds) == 3
    found = toxicity.score(docs, model).join(docs, "doc_id").where("doc_id % 5 = 0").collect()
    assert len(found) == 160 and all(r.grade == r.level and abs(r.severity - r.level) < 0.5 for r in found)


def test_fitted_weights_are_the_likeliest():
    numbers = np.random.default_rng(7)
    features = np.arange(5, dtype=np.uint64)
    held = numbers.random((400, 5)) < 0.4
    text, place = np.nonzero(held)
    position = held @ np.array([2.0, -1.0, 0.5, 0.0, 1.0]) + numbers.logistic(size=400)
    grades = np.searchsorted([0.0, 1.5, 3.0], position)
    model = toxicity.fit(text, features[place], grades, features, steps=3000)

    def loss(parameters):
        total = 0.0
        for row, grade in zip(held, grades):
            at_most = [0.0, *(1 / (1 + math.exp(row @ parameters[:5] - t)) for t in parameters[5:]), 1.0]
            total -= math.log(at_most[grade + 1] - at_most[grade])
        return total / len(grades) + 1e-4 * float(parameters[:5] @ parameters[:5])

    best = np.r_[model.weights, model.thresholds]
    for moved in (*np.eye(8) * 0.05, *np.eye(8) * -0.05):
        assert loss(best + moved) > loss(best)


def test_left_over_text_digest():
    text, n, removed = substring_dedup.cut(b" a b\nc d  e ", np.array([1]), 2)
    assert (text, n, removed) == (b"a d  e", 5, [(1, 3)])
    assert hashlib.sha256(b" ".join(text.split())).hexdigest() == hashlib.sha256(b"a d e").hexdigest()


def test_long_windows_are_hashed_by_doubling(monkeypatch):
    steps = []
    monkeypatch.setattr(words, "mix", lambda x: steps.append(1) or x)
    words.window_hashes(np.arange(40, dtype=np.uint64), 16)
    assert len(steps) == 4
