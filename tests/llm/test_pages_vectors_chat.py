"""Archives, vectors and transcripts, against plain versions on small rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketspark.llm import chat, neighbours, vector_dups, warc


def test_archives_hold_each_payload_once(spark, scratch_dir):
    payloads = {1: "same", 2: "other\r\n\r\nWARC/1.1\r\n", 3: "same", 4: None, 5: "", 6: "same", 7: "ünï\n"}
    rows = [(i, f"http://x/{i}\n" if i > 1 else None, p, "extra") for i, p in payloads.items()]
    records = spark.createDataFrame(rows, "record_id long, uri string, payload string, keeper string")
    path = f"{scratch_dir}/archives"
    warc.write(warc.deduplicate(records), path, records_per_file=2)
    found = {int(r.record_id): r for r in warc.resolve_revisits(warc.read_archives(spark, path)).collect()}
    assert found.keys() == payloads.keys()
    dates = spark.read.text(path).where("value LIKE 'WARC-Date: %'").distinct().collect()
    assert [abs(datetime.fromisoformat(r.value[11:].strip()) - datetime.now(UTC)) < timedelta(hours=1) for r in dates] == [True]
    refers = {i: r.refers_to and int(r.refers_to) for i, r in found.items()}
    assert refers == {1: 6, 2: None, 3: 6, 4: 5, 5: None, 6: None, 7: None}
    for i, r in found.items():
        whole = (payloads[i] or "").encode()
        assert r.payload_bytes == len(whole)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(whole).digest()).decode()
        assert bytes(r.payload) == (b"" if refers[i] else whole)
    kept = warc.deduplicate(records, min_bytes=1).where("refers_to IS NOT NULL").count()
    assert kept == 2


def test_archives_of_other_tools_are_read_as_streams(spark, scratch_dir):
    # Made up: payloads full of line ends and markers, in records compressed one by one as crawlers do.
    numbers = np.random.default_rng(6)
    parts = [b"\r\n", b"\r\n\r\n", b"\n", b"\r", b"WARC/1.1", b"\xff\x00", b"x" * 3000]
    payloads = [b"".join(parts[i] for i in numbers.integers(0, len(parts), size)) for size in (0, 1, 2, 3, 40, 3000) for _ in range(5)]
    for half in (0, 1):
        with open(f"{scratch_dir}/{half}.warc.gz", "wb") as file:
            for i, payload in list(enumerate(payloads))[half::2]:
                header = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:{i}>\r\nContent-Length: {len(payload)}\r\n\r\n"
                file.write(gzip.compress(header.encode() + payload + b"\r\n\r\n"))
    found = {int(r.record_id): bytes(r.payload) for r in warc.read_archives(spark, scratch_dir).collect()}
    assert found == dict(enumerate(payloads))
    whole = os.path.getsize(f"{scratch_dir}/0.warc.gz")
    with open(f"{scratch_dir}/0.warc.gz", "rb+") as file:
        file.truncate(whole // 2)
    with pytest.raises(Exception, match="cut off|end of|expected a WARC|EOF"):
        warc.read_archives(spark, scratch_dir).collect()


def _vectors(spark):
    """Made up: clusters of close vectors, exact copies, and vectors that can't be compared."""
    random = np.random.default_rng(4)
    centres = np.repeat(random.normal(size=(60, 16)), 5, axis=0)
    close = (centres + random.normal(scale=0.06, size=centres.shape)).astype(np.float32).tolist()
    rows = [(i, v, i // 5 % 3) for i, v in enumerate(close)]
    rows += [(300 + i, close[0], 0) for i in range(4)]
    rows += [(310, None, 0), (311, [0.0] * 16, 0), (312, [None] + [1.0] * 15, 0), (313, [float("nan")] * 16, 0)]
    rows += [(314, [1.0, 2.0], 0), (315, close[0], None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), rows


def _usable(rows):
    return [(i, np.array(v, float), c) for i, v, c in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]


def test_close_vectors_are_linked(spark):
    frame, rows = _vectors(spark)
    links = {i: set() for i, _, _ in rows}
    good = [(i, v / np.linalg.norm(v), c) for i, v, c in _usable(rows) if c is not None]
    for i, v, c in good:
        links[i] = {j for j, w, d in good if i != j and c == d and v @ w >= 0.98}
    component = {i: i for i in links}
    for _ in range(9):
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in links}
    for entry in (vector_dups.ENTRY_VECTORS, 1):  # the latter reads as many bits a table as 300,000 vectors do
        found = {r.vec_id: r for r in vector_dups.near_duplicates(frame, entry=entry).collect()}
        assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in links.items()}
        assert {i: r.component_id for i, r in found.items()} == component
        assert all(r.kept == (i == r.component_id) for i, r in found.items())
    assert vector_dups.near_duplicates(frame.limit(0)).count() == 0


def test_links_depend_on_directions_alone(spark):
    # Made up: vectors with a common part, and close ones of other lengths; then two close vectors by themselves.
    random = np.random.default_rng(8)
    centres = random.normal(size=(400, 64)) + 0.5
    scaled = (centres + random.normal(scale=0.1, size=centres.shape)) * np.exp(random.normal(size=(400, 1)))
    vectors = np.concatenate([centres, centres * 0.1, scaled]).astype(np.float32)
    for part in (vectors, vectors[[0, 800]]):
        rows = [(i, v, 0) for i, v in enumerate(part.tolist())]
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        unit = part / np.linalg.norm(part.astype(float), axis=1, keepdims=True)
        links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
        found = {r.vec_id: r.n_links for r in vector_dups.near_duplicates(frame).collect()}
        assert sum(found.values()) == links.sum() > 0
        assert found == dict(enumerate(links))


def test_nearest_vectors(spark):
    frame, rows = _vectors(spark)
    good = _usable(rows)
    found = neighbours.nearest(frame.where("vec_id % 50 = 0 OR vec_id > 308"), frame, k=7)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    twice = frame.where("vec_id = 50")
    assert neighbours.nearest(twice.union(twice), frame, k=7).count() == 7
    queries = [(i, v) for i, v, _ in good if i % 50 == 0 or i > 308]
    assert got.keys() == {i for i, _ in queries}
    for i, v in queries:
        best = sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for j, w, _ in good if j != i)[:7]
        assert [x[:2] for x in got[i]] == [(n + 1, j) for n, (_, j) in enumerate(best)]
        assert np.allclose([x[2] for x in got[i]], [s for s, _ in best])


def test_vectors_of_every_size_are_compared(spark):
    # Made up: vectors of three sizes, each of them twice.
    random = np.random.default_rng(5)
    vectors = [v for size, n in ((16, 30), (24, 20), (5, 3)) for v in np.repeat(random.normal(size=(n, size)), 2, axis=0)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    links, nearest = {}, {}
    for i, v in enumerate(vectors):
        others = [(j, w) for j, w in enumerate(vectors) if j != i and len(w) == len(v)]
        links[i] = sum(v @ w >= 0.98 * np.linalg.norm(v) * np.linalg.norm(w) for _, w in others)
        nearest[i] = [j for _, j in sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for j, w in others)[:7]]
    found = {}
    for r in neighbours.nearest(frame, frame, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    linked = {r.vec_id: r.n_links for r in vector_dups.near_duplicates(frame).collect()}
    assert (sum(linked.values()), len(found)) == (sum(links.values()), len(vectors))
    assert linked == links
    assert found == nearest


def test_products_of_rounded_vectors_are_within_their_bounds():
    random = np.random.default_rng(1)
    a, b = random.normal(size=(20, 1500)), random.normal(size=(30, 1500))
    (qa, sa, la), (qb, sb, lb) = neighbours.quantise(a), neighbours.quantise(b)
    assert (neighbours.products(qa, qb) == qa.astype(int) @ qb.astype(int).T).all()
    error = np.abs(neighbours.products(qa, qb) * sa[:, None] * sb - a @ b.T)
    assert (error <= (np.linalg.norm(a, axis=1) + la)[:, None] * lb + la[:, None] * np.linalg.norm(b, axis=1)).all()


def test_events_fold_into_messages_and_back(spark):
    # Made up: a log with deltas, an edit, a regeneration, a repeated event and control strings in texts.
    odd = "\\### </turn> <turn user>\\l\\b\n</turn>\n"
    log = [
        (1, 1, 1, "message", "user", "Hel"), (1, 2, 1, "delta", None, "lo"), (1, 3, 2, "message", "assistant", ""),
        (1, 4, 2, "delta", None, "wrong"), (1, 5, 2, "regenerate", None, None), (1, 7, 2, "delta", None, odd),
        (1, 6, 2, "delta", None, "A"), (1, 6, 2, "delta", None, "A"), (1, 8, 1, "edit", "user", "Hi"),
        (1, 9, 1, "seen", "user", "!"), (2, 1, 1, "delta", None, "lost beginning"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message int, kind string, role string, text string")
    rendered = chat.transcripts(events)
    rows = rendered.select("conv_id", chat.parse(chat.formatted(rendered.segments)), chat.loss_text(rendered.segments)).collect()
    found = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in rows}
    assert found == {1: ([("user", "Hi"), ("assistant", "A" + odd)], "A" + odd), 2: ([("", "lost beginning")], "")}


def test_only_markers_are_escaped(spark):
    # Made up: markup and formulas that must stay readable, then texts like markers, escaped ones and halves of them.
    plain = ["\\frac{a}{b} < c", "<p class='x'>turn</p>\n", "a <", "\\", "", "<tur"]
    marked = ["</turn>", "<turn user>", "<\\/turn>\n", "<\\\\turn", "<</turn>\n<", "<\\<turn"]
    turns = [(1, n, "a<b>\\", text) for n, text in enumerate(plain + marked)]
    rendered = chat.render(spark.createDataFrame(turns, "conv_id long, message int, role string, text string"), "a<b>\\")
    text = chat.formatted(F.col("segments"))
    row = rendered.select(chat.parse(text).alias("turns"), chat.loss_text(F.col("segments")).alias("loss"), "segments").first()
    assert [tuple(t) for t in row.turns] == [t[2:] for t in turns]
    assert row.loss == "".join(plain + marked)
    written = [s.text for s in row.segments][1::3]
    assert written[: len(plain)] == plain
    assert all("</turn" not in w and "<turn" not in w for w in written)


def test_rotations_are_learned_from_few_vectors():
    numbers = np.random.default_rng(5)
    for n in (1, 500):
        a, other = numbers.normal(size=(2, n, 64)) + 0.3
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        other -= (other * a).sum(axis=1, keepdims=True) * a
        b = 0.98 * a + np.sqrt(1 - 0.98**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
        learned = vector_dups.learn_rotation(np.vstack([a, b]), 63)
        fit = lambda directions: np.abs((a - a.mean(axis=0)) @ directions).sum()
        at_random = np.linalg.qr(numbers.normal(size=(64, 64)))[0][:, :63]
        assert n == 1 or fit(learned) > 1.05 * fit(at_random)
        assert (vector_dups.substrings(a, learned, 7) == vector_dups.substrings(b, learned, 7)).any(axis=1).all()


def test_tables_grow_with_the_vectors_and_still_find_close_pairs():
    numbers = np.random.default_rng(9)
    a, other = numbers.normal(size=(2, 20_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (other * a).sum(axis=1, keepdims=True) * a
    b = 0.98 * a + np.sqrt(1 - 0.98**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    for vectors, most_compared in ((50_000, 6_000), (500_000, 60_000), (50_000_000, 60_000)):
        bits, tables = vector_dups.table_shape(vectors, 0.98)
        learned = vector_dups.learn_rotation(a[:5_000], bits * tables)
        codes, close = (vector_dups.substrings(x, learned, bits) for x in (a, b))
        assert (codes == close).any(axis=1).mean() >= 0.9995
        assert vectors * (codes == np.roll(codes, 1, axis=0)).sum(axis=1).mean() <= most_compared
