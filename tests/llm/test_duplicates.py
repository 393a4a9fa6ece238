"""Near-duplicate texts, repeated passages and close vectors against brute force."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from corpus_pipeline import keep_one_of_each
from recweave.llm.components import connected_components
from recweave.llm.repeated_passages import remove_repeated_passages
from recweave.llm.simhash import close_pairs, near_duplicates
from recweave.llm.vector_duplicates import near_vectors
from tests.llm.rows import documents, prose, sample_texts


def least_reachable(ids, linked):
    """Smallest id reachable from each, for a matrix of links."""
    root = np.array(ids)
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], 2**62).min(axis=1))
        if (least == root).all():
            return root.tolist()
        root = least


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (160, 100)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 161)}


def test_all_close_fingerprints_pair(spark):
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**63, 30, dtype=np.uint64)
    flips = [b ^ np.uint64(1 << int(i)) ^ np.uint64(1 << int(j)) for b in base for i, j in draw.integers(0, 64, (12, 2))]
    prints = np.unique(np.concatenate([base, np.array(flips, np.uint64), [np.uint64(0), np.uint64(2**64 - 1)]]))
    signed = prints.view(np.int64).tolist()
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    expected = {(min(signed[i], signed[j]), max(signed[i], signed[j])) for i, j in zip(*np.nonzero(near)) if i != j}
    found = close_pairs(spark.createDataFrame([(x,) for x in signed], "print long"), 2).collect()
    assert {tuple(r) for r in found} == expected


def test_near_duplicate_groups(spark):
    texts = sample_texts()
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    prints = np.array(prints, np.uint64)
    roots = least_reachable(range(len(texts)), np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2)
    for row in near_duplicates(documents(spark)).collect():
        assert (row.fingerprint, row.component_id) == (int(prints.view(np.int64)[row.doc_id]), roots[row.doc_id])


@pytest.fixture
def no_broadcasts(spark):
    """Any broadcast fails, however small its table."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_near_duplicates_need_no_broadcast(spark, no_broadcasts):
    docs = spark.createDataFrame([(i, prose(100, i // 2)) for i in range(8)], "doc_id long, text string").checkpoint()
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {i: i // 2 * 2 for i in range(8)}


def test_one_of_each_needs_no_broadcast(spark, no_broadcasts):
    docs = spark.createDataFrame([(i, prose(100, i // 2)) for i in range(8)], "doc_id long, text string").checkpoint()
    assert sorted(r.doc_id for r in keep_one_of_each(spark, docs, "").collect()) == [0, 2, 4, 6]


def removed(texts, extra, width=200):
    """Kept bytes of each text when every repeated string goes."""
    data = [(t or "").encode() for t in texts]
    often = Counter(t[i : i + width] for t in [*data, *((e or "").encode() for e in extra)] for i in range(len(t) - width + 1))
    out = []
    for text in data:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if often[text[i : i + width]] > 1:
                gone[i : i + width] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    return out


def test_repeated_passages(spark, monkeypatch):
    # Edges that fall one byte short of, at and past the shortest string, in an invented passage.
    passage = prose(60, 9, 1000)[:201]
    texts = [*sample_texts(), "A" + passage[:199], "B" + passage[:200], "C" + passage + "D", "E" + passage + "F"]
    expected = removed(texts, texts[:1])
    for hot in (60_000, 3):
        monkeypatch.setattr("recweave.llm.repeated_passages.HOT_ROWS", hot)
        got = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
        for i, row in enumerate(expected):
            assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == row, i
            assert got[i].key1 == f"extra{i}"
            assert got[i].text == row[3].decode("utf-8", "ignore")


def test_replacement_characters_outside_cuts_stay(spark):
    # Invented texts with U+FFFD of their own; the repeated bytes begin and end inside the characters around them.
    passage = prose(60, 9, 1000)[:240]
    texts = [f"a\ufffdb \ufffd\u00e9{passage}\u00e9\ufffd c", f"d \u00a9{passage}\u00e8 e\ufffd"]
    got = {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, texts).dropDuplicates()).collect()}
    assert got == {0: "a\ufffdb \ufffd\ufffd c", 1: "d  e\ufffd"}


def test_close_vectors(spark, monkeypatch):
    monkeypatch.setattr("recweave.llm.vector_duplicates.LEAF_ROWS", 20)
    monkeypatch.setattr("recweave.llm.vector_duplicates.BLOCK_ROWS", 40)
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((40, 16))
    vectors = [c + 0.25 * s * draw.standard_normal(16) for c in centres for s in (0, 0, 0.5, 1, 1, 1)]
    vectors += [centres[0] + 0.02 * draw.standard_normal(16) for _ in range(120)]
    rows = [(i, [float(np.float32(x)) for x in v], i % 3 % 2) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(
        rows + rows[:2] + [(n + i, v, 0) for i, v in enumerate(odd)] + [(n + 6, rows[0][1], None)],
        "vec_id long, embedding array<float>, label int",
    )
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    roots = least_reachable(range(n), linked)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert got == {i: (int(linked[i].sum()), roots[i]) for i in range(n)} | {n + i: (0, n + i) for i in range(7)}


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    assert near_duplicates(none).count() == remove_repeated_passages(none).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_one_document_of_each_group_stays(spark):
    """A near copy goes, a repeated row and a text without an id stay once."""
    text, other = prose(300, 1), prose(200, 5)
    rows = [(4, text), (2, text + " end"), (2, text + " end"), (3, other), (None, other), (None, other)]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(2, text + " end"), (3, other), (None, other)], key=str)
