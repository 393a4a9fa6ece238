"""Source mixes, whitened vectors and spelling forms against plain Python."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from recweave.llm.mixing import draw_blocks, source_mix, source_targets
from recweave.llm.spelling import near_words, spelling_forms, word_counts
from recweave.llm.whitening import fit_whitening, whiten, whole_vectors
from tests.llm.rows import documents, prose, sample_texts

SOURCED = "doc_id long, text string, source string, part string, size string"


def sourced(spark):
    """Invented rows: a source with half of all words, a tiny one, one without words, and nulls."""
    rows = [(i, prose(200 + i % 90, i), "b" if i % 2 else f"Source{i % 5}", "x", None) for i in range(240)]
    rows += [(500, "just five words of text", "é", None, "y"), (501, None, "empty", None, ""), (502, prose(99, 7), None, None, None)]
    return spark.createDataFrame([*rows, rows[0]], SOURCED)


def test_mix_meets_targets(spark):
    docs = sourced(spark)
    got, again = source_mix(docs).collect(), source_mix(docs.repartition(7)).collect()
    assert sorted(got) == sorted(again) and len(got) == 244
    owner = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[owner[r.doc_id]] += r["size"]
        taken[owner[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    names = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, open_ = dict.fromkeys(names, 0.0), set(names)
    while open_:  # the resharing, step by step
        rest = sum(sizes.values()) - sum(v for s, v in target.items() if s not in open_)
        level = rest / sum(weights[s] for s in open_)
        full = {s for s in open_ if 3 * sizes[s] <= level * weights[s]}
        target |= {s: 3 * sizes[s] if s in full else level * weights[s] for s in open_}
        if not full:
            break
        open_ -= full
    for r in got:
        assert r.source_size == sizes[owner[r.doc_id]] and r.target == pytest.approx(target[owner[r.doc_id]])
    assert all(abs(taken[s] - target[s]) <= 1.5 * 128 for s in names)


def test_shards_draw_their_own_counts_and_meet_quotas(spark):
    sources = spark.createDataFrame([(0, 5_000, 15_000), (1, 9_000, 9_100), (2, 7, 0), (3, 1, 2)], "part int, n_blocks long, quota long")
    drawn = draw_blocks(spark, sources).toPandas()
    used = drawn.groupby(["part", "block"]).size()
    assert used.groupby("part").sum().to_dict() == {0: 15_000, 1: 9_100, 3: 2}
    assert used[0].eq(3).all() and len(used[1]) == 9_000 and used[1].max() <= 2
    first = drawn[drawn.part == 0].groupby("shard").size()
    assert first.nunique() > 1 and drawn.groupby("shard").size().max() == 8_192


def test_targets_without_words(spark):
    assert source_targets(spark.createDataFrame([(1, 0)], "weight int, source_size long")).first().target == 0
    assert source_mix(sourced(spark).limit(0)).count() == 0


def vectors(spark, size=90, width=24):
    """Invented vectors with a large common offset, copies, and rows that can't be used."""
    draw = np.random.default_rng(3)
    rows = draw.standard_normal((size, width)) * np.linspace(0.2, 3, width) + 100
    data = [(i, v.tolist(), "extra") for i, v in enumerate([*rows, rows[0], rows[0]])]
    data += [(900, None, "n"), (901, [float("nan")] * width, "n"), (902, [1.0] * (width - 1), "n"), (903, [], "n"), (904, [None] * width, "n")]
    return spark.createDataFrame([*data, data[5]], "vec_id long, embedding array<double>, x string"), np.stack([rows[0], rows[0], rows[5], *rows])


def test_whitening_equals_plain_eigenvectors(spark):
    table, kept = vectors(spark)
    rows = whole_vectors(table)
    model = fit_whitening(rows, 8)
    exact = np.floor(64 * kept).astype(np.int64) + 1_000_000
    fit = np.unique(exact, axis=0)
    centred = (len(fit) * fit - fit.sum(0)) / len(fit)
    values, ways = np.linalg.eigh(centred.T @ centred / len(fit))
    assert model.n == len(fit) and model.identity_error < 1e-12
    np.testing.assert_allclose(model.variances, values[::-1][:8], rtol=1e-12)
    np.testing.assert_allclose(np.abs((model.ways * ways[:, ::-1][:, :8]).sum(0)), 1, rtol=1e-12)
    got = whiten(rows, model).toPandas()
    assert len(got) == 8 * len(kept) and set(got.id) == set(range(92))
    apart = len(fit) * exact - fit.sum(0)
    assert sorted(got[got.component == 1].deviation) == sorted((apart**2).sum(1))
    assert got[got.id == 0].whitened.tolist() == got[got.id == 90].whitened.tolist()


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0, 5.0]] * 3 + [[2.0, 4.0, 5.0]]])
def test_whitening_of_few_directions(spark, rows):
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    model = fit_whitening(whole_vectors(table))
    ways = 0 if model is None else len(model.variances)
    assert ways == max(len(set(map(tuple, rows))) - 1, 0)
    if model:
        assert whiten(whole_vectors(table), model).count() == ways * len(rows)


def test_word_counts(spark):
    texts = [*sample_texts(), "ÀÉÎ letters LETTERS Lettersß×÷ letters", "letter " * 30_000]
    expected = Counter()
    for i, text in [*enumerate(texts), (0, texts[0])]:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            h = zlib.crc32(f"{i}:{word}".encode())
            word = word[: h % len(word)] + word[h % len(word) + 1 :] if h % 5 == 0 else word
            expected[word] += len(word) >= 5
    got = {r.word: r.n for r in word_counts(documents(spark, texts), 5, 5).collect()}
    assert got == {w: n for w, n in expected.items() if n}


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    cuts = range(len(b))
    return a != b and (any(a == b[:i] + b[i + 1 :] for i in cuts) or len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1)


def vocabulary():
    """Invented words of few letters, so that halves, repeats and chains of letters meet often."""
    draw = random.Random(5)
    words = {"".join(draw.choice("abß") for _ in range(draw.randint(2, 8))) for _ in range(400)} | {"a" * n for n in range(2, 40)} | {"z\U0001f600" * 4}
    return {w: draw.choice([1, 2, 25, 300, 300, 4000]) for w in sorted(words)}


@pytest.mark.parametrize("half_words", [20_000, 6])
def test_spelling_forms(spark, monkeypatch, half_words):
    monkeypatch.setattr("recweave.llm.spelling.HALF_WORDS", half_words)
    words = vocabulary()
    table = spark.createDataFrame([*words.items(), (None, 9)], "word string, n long")
    got = {r.word: r for r in spelling_forms(table).collect()}
    forms = {}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    for word, n in words.items():
        best = min(near[word], key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best and words[best] >= 10 * n else None
    assert got.keys() == words.keys()
    for word, row in got.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert (row.n, row.n_near, row.form, row.root) == (words[word], len(near[word]), forms[word], root), word
        assert row.form_n == words.get(row.form)


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert near_words(none).count() == spelling_forms(none).count() == word_counts(documents(spark, [None]), 7).count() == 0
