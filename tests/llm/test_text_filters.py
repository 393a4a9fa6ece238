"""Quality rules, shared lines, quality scores and licences against plain Python."""

import re
from collections import Counter

import numpy as np
import pytest

from recweave.llm.licences import BASE_PHRASES, evaluate, find_licences, scan_licences
from recweave.llm.line_dedup import drop_common_lines
from recweave.llm.quality_model import document_quality_scores, fit_ranker, score_quality, text_features, train_quality_model
from recweave.llm.quality_rules import quality_rules
from tests.llm.rows import documents, prose, sample_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_rule_counts(spark):
    texts = [*sample_texts(), "a | b\na | b\n\n\n# * # *", "one two three one two three one"]
    got = {r.doc_id: r for r in quality_rules(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        row, expected = got[i], counted(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (row.kept and row.base_failed)


def test_rules_name_what_fails(spark):
    noisy = " ".join(f"w{i}ord## the" for i in range(60))
    kept, dropped = quality_rules(documents(spark, [prose(80, 5), noisy])).dropDuplicates().orderBy("doc_id").collect()
    assert kept.kept and kept.failed_rules == []
    assert not dropped.kept and "symbols" in dropped.failed_rules


def test_common_lines_go(spark):
    texts = sample_texts()
    keys = [[x.strip(" \t\n\x0b\x0c\r").translate(LOWER) for x in (t or "").split("\n")] for t in texts]
    often = Counter(k for own in [*keys, keys[0]] for k in set(own))
    got = {r.doc_id: r for r in drop_common_lines(documents(spark)).collect()}
    for i, (text, own) in enumerate(zip(texts, keys, strict=True)):
        kept = [line for line, k in zip((text or "").split("\n"), own, strict=True) if not k or often[k] < 10]
        assert got[i].text == "\n".join(kept)
        assert (got[i].n_lines, got[i].n_dropped, got[i].key1) == (len(own), len(own) - len(kept), f"extra{i}")


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    assert quality_rules(none).count() == drop_common_lines(none).count() == scan_licences(none).count() == 0


def test_ranker_orders_held_out_pairs():
    draw = np.random.default_rng(1)
    features = draw.standard_normal((600, 4))
    good = features @ [2, -1, 0, 0.5] + 0.1 * draw.standard_normal(600) > 0
    model = fit_ranker(features[:400], good[:400])
    scores = model.scores(features[400:])
    assert ((scores >= 0.3) == good[400:]).mean() > 0.93
    assert fit_ranker(features, np.ones(600)).scores(features).min() >= 0.3


def test_scores_of_odd_texts(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    scored = score_quality(docs, train_quality_model(docs, labels)).collect()
    assert len(scored) == docs.count()
    assert all(0 <= r.score <= 1 for r in scored)


def test_every_label_counts(spark):
    # Invented texts: each label beyond the first 20,000 must move the shares that the model learns.
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('w', id % 7, ' river ', id % 11, if(id % 3 = 0, ' ## !!', ' lamp')) AS text")
    model = train_quality_model(docs, docs.selectExpr("doc_id", "int(doc_id % 3 <> 0) AS quality"))
    rows = [text_features(r.text) for r in docs.collect()]
    expected = fit_ranker(np.array(rows), np.arange(30_000) % 3 != 0)
    assert np.allclose(model.mean, expected.mean, rtol=1e-9)
    assert np.allclose(model.weights, expected.weights, rtol=1e-4, atol=1e-6)


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = document_quality_scores(spark, sf001).where("held_out").join(labels, "doc_id")
    assert held.where("predicted = quality").count() >= 0.95 * held.count()


def test_licence_places(spark):
    # Invented notices; the second one is cut by signs and line ends.
    texts = ["Cc By NC cc by nc, under the MIT license", "Apache\nLicense, (version 2)", "under the mit licenses", *sample_texts()]
    got = {r.doc_id: r for r in scan_licences(documents(spark, texts)).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(texts):
        words = word.findall((text or "").translate(LOWER))
        found = [(at, label) for at in range(len(words)) for p, label in BASE_PHRASES.items() if words[at : at + len(p.split())] == p.split()]
        assert (got[i].n_words, [tuple(p) for p in got[i].places]) == (len(words), found)


@pytest.mark.parametrize(
    "expression,labels,freedom",
    [
        ("MIT", {"mit"}, 1.0),
        ("MIT AND GPL-3.0-or-later OR Apache-2.0", {"mit", "gpl", "apache-2"}, 0.95),
        ("mit and (gpl-2.0 or apache-2.0)", {"mit", "gpl", "apache-2"}, 0.95),
        ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}, 0.6),
    ],
)
def test_expressions(expression, labels, freedom):
    found = evaluate(expression)
    assert found[0] == labels and found[1] == pytest.approx(freedom)


@pytest.mark.parametrize("expression", ["", "mit or", "(mit", "mit)", "mit mit", "and"])
def test_malformed_expressions_say_nothing(expression):
    assert evaluate(expression) is None
    assert find_licences(f"SPDX-License-Identifier: {expression}").expressions == []


@pytest.mark.parametrize(
    "line,labels,score",
    [
        ("GPL-2.0 */ #include <x.h>", ["gpl"], 0.4),
        ("MIT Copyright 2020 A", ["mit"], 1.0),
        ("MIT.", ["mit"], 1.0),
        ("(MIT OR GPL-2.0+) AND Apache-2.0. All (other) files", ["apache-2", "gpl", "mit"], 0.95),
        ("Apache-2.0 (see the file", ["apache-2"], 0.95),
    ],
)
def test_text_after_an_expression(line, labels, score):
    # Invented notices whose line goes on after the expression.
    found = find_licences(f"// SPDX-License-Identifier: {line}")
    assert (found.labels, found.score) == (labels, score)


@pytest.mark.parametrize(
    "text,labels,score",
    [
        ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software", ["mit"], 1.0),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose", ["isc"], 1.0),
        ("This software is provided 'as-is', without any express or implied warranty.", ["zlib"], 1.0),
        ("(c) A. All rights reserved.\nRedistribution and use in source and binary forms, with", ["all-rights-reserved", "bsd"], 1.0),
        ("(c) A. All rights reserved.", ["all-rights-reserved"], 0.0),
        ("SPDX-License-Identifier: MIT-0 OR BSL-1.0\nSPDX-License-Identifier: EPL-2.0", ["bsl", "epl", "mit-0"], 0.6),
        ("SPDX-License-Identifier: Unlicense", ["unlicense"], 1.0),
    ],
)
def test_common_licence_texts(text, labels, score):
    # First sentences of public licence texts under invented copyright lines.
    found = find_licences(text)
    assert (found.labels, found.score) == (labels, score)


def test_very_many_tags_take_one_pass():
    found = find_licences("SPDX-License-Identifier: MIT\n" * 50_000)
    assert found.labels == ["mit"] and len(found.expressions) == 50_000
